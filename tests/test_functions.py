"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import random
import sys
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import col

from shelfcast.functions import accuracy, numbers, parsing, text, times
from shelfcast.session import create_small_dataframe
from shelfcast.settings import ScoreWeights


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column expression maps each input in ``cases`` to its expected value."""

    def assert_expression(expression, schema, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = (
            create_small_dataframe(spark, rows, schema)
            .coalesce(1)
            .select(expression)
            .collect()
        )
        assert {case: result for case, (result,) in zip(cases, results)} == cases

    return assert_expression


def test_strip_removes_only_surrounding_unicode_whitespace(check):
    # Python also treats the separators U+001C to U+001F as whitespace; Unicode does not.
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    cases = {
        padded: "a  b"
        for space in spaces
        for padded in (f"{space}a  b", f"a  b{space}", f" {space}a  b{space} ")
    }
    unchanged = ["", "x", "~x~", "é", "\u200bx\x1c", "\x00", "'", "à", None]
    check(
        text.strip("x"),
        "x string",
        {**cases, " \t": "", **{value: value for value in unchanged}},
    )


def test_strip_to_null_matches_only_exact_null_markers(check):
    cases = {
        " nan\n": None,
        "None": None,
        "\xa0": None,
        None: None,
        "NaN": "NaN",
        "none ": "none",
        "NULL": "NULL",
    }
    check(text.strip_to_null("x"), "x string", {**cases, "": None})
    check(text.strip_all_to_null(["x"])[0], "x string", {**cases, "": None})


def test_title_case_treats_non_alphanumerics_as_word_boundaries(check):
    cases = {
        "vila d'ouro-sul km 12B": "Vila D'Ouro-Sul Km 12b",
        "SÃO  joão 3RIOS": "São  João 3rios",
        "água\tbranca\xa0do_sul": "Água\tBranca\xa0Do_Sul",
        "łódź": "Łódź",
        "": "",
        None: None,
    }
    check(text.title_case(col("x")), "x string", cases)


def test_zero_fill_does_not_truncate(check):
    check(
        text.zero_fill("x", 5),
        "x string",
        {"1003": "01003", "123456": "123456", " 1": "000 1", None: None},
    )


def test_parse_time_accepts_only_one_format(check):
    invalid_inputs = [
        "2018-02-29 10:00:00",
        "2018-09-13 24:00:00",
        "0000-01-01 00:00:00",
        "2018-09-13",
        "2018-9-13 1:2:3",
    ]
    invalid_inputs += [
        "2018-09-13T15:31:26",
        "2018-09-13 15:31:26Z",
        "2018-09-13 15:31:26\n",
        "\t2018-09-13 15:31:26",
        "",
    ]
    valid_cases = {
        " 2018-11-04 00:30:00 ": datetime(2018, 11, 4, 0, 30),
        "0001-01-01 00:00:00": datetime.min,
    }
    check(
        parsing.parse_time("x"),
        "x string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_amount_rounds_half_up_and_rejects_overflow(check):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +7 ": "7",
        "99999999.994": "99999999.99",
        "0" * 50 + "1": "1",
    }
    valid_cases["0.004" + "9" * 60] = "0"
    invalid_inputs = [
        "99999999.995",
        "9" * 60,
        "12,50",
        "$ 19.90",
        "1e3",
        "NaN",
        ".5",
        "5.",
        "٣",
        "",
    ]
    cases = {
        **{raw: Decimal(value) for raw, value in valid_cases.items()},
        **dict.fromkeys(invalid_inputs),
    }
    check(parsing.parse_amount("x"), "x string", cases)


def test_parse_count_drops_fractional_part(check):
    check(
        parsing.parse_count("x"),
        "x string",
        {"3.0": 3, "2.9": 2, "2.999": 3, "-1.5": -1, "3x": None},
    )


def test_full_days_between_rounds_down(check):
    start = datetime(2017, 10, 14, 23, 30)
    days_by_hours = {-25: -2, -24: -1, -1: -1, 0: 0, 23: 0, 24: 1, 191: 7}
    cases = {
        (start, start + timedelta(hours=hours)): days
        for hours, days in days_by_hours.items()
    }
    check(
        times.full_days_between(col("a"), col("b")),
        "a timestamp_ntz, b timestamp_ntz",
        {**cases, (start, None): None},
    )


def test_epoch_micros_ignores_session_time_zone(check):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2017, 10, 15, 0, 30),
        datetime.max,
    ]
    cases = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    check(times.epoch_micros(col("x")), "x timestamp_ntz", cases)


def test_shift_month_crosses_years():
    assert times.shift_month(date(2018, 1, 31), -1) == date(2017, 12, 1)
    assert times.shift_month(date(2018, 12, 1), 13) == date(2020, 1, 1)


def test_money_ratio_equals_exact_half_even_rounding(check):
    randint = random.Random(1).randint
    pairs = (
        [(numerator, 32) for numerator in range(-9, 9)]
        + [(numerator, 20_000) for numerator in range(50)]
        + [(10**10 - 1, 1)]
    )
    pairs += [
        (randint(1 - 10**10, 10**10 - 1), randint(1, 10 ** randint(1, 9)))
        for _ in range(2000)
    ]
    amounts = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in pairs
    ]
    cases = {
        (a, b): float((a / b).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
        for a, b in amounts
    }
    cases[Decimal(1), Decimal(0)] = None
    check(
        numbers.money_ratio(col("a"), col("b")),
        "a decimal(10,2), b decimal(10,2)",
        cases,
    )


def test_selection_score_falls_back_to_non_null_error(check):
    score = accuracy.selection_score(col("a"), col("b"), ScoreWeights(consistency=0.5))
    check(
        score,
        "a double, b double",
        {
            (10.0, 20.0): 17.0,
            (10.0, None): 10.0,
            (None, 20.0): 20.0,
            (None, None): None,
        },
    )


def test_mape_excludes_zero_demand_months(spark):
    rows = [("some", 0, 3.0), ("some", 10, 6.0), ("some", 5, None), ("none", 0, 1.0)]
    metrics = accuracy.error_metrics(col("actual"), col("prediction"))
    scores = create_small_dataframe(
        spark, rows, "name string, actual int, prediction double"
    ).groupBy("name")
    scores = {name: values for name, *values in scores.agg(*metrics.values()).collect()}
    assert scores == {"some": [3.5, 12.5**0.5, 40.0], "none": [1.0, 1.0, None]}
