"""Tests that contamination detection flags modified benchmark items but not look-alikes. Questions are synthetic."""

import re
from itertools import product

import pytest

from shelfcast.llm.contamination import (
    OverlapThreshold,
    drop_contaminated_docs,
    flag_contaminated_docs,
)
from shelfcast.llm.queries import benchmark_leaks, read_corpus_table
from shelfcast.session import create_small_dataframe
from tests.llm.support import make_documents_df, random_text, add_conflicting_columns
from tests.support import LARGE_TABLE_CONF, configured, group_rows_by_key, physical_plan

TEMPLATE = (
    "{} walks {} {} to the old market and buys {} pears there. {} meets {} at the gate and hands over {} of the {} "
    "pears. How many pears does {} carry home?"
)
QUESTION = TEMPLATE.format("Anna", 3, "km", 12, "Anna", "Ben", 5, 12, "Anna")
SHORT_QUESTION = "what colour has the evening sky"
NUMERIC_QUESTION = "Continue 2 4 8 16 32 64 128 256 512 1024 2048 4096 8192"
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, SHORT_QUESTION),
    (4, NUMERIC_QUESTION),
]
BENCHMARK += [(5, None), (6, ""), (7, "the old market")]
FILLER = random_text(30, "filler")

# Case name -> (document text, expected item IDs, expected reparameterised flag).
CASES = {
    "as it is": (f"{FILLER} {QUESTION} {FILLER}", [1], False),
    "other values": (
        TEMPLATE.format(
            "Éva", "two", "miles", "1,200", "Éva", "Zoe", 7.5, "1,200", "Éva"
        ),
        [1],
        True,
    ),
    "upper case": (QUESTION.upper(), [1], False),
    "other punctuation": (re.sub(r"\W+", ",\n", QUESTION.lower()), [1], False),
    "with an insertion": (
        QUESTION.replace("at the gate", "at the big green gate"),
        [1],
        False,
    ),
    "a long part": (" ".join(QUESTION.split()[:15]), [1], False),
    "at the end of a long text": (
        f"{random_text(50_000, 'long')} {QUESTION}",
        [1],
        False,
    ),
    "all through a long text": (f"{QUESTION} " * 500, [1], False),
    "twice with different values": (
        QUESTION + TEMPLATE.format("Li", 1, "m", 9, "Li", "Anna", 2, 9, "Li"),
        [1],
        True,
    ),
    "short items": (f"{FILLER} {SHORT_QUESTION}? {NUMERIC_QUESTION}", [2, 3, 4], False),
    "inconsistent slots": (
        TEMPLATE.format("Cy", 4, "miles", 20, "Di", "Di", 6, 30, "Ed"),
        [],
        False,
    ),
    "a short part": (" ".join(QUESTION.split()[:9]), [], False),
    "other numbers alone": ("Table 1 2 3 5 7 11 13 17 19 23 29 31 37", [], False),
    "unrelated": (f"{FILLER} the old market", [], False),
    "empty": ("", [], False),
    "null": (None, [], False),
}


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string"), "doc_id"
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    docs_df = make_documents_df(
        spark,
        [
            *(text for text, *_ in CASES.values()),
            (None, QUESTION),
            (None, QUESTION),
            (None, ""),
        ],
    )
    with configured(spark, LARGE_TABLE_CONF):
        flagged_df = flag_contaminated_docs(
            add_conflicting_columns(docs_df, "item_id", "coverage"),
            make_benchmark_df(spark, [*BENCHMARK, (None, FILLER)]),
        )
        return group_rows_by_key(flagged_df.collect(), "doc_id")


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_benchmark_items(verdicts, case):
    (row,), (_, item_ids, reparameterised) = (
        verdicts[list(CASES).index(case)],
        CASES[case],
    )
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_coverage_is_fraction_of_item_tokens_matched(verdicts):
    coverages = [
        verdicts[list(CASES).index(case)][0].coverage
        for case in ("other values", "a long part")
    ]
    assert coverages == [1, 15 / len(QUESTION.split())]


def test_duplicate_rows_with_null_ids_are_flagged_independently(verdicts):
    assert sorted(row.contaminated for row in verdicts[None]) == [False, True, True]


def test_matches_only_full_windows_at_any_position(spark):
    tokens = random_text(12, "item").split()
    cases = list(product(range(5), range(4), range(4), (7, 8)))
    texts = [
        "x " * n_before + " ".join(tokens[start:][:length]) + " y" * n_after
        for start, n_before, n_after, length in cases
    ]
    flagged_df = flag_contaminated_docs(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(1, " ".join(tokens))]),
        OverlapThreshold(min_tokens=1),
    )
    assert [row.contaminated for row in sorted(flagged_df.collect())] == [
        length == 8 for *_, length in cases
    ]


def test_slot_heavy_windows_require_literal_context_and_consistent_values(spark):
    price_template = (
        "{} buys {} kg for ${} and {} buys {} kg for ${}. Who pays more per kg?"
    )
    score_template = (
        "if {} writes down all of the scores that {} got in the last games they are {}"
    )
    items = [
        (1, price_template.format("Tom", 3, 12, "Ann", 5, 20)),
        (2, NUMERIC_QUESTION),
        (3, score_template.format("Jo", "Jo", "7 " * 10)),
    ]
    cases = {
        price_template.format("Bob", 4, 16, "Eve", 7, 21): ([1], 1, True),
        "Bob buys 4 g for €16 and Bob buys 7 lb for £21. Who pays more per kg?": (
            [],
            0,
            False,
        ),
        "Continue 1 2 3 5 7 11 13 17 19 23 29 31 37": ([], 0, False),
        score_template.format("Al", "Al", "9 " * 10): ([3], 1, True),
        score_template.format("Al", "Al", "9 9 9 9 1 2 3 4 5 6"): ([3], 21 / 27, True),
    }
    rows = sorted(
        flag_contaminated_docs(
            make_documents_df(spark, cases), make_benchmark_df(spark, items)
        ).collect()
    )
    assert [(row.item_ids, row.coverage, row.reparameterised) for row in rows] == list(
        cases.values()
    )


def test_drops_contaminated_docs_from_skewed_input_using_salting(
    spark, nothing_is_small
):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [QUESTION, FILLER, None] * 300)
    )
    clean_df = drop_contaminated_docs(docs_df, make_benchmark_df(spark, BENCHMARK))
    assert "_salt" in physical_plan(clean_df)
    assert sorted(clean_df.collect()) == [
        row for row in docs_df.collect() if row.text != QUESTION
    ]


def test_handles_empty_inputs(spark):
    assert flag_contaminated_docs(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK)
    ).isEmpty()
    assert flag_contaminated_docs(
        make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [])
    ).collect() == [(0, False, [], 0.0, False)]


def test_matches_substring_search_on_sample_documents(spark, data_root):
    docs, items = (
        {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in df.collect()}
        for df in (
            read_corpus_table(spark, f"{data_root}/sf0.01", name)
            for name in ("documents", "benchmark")
        )
    )
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in docs.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in benchmark_leaks(spark, f"{data_root}/sf0.01").collect()
    } == expected
