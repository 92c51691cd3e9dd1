"""Tests that pseudonyms are format-preserving, consistent and unique. All numbers, addresses and keys are synthetic."""

import re
from datetime import datetime
from hashlib import sha256
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from shelfcast.llm.frames import let
from shelfcast.llm.pii import (
    FEISTEL_ROUNDS,
    feistel_permute,
    pseudonymise,
    ranged_number,
)
from tests.llm.support import make_documents_df, random_text, add_conflicting_columns
from tests.support import physical_plan

KEY = "made-up key"
# Each list holds the same value in different formats.
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "phone": ["+1 (212) 555-0123", "212-555-0123", "1.212.555.0123", "+12125550123"],
    "ssn": ["667-01-0001"],
    "ip": ["203.0.13.255"],
    "email": ["Jo.Doe+7@mail.example.com", "jo.doe+7@mail.example.com"],
    "date": [
        "2000-02-29",
        "29.02.2000",
        "02/29/2000",
        "29/02/2000",
        "February 29, 2000",
        "29 February 2000",
    ],
}
DATE_NOTATIONS = [
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%B %d, %Y",
    "%d %B %Y",
]
NON_PII_VALUES = [
    "4111111111111112",
    "666-01-0001",
    "256.1.1.1",
    "1.2.3.4.5",
    "1900-02-29",
    "x4111111111111111",
    "4.0",
]


def has_valid_check_digit(card_number):
    digits = [int(digit) for digit in re.findall(r"\d", card_number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value):
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [
        value for variants in PII_VALUES.values() for value in variants
    ] + NON_PII_VALUES
    values += ["+44 20 7946 0958", "+1 (012) 555-0123", "3782 822463 10005"]
    values += [
        f"1.2.{third_octet}.{last_octet}"
        for third_octet in (3, 4)
        for last_octet in range(256)
    ]
    rows = pseudonymise(
        make_documents_df(spark, [f"«{value}», or {value}." for value in values]), KEY
    ).collect()
    return {
        value: (re.fullmatch(r"«(.*)», or \1\.", row.text)[1], row.pseudonyms)
        for value, row in zip(values, rows)
    }


@pytest.mark.parametrize("kind", PII_VALUES)
def test_replaces_pii_preserving_format_and_records_pseudonyms(pseudonyms, kind):
    for value in PII_VALUES[kind]:
        pseudonym, replacements = pseudonyms[value]
        assert pseudonym != value and replacements == [(kind, pseudonym)] * 2
        assert shape(pseudonym) == shape(value) or "February" in value


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    by_kind = {
        kind: [pseudonyms[value][0] for value in variants]
        for kind, variants in PII_VALUES.items()
    }
    (card,) = {re.sub(r"\D", "", card) for card in by_kind["card"]}
    (phone,) = {re.sub(r"\D", "", phone)[-10:] for phone in by_kind["phone"]}
    (email,) = {email.lower() for email in by_kind["email"]}
    (date,) = set(map(datetime.strptime, by_kind["date"], DATE_NOTATIONS))
    assert (
        card[0] == "4"
        and has_valid_check_digit(card)
        and has_valid_check_digit(pseudonyms["3782 822463 10005"][0])
    )
    assert (
        min(phone[0], phone[3]) >= "2"
        and email.endswith("@mail.example.com")
        and 1900 <= date.year < 2100
    )
    assert IPv4Address(by_kind["ip"][0]) and re.fullmatch(
        r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", by_kind["ssn"][0]
    )
    assert re.fullmatch(
        r"\+44 2\d (?!7946 0958)\d{4} \d{4}", pseudonyms["+44 20 7946 0958"][0]
    )
    assert re.fullmatch(
        r"\+1 \([01]\d\d\) (?!555-0123)\d{3}-\d{4}", pseudonyms["+1 (012) 555-0123"][0]
    )


def test_pseudonyms_do_not_collide_and_invalid_values_are_unchanged(pseudonyms):
    assert len({pseudonym for pseudonym, _ in pseudonyms.values()}) == len(pseudonyms)
    assert [pseudonyms[value] for value in NON_PII_VALUES] == [
        (value, []) for value in NON_PII_VALUES
    ]


def test_feistel_network_is_a_permutation_invertible_only_with_its_key(spark):
    domain_sizes = [7, 10, 3]

    def invert_feistel(state, key):
        for round_index in reversed(range(FEISTEL_ROUNDS)):
            seed = sha256(
                "|".join(
                    map(str, [key, 3, round_index, *state[1 - round_index % 2 :: 2]])
                ).encode()
            ).hexdigest()
            for i in range(round_index % 2, 3, 2):
                state[i] = (
                    state[i] - int(sha256(f"{seed}|{i}".encode()).hexdigest()[:12], 16)
                ) % domain_sizes[i]
        return state

    numbers = array(
        *[ranged_number(F.col("id") % size, 0, size) for size in domain_sizes]
    )
    rows = (
        spark.range(210)
        .select(
            numbers["value"], let(numbers, lambda col: feistel_permute(col, lit(KEY)))
        )
        .collect()
    )
    assert sorted(permuted for _, permuted in rows) == sorted(
        original for original, _ in rows
    )
    assert all(
        invert_feistel(list(permuted), KEY) == original for original, permuted in rows
    )
    assert (
        sum(
            invert_feistel(list(permuted), "other key") == original
            for original, permuted in rows
        )
        < 10
    )


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark, pseudonyms):
    long_text, (ip,) = (
        random_text(100_000, "long") + " " + "7" * 50_000,
        PII_VALUES["ip"],
    )
    texts = [
        None,
        "",
        f"{long_text} {ip}",
        ip,
        ip,
        "2000-02-29T10:00:00",
        f"{ip};" * 500,
    ]
    result_df = pseudonymise(
        add_conflicting_columns(make_documents_df(spark, texts), "pseudonyms"), KEY
    )
    replacements = {value: pseudonyms[value][0] for value in (ip, "2000-02-29")}
    expected = [
        text
        and re.sub("|".join(replacements), lambda match: replacements[match[0]], text)
        for text in texts
    ]
    assert [(row.text, len(row.pseudonyms)) for row in result_df.collect()] == list(
        zip(expected, [0, 0, 1, 1, 1, 1, 500])
    )
    assert pseudonymise(make_documents_df(spark, []), KEY).isEmpty()
    assert not re.search(
        "Python|Exchange", physical_plan(pseudonymise(spark.range(1).toDF("text"), KEY))
    )
    with pytest.raises(ValueError, match="key"):
        pseudonymise(result_df, "")
