"""Format-preserving pseudonymisation of personal identifiers, dates and email addresses in pure Spark SQL.

Each validated value is parsed into a tuple of integers, each bounded to a range that keeps the format valid. A keyed
Feistel network permutes these tuples, so the mapping is deterministic across documents, collision-free, and needs no
lookup table or shuffle. As with any permutation, a value may map to itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    format_string,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from shelfcast.llm.frames import let

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: ``read`` parses a valid value into ranged numbers, and ``write`` formats their replacements."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout ``text`` and list the replacements in ``pseudonyms`` as (``kind``, ``value``) structs.

    ``PII_FORMATS`` defines what is detected; the first matching format takes precedence. Values that fail validation,
    such as a card number with a wrong check digit, are left unchanged. The key appears in the query plan, so treat
    plans and event logs as secret.

    Null text stays null, and null or empty text has no pseudonyms. Rows are processed independently, including
    duplicates, so empty input gives empty output. Other columns are preserved, except an existing ``pseudonyms``.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = col("text").cast("string")
    pattern = (
        _LEFT_BOUNDARY
        + "(?:"
        + "|".join(fmt.pattern for fmt in PII_FORMATS)
        + ")"
        + _RIGHT_BOUNDARY
    )
    # Cheap pre-filter: most texts contain no digit or "@" and can skip the full regex.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    docs = docs.withColumn(
        "pseudonyms", transform(matches, lambda value: _pseudonymise_match(value, key))
    )
    pseudonyms = col("pseudonyms")
    return docs.withColumns(
        {
            "text": when(
                F.size(pseudonyms) > 0,
                _interleave(split(text, pattern), pseudonyms["value"]),
            ).otherwise(text),
            "pseudonyms": F.filter(pseudonyms, lambda match: match["kind"].isNotNull()),
        }
    )


def feistel_permute(numbers: Column, secret: Column) -> Column:
    """Map an array of ``ranged_number`` structs bijectively to plain integers within the same ranges.

    Rounds alternate between even and odd positions, shifting each number by a keyed hash of the other half.
    """

    def shift_half(state: Column, round_idx: Column, seed: Column) -> Column:
        def shift(value: Column, i: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws("|", seed, i), 256), 1, 12), 16, 10
            ).cast("bigint")
            low, size = numbers[i]["low"], numbers[i]["size"]
            return when(
                i % 2 == round_idx % 2,
                (low + (value - low + offset) % size).cast("int"),
            ).otherwise(value)

        return transform(state, shift)

    def apply_round(state: Column, round_idx: Column) -> Column:
        other_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2).cast(
            "array<string>"
        )
        seed = sha2(concat_ws("|", secret, F.size(state), round_idx, other_half), 256)
        return let(seed, lambda seed: shift_half(state, round_idx, seed))

    return aggregate(
        sequence(lit(0), lit(FEISTEL_ROUNDS - 1)), numbers["value"], apply_round
    )


def ranged_number(value: Column, low: int | Column, size: int | Column) -> Column:
    """Build a struct holding a number and its allowed replacement range, ``[low, low + size)``."""
    return struct(
        value.cast("int").alias("value"), lit(low).alias("low"), lit(size).alias("size")
    )


def _pseudonymise_match(value: Column, key: str) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the original value if no format accepts it."""

    def build_pseudonym(format_idx: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *[
                    when(format_idx == i, build_expr(fmt))
                    for i, fmt in enumerate(PII_FORMATS)
                ]
            )

        kind = dispatch(lambda fmt: lit(fmt.kind))
        secret = concat_ws("|", lit(key), kind)
        permuted = let(
            dispatch(lambda fmt: fmt.read(value)),
            lambda numbers: feistel_permute(numbers, secret),
        )
        formatted = let(
            permuted, lambda numbers: dispatch(lambda fmt: fmt.write(value, numbers))
        )
        return struct(
            kind.alias("kind"),
            when(format_idx.isNull(), value).otherwise(formatted).alias("value"),
        )

    format_matches = [
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), i))
        for i, fmt in enumerate(PII_FORMATS)
    ]
    return let(coalesce(*format_matches), build_pseudonym)


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments, replacements, lambda segment, repl: concat_ws("", segment, repl)
        ),
        "",
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _interleave(split(value, r"\d"), digits)


def _ranged_in_bucket(value: Column, *bounds: int) -> Column:
    """Build a ranged number restricted to the bucket of consecutive ``bounds`` that contains ``value``."""
    return coalesce(
        *[
            when(value < high, ranged_number(value, low, high - low))
            for low, high in zip(bounds, bounds[1:])
        ]
    )


def _ranged_digits_after(digits: Column, prefix_length: int) -> Column:
    def to_ranged(digit: Column, i: Column) -> Column:
        return when(i < prefix_length, ranged_number(digit, digit, 1)).otherwise(
            ranged_number(digit, 0, 10)
        )

    return transform(digits, to_ranged)


def _card_payload(value: Column) -> Column:
    return _extract_numbers(value, r"\d(?!$)")


def _with_check_digit(value: Column, payload: Column) -> Column:
    """Replace the digits of ``value`` with ``payload`` followed by its Luhn check digit."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return when((i % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(digit)

    checksum = aggregate(
        transform(reverse(payload), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return _replace_digits(value, concat(payload, array(pmod(-checksum, lit(10)))))


def _read_nanp_phone(value: Column) -> Column:
    """Parse a NANP number, preserving whether the area code and exchange start with a valid digit (2-9)."""

    def to_ranged(digit: Column, i: Column) -> Column:
        return when(i.isin(0, 3), _ranged_in_bucket(digit, 0, 2, 10)).otherwise(
            ranged_number(digit, 0, 10)
        )

    return transform(F.slice(_extract_numbers(value), -10, 10), to_ranged)


def _write_nanp_phone(value: Column, digits: Column) -> Column:
    return _replace_digits(
        value,
        concat(array_repeat(lit(1), F.size(_extract_numbers(value)) - 10), digits),
    )


def _read_social_security(value: Column) -> Column:
    """Parse an SSN into ranges that keep it valid: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    return array(
        ranged_number(area - (area > 666).cast("int"), 1, 898),
        ranged_number(group, 1, 99),
        ranged_number(serial, 1, 9999),
    )


def _write_social_security(_: Column, parts: Column) -> Column:
    return format_string(
        "%03d-%02d-%04d", parts[0] + (parts[0] >= 666).cast("int"), parts[1], parts[2]
    )


def _mailbox_characters(value: Column) -> Column:
    return regexp_extract_all(substring_index(value, "@", 1), lit("."), 0)


def _read_mailbox(value: Column) -> Column:
    """Parse an email's local part so that letters map to letters, digits to digits, and symbols are unchanged."""

    def to_ranged(code: Column) -> Column:
        letter = ranged_number(code, ord("a"), 26)
        digit = ranged_number(code, ord("0"), 10)
        symbol = ranged_number(code, code, 1)
        return (
            when(code >= ord("a"), letter)
            .when(code.between(ord("0"), ord("9")), digit)
            .otherwise(symbol)
        )

    return transform(
        _mailbox_characters(lower(value)), lambda char: to_ranged(F.ascii(char))
    )


def _write_mailbox(value: Column, codes: Column) -> Column:
    def restore_case(original: Column, code: Column) -> Column:
        return when(original.between("A", "Z"), upper(F.char(code))).otherwise(
            F.char(code)
        )

    mailbox = array_join(zip_with(_mailbox_characters(value), codes, restore_case), "")
    return concat_ws("@", mailbox, substring_index(value, "@", -1))


# The years 1900 to 2099 span exactly 17 * 4297 days, so each date can be encoded as an (era, day) pair.
_FIRST_DAY = date(1900, 1, 1)
_N_ERAS = 17
_DAYS_PER_ERA = 4297


def _date_format(pattern: str, date_fmt: str) -> PiiFormat:
    def read(value: Column) -> Column:
        days = datediff(try_to_date(value, date_fmt), lit(_FIRST_DAY))
        return array(
            ranged_number(days / _DAYS_PER_ERA, 0, _N_ERAS),
            ranged_number(days % _DAYS_PER_ERA, 0, _DAYS_PER_ERA),
        )

    def write(_: Column, parts: Column) -> Column:
        new_date = date_add(lit(_FIRST_DAY), parts[0] * _DAYS_PER_ERA + parts[1])
        return date_format(new_date, date_fmt)

    return PiiFormat(
        "date",
        pattern,
        read,
        write,
        lambda value: try_to_date(value, date_fmt).isNotNull(),
    )


# A match must not be part of a longer word or number. The only allowed suffix is an ISO 8601 time.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d[./-])"
_RIGHT_BOUNDARY = r"(?!(?!T\d\d:)[A-Za-z\d]|[./-]\d)"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Pseudonyms preserve the email domain, the card's leading network digit and the phone country code.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z\d][\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _read_mailbox,
        _write_mailbox,
    ),
    PiiFormat(
        "phone",
        r"\+1(?:[ .()-]{0,2}\d){10}|(?:1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",
        _read_nanp_phone,
        _write_nanp_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        lambda value: _ranged_digits_after(_extract_numbers(value), 3),
        _replace_digits,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        lambda value: _ranged_digits_after(_card_payload(value), 1),
        _with_check_digit,
        lambda value: _with_check_digit(value, _card_payload(value)) == value,
    ),
    PiiFormat(
        "ssn",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        _read_social_security,
        _write_social_security,
    ),
    PiiFormat(
        "ip",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        lambda value: transform(
            _extract_numbers(value, r"\d+"),
            lambda octet: _ranged_in_bucket(octet, 0, 10, 100, 256),
        ),
        lambda _, octets: array_join(octets, "."),
    ),
    _date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy"),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy"),
    _date_format(rf"{_MONTH} [1-9]\d?, {_YEAR}", "MMMM d, yyyy"),
    _date_format(rf"[1-9]\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
)
