"""String normalisation functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    substr,
    transform,
    upper,
    when,
)

# Characters with the Unicode White_Space property; by default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Placeholders that upstream exports use for missing values, in addition to the empty string.
NULL_MARKERS = ("nan", "None")

_WORD_CHARACTERS = r"\p{L}\p{N}"
# Space-separated words of Latin letters and digits, which ``initcap`` handles correctly.
_PLAIN_WORDS_PATTERN = r"\A[A-Za-z0-9À-ÖØ-Þà-öø-þ ]*\z"


def strip(column: str) -> Column:
    """Remove leading and trailing whitespace."""
    return expr(f"IF({_is_stripped_sql(column)}, `{column}`, {_strip_sql(column)})")


def label(column: str) -> Column:
    """Normalise a status or type label by stripping whitespace and lowercasing."""
    return lower(strip(column))


def strip_to_null(column: str) -> Column:
    """Strip whitespace, then convert empty strings and ``NULL_MARKERS`` to null."""
    return expr(_strip_to_null_sql(column))


def strip_all_to_null(columns: Sequence[str]) -> Column:
    """Apply ``strip_to_null`` to many columns as one array. Per-column expressions would exceed JVM code size limits."""
    columns_sql = ", ".join(f"`{column}`" for column in columns)
    return expr(
        f"transform(array({columns_sql}), text -> {_strip_to_null_sql('text')})"
    )


def _strip_to_null_sql(column: str) -> str:
    return f"""CASE
        WHEN {_is_stripped_sql(column)} AND `{column}` NOT IN {NULL_MARKERS} THEN `{column}`
        WHEN {_strip_sql(column)} NOT IN {(*NULL_MARKERS, "")} THEN {_strip_sql(column)}
    END"""


def _is_stripped_sql(column: str) -> str:
    """Build a fast-path check for visible ASCII at both ends. Nearly all values pass, and it is far cheaper than trimming."""
    return f"`{column}` BETWEEN '!' AND '~' AND substring(binary(`{column}`), -1) BETWEEN X'21' AND X'7E'"


def _strip_sql(column: str) -> str:
    return f"btrim(`{column}`, '{WHITE_SPACE}')"


def title_case(text: Column) -> Column:
    """Capitalise each alphanumeric token. Unlike ``initcap``, this produces "D'Ouro-Sul"."""

    def capitalise(token: Column) -> Column:
        capitalised = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(f"^[{_WORD_CHARACTERS}]"), capitalised).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"), 0
    )
    return when(text.rlike(_PLAIN_WORDS_PATTERN), initcap(text)).otherwise(
        array_join(transform(tokens, capitalise), "")
    )


def zero_fill(text: Column | str, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates longer strings."""
    return lpad(text, greatest(length(text), lit(width)), "0")
