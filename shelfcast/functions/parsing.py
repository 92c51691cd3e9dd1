"""Parsers for CSV string columns. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trim, when
from pyspark.sql.types import DataType, IntegralType, StringType

# A cast alone would also accept date-only values, time zone offsets, year 0 and exponents.
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_as(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, accepting any format Spark can cast plus integers like ``225.0``."""
    quoted_name = f"`{column.replace('`', '``')}`"
    sql_type = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        # Strip the zero fraction before casting, because each failed cast incurs an exception inside Spark.
        integer_sql = f"IF(contains({quoted_name}, '.'), regexp_replace({quoted_name}, '(?<=[0-9])[.]0* *$', ''), {quoted_name})"
        return expr(f"try_cast({integer_sql} AS {sql_type})")
    return (
        col(quoted_name)
        if isinstance(data_type, StringType)
        else expr(f"try_cast({quoted_name} AS {sql_type})")
    )


def parse_time(text: Column | str) -> Column:
    """Parse a valid timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return _match_or_null(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal with magnitude below 100,000,000, rounding half away from zero to cents."""
    return _match_or_null(text, AMOUNT_PATTERN).try_cast("decimal(10,2)")


def parse_count(text: Column | str) -> Column:
    """Parse an amount and truncate it to an integer, so ``3.0`` becomes 3."""
    return parse_amount(text).cast("int")


def _match_or_null(text: Column | str, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed)
