"""Date and ``timestamp_ntz`` arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    make_dt_interval,
    sequence,
    trunc,
)

MICROS_PER_SECOND = 1_000_000


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` months and return the first day of that month."""
    year, month = divmod(12 * day.year + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def month_range(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def full_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounded down: 23 hours gives 0, and minus one hour gives -1."""
    calendar_days = datediff(end.cast("date"), start.cast("date"))
    return calendar_days - (end - start < make_dt_interval(calendar_days)).cast("int")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval since 1970-01-01 00:00:00."""
    return timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return call_function(
        "div", interval_since_epoch(timestamp), expr("INTERVAL 1 MICROSECOND")
    )
