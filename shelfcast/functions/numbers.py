"""Exact monetary arithmetic, ratios and bucketing."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

CENTS_PER_UNIT = 100


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns, lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is 0."""
    return try_divide(100.0 * numerator, denominator)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return rint(amount.cast("double") * CENTS_PER_UNIT).cast("long")


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast("decimal(20,2)")


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two amounts, rounded half to even at four decimals, or null if ``denominator`` is 0.

    Both operands are integers below 2**47 here, so the floating-point quotient is a rounding tie if and
    only if the exact quotient is. This avoids slow decimal division.
    """
    return (
        rint(try_divide(to_cents(numerator) * 10_000, to_cents(denominator))).cast(
            "long"
        )
        / 10_000
    )


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], lower_bound: float = -math.inf
) -> Column:
    """Return the first label whose upper bound is at least ``value``; null unless ``value`` exceeds ``lower_bound``."""
    bucket = when(value <= lower_bound, None)
    for label, upper_bound in upper_bounds.items():
        bucket = bucket.when(value <= upper_bound, label)
    return bucket
