"""Union, deduplication and ranking helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, row_number, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return F.expr(
        " AND ".join(["true", *(f"`{column}` IS NOT NULL" for column in keys)])
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of duplicate count.
    """
    sort_key = struct(
        *[
            (col(c) if isinstance(c, str) else c).alias(f"_{i}")
            for i, c in enumerate(order_by)
        ]
    )
    value_columns = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), sort_key).alias("first")
    )
    return deduplicated.select(
        [column if column in keys else f"first.{column}" for column in df.columns]
    )


def nulls_last(*columns: Column) -> list[Column]:
    """Build sort expressions for ``first_per_key`` that order nulls last."""
    return [expr for column in columns for expr in (column.isNull(), column)]


def add_rank(
    df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``rank``. Each group is sorted by a single task, so aggregate or limit first."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank. Safe for tables of any size."""
    return add_rank(df.orderBy(*order_by).limit(n), order_by).select(
        "rank", *df.columns
    )
