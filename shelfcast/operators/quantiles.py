"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile, shiftright

from shelfcast.sources.sizes import is_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BITS_PER_PASS = 20


def num_passes_required(bit_width: int, *sources: DataFrame) -> int:
    """Return the number of passes needed for values of this bit width, or 1 if all sources are small."""
    return 1 if all(map(is_small, sources)) else -(-bit_width // BITS_PER_PASS)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    probabilities: Mapping[str, float],
    n_passes: int,
    join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``n_values`` and linearly interpolated quantiles of integers or doubles for each group.

    ``df`` has the grouping columns, the value (``units``) and its frequency (``copies``). A single pass uses
    Spark's ``percentile``, which collects a group's distinct values in one task and so suits only small tables.
    Multiple passes use radix selection instead: each pass counts the values per block, and the next
    refines only the blocks that contain a target rank. No task then sorts more than 2**BITS_PER_PASS
    rows per target rank. ``join_hint`` is applied to the selected blocks, a few rows per group, before they
    are joined to the values.
    """
    if n_passes == 1:
        percentiles = percentile("units", list(probabilities.values()), col("copies"))
        quantiles = [percentiles[i].alias(name) for i, name in enumerate(probabilities)]
        return df.groupBy(*group_by).agg(F.sum("copies").alias("n_values"), *quantiles)

    value_sql = "block"
    if dict(df.dtypes)["units"] == "double":
        df, value_sql = _doubles_to_ordinals(df), _BLOCK_TO_DOUBLE_SQL
    positions = {
        name: f"(n_values - 1) * {probability}D"
        for name, probability in probabilities.items()
    }
    predicates = [
        _block_contains_rank(f"{fn}({position})")
        for position in positions.values()
        for fn in ("floor", "ceil")
    ]
    blocks = None
    for shift in range((n_passes - 1) * BITS_PER_PASS, -1, -BITS_PER_PASS):
        blocks = _count_blocks(
            df, group_by, shift, None if blocks is None else join_hint(blocks)
        )
        blocks = blocks.where(" OR ".join([*predicates, "n_values = 0"]))

    def interpolate(position: str) -> Column:
        low, high = (
            f"max(IF({_block_contains_rank(f'{fn}({position})')}, {value_sql}, NULL))"
            for fn in ("floor", "ceil")
        )
        return expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    quantiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return blocks.groupBy(*group_by).agg(
        F.max("n_values").alias("n_values"), *quantiles
    )


def _doubles_to_ordinals(df: DataFrame) -> DataFrame:
    """Encode doubles as order-preserving integers: the sign times the combined exponent and fraction bits."""
    exponent_estimate = "floor(least(log2(greatest(abs(units), pow(2, -1022))), 1023))"
    exponent = "greatest(guess - int(abs(units) < pow(2, guess)) + int(abs(units) >= pow(2, guess + 1)), -1022)"
    significand = "bigint(nanvl(abs(units) / pow(2, exponent), 1) * pow(2, 52))"
    df = df.withColumn("guess", expr(exponent_estimate)).withColumn(
        "exponent", expr(exponent)
    )
    return df.withColumn(
        "units",
        expr(f"bigint(sign(units)) * (shiftleft(exponent + 1022, 52) + {significand})"),
    )


_EXPONENT_BITS = "greatest(shiftright(abs(block), 52), 1)"
_BLOCK_TO_DOUBLE_SQL = f"sign(block) * (abs(block) - shiftleft({_EXPONENT_BITS} - 1, 52)) * pow(2, {_EXPONENT_BITS} - 1075)"


def _block_contains_rank(rank: str) -> str:
    """Return a SQL predicate for whether a block contains the value at this zero-based rank."""
    return f"(below <= {rank} AND {rank} < below + copies)"


def _count_blocks(
    df: DataFrame, group_by: Sequence[str], shift: int, parent_blocks: DataFrame | None
) -> DataFrame:
    """Count the values in and below each block of width 2**shift, restricted to ``parent_blocks`` if given."""
    block = shiftright("units", shift).alias("block")
    frequency = F.sum("copies")
    if parent_blocks is None:
        window = Window.partitionBy(*group_by).orderBy("block")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_counts = df.groupBy(*group_by, block).agg(frequency.alias("copies"))
        n_values = frequency.over(unbounded_window)
        rank_offset = lit(0)
    else:
        window = Window.partitionBy(*group_by, "wider").orderBy("block")
        parents = parent_blocks.select(
            *group_by, col("block").alias("wider"), "below", "n_values"
        )
        candidates = df.withColumn("wider", shiftright("units", shift + BITS_PER_PASS))
        candidates = candidates.join(parents, [*group_by, "wider"])
        block_counts = candidates.groupBy(*parents.columns, block).agg(
            frequency.alias("copies")
        )
        n_values = col("n_values")
        rank_offset = col("below")
    n_below = rank_offset + frequency.over(window) - col("copies")
    return block_counts.select(
        *group_by, "block", "copies", n_below.alias("below"), n_values.alias("n_values")
    )
