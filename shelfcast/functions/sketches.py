"""Mergeable approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    when,
    xxhash64,
)

# 2**14 registers: 16 KiB at most per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a sketch, hashing them first to support all types and empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def distinct_estimate(sketch: Column, at_most: Column) -> Column:
    """Estimate the distinct count, capped at ``at_most`` and independent of row order and partitioning.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself forces
    the estimator to use only its registers.
    """
    return least(hll_sketch_estimate(hll_union(sketch, sketch)), at_most)
