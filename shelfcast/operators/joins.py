"""Skew-aware joins.

A lookup is broadcast only after its size has been checked. Larger lookups use a shuffle join, in which
rows with hot keys are salted across tasks and the matching lookup rows are replicated for each salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfcast.session import shuffle_partitions
from shelfcast.sources.scratch import stage
from shelfcast.sources.sizes import estimate_input_bytes, is_small, sample_keys

# Minimum share of rows for a hot key. Bounds the number of hot keys and keeps them detectable by sampling.
MIN_HOT_SHARE = 0.0001
# Number of salt buckets for each shuffle partition that a hot key would fill.
SALTS_PER_PARTITION = 32

# Prefilter a lookup only if the other side of the join is at most this fraction of its size.
MAX_PREFILTER_SHARE = 0.25
# Maximum Bloom filter size in 64-bit words. With five million keys, the false positive rate is 1-2%.
BLOOM_WORDS = 1 << 20

_SALT = "_salt"
_WORD = "_bloom_word"
_BITS = "_bloom_bits"


def broadcast_if_small(
    lookup: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the lookup is small, or has only a few rows per row of a small ``bounded_by`` table."""
    return (
        broadcast(lookup)
        if is_small(lookup if bounded_by is None else bounded_by)
        else lookup
    )


def materialise_lookup(lookup: DataFrame) -> DataFrame:
    """Materialise a lookup derived from a large table, then broadcast it if its actual size is small."""
    return broadcast_if_small(lookup if is_small(lookup) else stage(lookup))


def prefilter_lookup(
    lookup: DataFrame, df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter a large lookup by the join keys in ``df`` during the scan, to avoid shuffling unmatched rows.

    All matching rows are kept, but false positives are possible, so the actual join is still required.
    """
    if is_small(lookup):
        return lookup
    if is_small(df):
        return lookup.join(
            broadcast(df.select(*join_keys).distinct()), list(join_keys), "left_semi"
        )
    use_bloom_filter = estimate_input_bytes(
        df
    ) <= MAX_PREFILTER_SHARE * estimate_input_bytes(lookup)
    return apply_bloom_filter(lookup, df, join_keys) if use_bloom_filter else lookup


def apply_bloom_filter(
    lookup: DataFrame, df: DataFrame, join_keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the lookup rows whose key may occur in ``df``. Join key types must match on both sides.

    Each key sets three bits in one of ``BLOOM_WORDS`` words, which bounds the broadcast size for any number of keys.
    With 'left_anti', return the complement.
    """
    hashed = xxhash64(*join_keys)
    word_index = shiftrightunsigned(hashed, 18) % BLOOM_WORDS
    one = lit(1).cast("bigint")
    bits = [
        call_function(
            "shiftleft", one, shiftright(hashed, i).bitwiseAND(63).cast("int")
        )
        for i in (0, 6, 12)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = df.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
    might_contain = (word_index == col(_WORD)) & (mask.bitwiseAND(col(_BITS)) == mask)
    return lookup.join(broadcast(bloom_filter), might_contain, how)


class HotKeys:
    """Detect hot keys in the given columns of a table and salt joins on them.

    The table is sampled at most once, and only if a join has to shuffle it. The sample affects only
    partitioning, never the join result. Salts are a hash of ``row_id``. Tables that may contain exact
    duplicates have no row ID and are salted by input partition ID instead. In both cases, a retried
    task assigns the same salts as the failed attempt.
    """

    def __init__(
        self, table: DataFrame, columns: Sequence[str], row_id: Sequence[str] = ()
    ):
        self._table = table
        self._columns = list(columns)
        self._row_id = list(row_id)
        self._partitions = shuffle_partitions(table.sparkSession)

    @cached_property
    def shares(self) -> dict[str, dict[str | None, float]]:
        """Each hot key's share of the rows, by column. A key is hot if it would fill half a shuffle partition."""
        if is_small(self._table):
            return {}
        min_share = max(0.5 / self._partitions, MIN_HOT_SHARE)
        sample = sample_keys(self._table, self._columns)
        counts = sample.unpivot([], self._columns, "name", "value").rollup(
            "name", "value"
        )
        counts = counts.agg(
            count("*").alias("n"), grouping("value").alias("is_total")
        ).where("name IS NOT NULL")
        # At most 1 / min_share values per column can reach the threshold.
        top_counts = counts.orderBy(desc("n")).take(
            len(self._columns) * (int(1 / min_share) + 1)
        )
        hot_keys = {}
        for row in top_counts:
            if not row.is_total and row.n > max(1, min_share * top_counts[0].n):
                hot_keys.setdefault(row.name, {})[row.value] = row.n / top_counts[0].n
        return hot_keys

    def join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup (inner, left, left_semi or left_anti). Keys in ``df`` must come unchanged from the table."""
        df, lookup, join_keys = self._spread(df, lookup, key)
        return df.join(lookup, join_keys, how).drop(_SALT)

    def flag(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str,
        flag_column: str,
        where: Column,
    ) -> DataFrame:
        """Add a boolean column indicating whether the row's key occurs at least once in the lookup.

        ``where`` filters the lookup and may reference columns of ``df`` through ``Column.outer``.
        """
        df, lookup, join_keys = self._spread(df, lookup, key)
        # Without the alias, Spark would resolve the outer references to the lookup's own columns before renaming.
        matches = lookup.withColumnsRenamed(
            {column: f"known_{column}" for column in join_keys}
        ).alias("lookup")
        for column in join_keys:
            matches = matches.where(col(f"known_{column}") == col(column).outer())
        return df.withColumn(flag_column, matches.where(where).exists()).drop(_SALT)

    def _spread(
        self, df: DataFrame, lookup: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        if is_small(lookup):
            return df, broadcast(lookup), [key]
        lookup = prefilter_lookup(lookup, self._table, [key])
        if key not in self.shares:
            return df, lookup, [key]
        n_salts = self._n_salts(key)
        salt_source = F.hash(*self._row_id) if self._row_id else spark_partition_id()
        row_salt = when(n_salts > 1, pmod(salt_source, n_salts)).otherwise(0)
        all_salts = explode(sequence(lit(0), n_salts - 1))
        # Null keys never match, so those lookup rows do not need to be replicated.
        salted_lookup = lookup.where(col(key).isNotNull()).withColumn(_SALT, all_salts)
        return df.withColumn(_SALT, row_salt), salted_lookup, [key, _SALT]

    def _n_salts(self, key: str) -> Column:
        """Return the number of salt buckets for a row's key: 1, or a power of two that grows with the key's share."""
        values_by_salt_count = {}
        for value, share in self.shares[key].items():
            salt_count = 2 ** math.ceil(
                math.log2(share * self._partitions * SALTS_PER_PARTITION)
            )
            values_by_salt_count.setdefault(salt_count, []).append(value)

        def key_is_in(values: Sequence[str | None]) -> Column:
            return coalesce(
                col(key).isin(values), col(key).isNull() & lit(None in values)
            )

        return coalesce(
            *[when(key_is_in(values), n) for n, values in values_by_salt_count.items()],
            lit(1),
        )
