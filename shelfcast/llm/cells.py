"""Skew-resistant blocking: co-locate items that share a key without materialising candidate pairs.

Items are assigned to blocks of bounded size, with likely matches grouped together. A cell is a pair of blocks that
share a key, or a block paired with itself, and contains the items that share a key with the opposite block. Two items
with a common key are therefore compared in exactly one cell, and a group of any size is split into bounded cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.frames import Store, salted_join, with_group_totals
from shelfcast.llm.kernels.arrays import is_run_start, run_offsets
from shelfcast.session import shuffle_partitions

# Target number of items per block. A block has fewer if their sizes (shingles, characters) add up to BLOCK_SIZE.
BLOCK_ITEMS = 768
BLOCK_SIZE = 1 << 18


def assign_cells(
    postings: DataFrame, store: Store, passive: str | None = None
) -> DataFrame:
    """Assign postings (``key``, ``item`` and the item's ``size``) to cells, returning one row per item and cell.

    A cell is identified by its block IDs, ``low`` and ``high``. ``opposite`` flags items that are not from ``low``.
    ``passive`` names a boolean column flagging items that need not be compared with each other. These items get
    separate blocks, which are paired only with non-passive blocks.
    """
    flag_columns = [passive] if passive else []
    with_key_stats = with_group_totals(
        postings, "key", "item", first=(F.min, col("item")), holders=(F.sum, lit(1))
    )
    # ``home`` is an item's blocking key: the smallest item it shares a key with. Near-duplicates usually get the same one.
    blocking_keys = with_key_stats.where("holders > 1").groupBy(
        "item", "size", *flag_columns
    )
    blocking_key = xxhash64(F.min("first"), passive) if passive else F.min("first")
    blocking_keys = store(
        blocking_keys.agg(blocking_key.alias("home"), collect_list("key").alias("keys"))
    )
    with_weights = with_group_totals(
        blocking_keys, "home", "item", weight=(F.sum, _item_weight())
    )
    block_postings = store(
        with_weights.select(
            "item",
            *flag_columns,
            _block_id().alias("block"),
            explode("keys").alias("key"),
        )
    )
    candidate_blocks = block_postings.select(
        "key", *flag_columns, col("block").alias("other")
    ).distinct()
    if passive:
        # Passive items join on the bitwise complement of the key, which matches only non-passive blocks.
        complement_key = bitwise_not("key")
        candidate_blocks = candidate_blocks.union(
            candidate_blocks.where(~col(passive)).withColumn("key", complement_key)
        ).drop(passive)
        block_postings = block_postings.withColumn(
            "key", when(col(passive), complement_key).otherwise(col("key"))
        )
    block_pairs = salted_join(block_postings, candidate_blocks, "key", "item")
    return block_pairs.select(
        "item",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        (col("block") > col("other")).alias("opposite"),
    ).distinct()


def assign_small_key_cells(
    postings: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return one cell per key whose items fit in a single block, and the postings of all remaining keys.

    Blocking these items by ``home`` instead could require a separate cell for every pair.
    """
    with_weights = store(
        with_group_totals(postings, "key", "item", weight=(F.sum, _item_weight()))
    )
    fits_in_block = col("weight") <= BLOCK_SIZE
    cells = with_weights.where(fits_in_block).selectExpr(
        "item", "key AS low", "key AS high", "false AS opposite"
    )
    return cells, with_weights.where(~fits_in_block).drop("weight")


def assign_hot_key_cells(postings: DataFrame) -> DataFrame:
    """Assign each item to at most one cell: a block of its largest key group, if that group spans several blocks.

    This is a linear-time first pass. Unlike ``assign_cells``, it does not cover every candidate pair.
    """
    with_weights = with_group_totals(
        postings, "key", "item", weight=(F.sum, _item_weight())
    )
    largest_group = F.max(struct("weight", col("key").alias("home"))).alias("group")
    blocking_keys = (
        with_weights.where(col("weight") > BLOCK_SIZE)
        .groupBy("item")
        .agg(largest_group)
        .select("item", "group.*")
    )
    return blocking_keys.select(
        "item",
        _block_id().alias("low"),
        _block_id().alias("high"),
        lit(False).alias("opposite"),
    )


def _item_weight() -> Column:
    return greatest(col("size"), lit(BLOCK_SIZE // BLOCK_ITEMS))


def _block_id() -> Column:
    return xxhash64("home", pmod(F.hash("item"), ceil(col("weight") / BLOCK_SIZE)))


class CellBatch:
    """A batch of complete cells. Each cell's rows are contiguous, with the ``opposite`` rows last."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.offsets = run_offsets(is_run_start(self["low"], self["high"]))

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def sides(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of both sides of each cell. A block paired with itself appears on both sides."""
        opposite = self["opposite"]
        for indices in np.split(np.arange(len(opposite)), self.offsets[1:-1]):
            is_opposite = opposite[indices]
            yield (
                (indices[~is_opposite], indices[is_opposite])
                if is_opposite.any()
                else (indices, indices)
            )


def map_cells(
    cell_items: DataFrame,
    kernel: Callable[[CellBatch], pa.RecordBatch],
    schema: str,
    is_costly: bool = False,
) -> DataFrame:
    """Apply a kernel to the output of ``assign_cells`` joined with item data, batching many small cells per call.

    Near-duplicates compress so well that Spark would coalesce them into a few partitions. Set ``is_costly`` to fix
    the partition count and keep full parallelism for an expensive kernel.
    """

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_cell_start = int(CellBatch(rows).offsets[-2])
            if last_cell_start:
                yield kernel(CellBatch(rows[:last_cell_start]))
            pending = [rows[last_cell_start:]]
        yield from (kernel(CellBatch(rows)) for rows in pending)

    partition_args = [shuffle_partitions(cell_items.sparkSession)] if is_costly else []
    cells = cell_items.repartition(*partition_args, "low", "high")
    return cells.sortWithinPartitions("low", "high", "opposite").mapInArrow(
        apply_kernel, schema
    )
