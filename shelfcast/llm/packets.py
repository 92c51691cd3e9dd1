"""Pack large numbers of tiny records, such as one per word of a corpus, for efficient shuffling.

A Spark row is several times larger than such a record, so a task packs all its records for one bucket into a
single row (a packet), and ``groupBy("bucket").applyInArrow`` unpacks them. The bucket count scales with the
record count, which keeps each bucket small enough for one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, shiftright

from shelfcast.llm.kernels.arrays import (
    Ragged,
    is_run_start,
    mix64,
    run_offsets,
    stable_argsort,
)

RECORDS_PER_BUCKET = 1 << 19


def get_bucket_count(n_records: int | None) -> int:
    return (n_records or 0) // RECORDS_PER_BUCKET + 1


def bucket_hashes(values: np.ndarray) -> np.ndarray:
    """Return uniformly distributed non-negative hashes. A value's bucket is its hash modulo the bucket count."""
    return mix64(values) & np.iinfo(np.int64).max


class PacketSchema:
    """The schema of a packed record type: its field names and NumPy dtypes."""

    def __init__(self, **fields: type):
        self.fields = fields
        self.schema = ", ".join(
            ["bucket bigint", *(f"{name} binary" for name in fields)]
        )

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket. Columns may be 1-D or 2-D, but always unpack as flat arrays."""
        order = stable_argsort(buckets) if buckets.any() else slice(None)
        offsets = run_offsets(is_run_start(buckets[order]))
        packed = {
            name: Ragged(
                offsets * column[:1].size,
                column.astype(dtype, copy=False)[order].ravel(),
            ).to_binaries()
            for (name, dtype), column in zip(self.fields.items(), columns, strict=True)
        }
        return pa.record_batch({"bucket": buckets[order][offsets[:-1]], **packed})

    def unpack(self, packets: pa.Table) -> list[np.ndarray]:
        return [
            Ragged.of_bytes(packets[name].combine_chunks(), dtype).values
            for name, dtype in self.fields.items()
        ]


KEYS = PacketSchema(key=np.int64, item=np.int64, is_shared=np.bool_)


def find_shared_keys(item_keys: DataFrame) -> DataFrame:
    """Unpack each item's 64-bit ``keys`` and return the (``key``, ``item``) pairs whose key occurs more than once."""
    n_buckets = get_bucket_count(
        item_keys.agg(F.sum(shiftright(length("keys"), 3))).first()[0]
    )

    def pack_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = Ragged.of_bytes(batch["keys"], np.int64)
            keys = packed.values
            items = np.repeat(batch["item"].to_numpy(), packed.sizes)
            unique_keys, first_indices, inverse, counts = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            # Route only a key's first occurrence in the batch by key. The rest are already known to be shared, so
            # spread them by item to avoid skew.
            routing_keys = items.copy()
            routing_keys[first_indices] = unique_keys
            yield KEYS.pack(
                bucket_hashes(routing_keys) % n_buckets,
                keys,
                items,
                counts[inverse] > 1,
            )

    def filter_shared_keys(packets: pa.Table) -> pa.Table:
        keys, items, is_shared = KEYS.unpack(packets)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return pa.table({"key": keys, "item": items}).filter(
            is_shared | (counts[inverse] > 1)
        )

    packets = item_keys.select("item", "keys").mapInArrow(pack_keys, KEYS.schema)
    return packets.groupBy("bucket").applyInArrow(
        filter_shared_keys, "key bigint, item bigint"
    )
