"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of the shingles, two similar sets must share a shingle in their prefixes. A candidate pair
is therefore verified only if it passes the prefix filter under every ordering (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013). The first ordering, by ascending frequency, generates candidates.
The rest are pseudo-random. Shingles unique to one document always sort first, so only their count is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    size,
    when,
)

from shelfcast.llm.cells import CellBatch, assign_cells
from shelfcast.llm.frames import (
    join_columns,
    has_unique_ids,
    deduplicate_by_id,
    texts_by_id,
    workspace,
)
from shelfcast.llm.kernels.arrays import (
    Ragged,
    is_run_start,
    mix64,
    find_sorted_positions,
    run_offsets,
)
from shelfcast.llm.kernels.texts import (
    LARGE_CHUNK_BYTES,
    split_batches,
    set_digests,
    shingle_sets,
)
from shelfcast.llm.packets import PacketSchema, get_bucket_count, bucket_hashes
from shelfcast.llm.similarity import (
    JaccardThreshold,
    group_identical_sets,
    cluster_candidates,
)
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import stage

# Hot (most frequent) shingles are spread across all buckets. Their list is sent to every task, so its size is capped.
MAX_HOT_SHINGLES = 1 << 15
MIN_HOT_HOLDERS = 256
# Sentinel document frequency for the least frequent hot shingle. The others are offset from it by rank.
HOT_FREQUENCY = 1 << 30

POSTINGS = PacketSchema(shingle=np.int64, doc_id=np.int64)
COUNTED_POSTINGS = PacketSchema(shingle=np.int64, doc_id=np.int64, frequency=np.int32)


def jaccard_components(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    n_orders: int = 3,
) -> DataFrame:
    """Cluster similar documents, returning ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    ``component_id`` is the minimum id in the document's connected component. ``n_links`` is the number of other
    documents whose similarity to it meets the threshold (inclusive). Shingles are compared by 64-bit hash.

    Null texts and texts without words have no shingles or links. Texts are never truncated. Rows with the same id
    are treated as one document using their maximum text, rows with a null id are dropped, and other columns are
    ignored. Empty input yields an empty result.
    """
    if n_orders < 1:
        raise ValueError("at least one order is needed")
    with workspace(docs.sparkSession) as store:
        texts = texts_by_id(docs)
        shingle_stats = store(
            texts.mapInArrow(
                partial(_compute_shingle_stats, similarity), _SHINGLE_STATS_SCHEMA
            )
        )
        sizes = shingle_stats.select(inline("documents"))
        sets = store(
            _build_candidate_sets(
                texts, sizes, _find_hot_shingles(shingle_stats), similarity
            )
        )
        members = store(group_identical_sets(sets))
        representatives = join_columns(sets, members, "doc_id").where("item = doc_id")
        representatives = store(_drop_unshared_shingles(representatives))
        cells = assign_cells(
            representatives.select("item", "size", explode("prefix").alias("key")),
            store,
        )
        candidates = cells.join(representatives.drop("prefix"), "item")
        components = cluster_candidates(
            candidates,
            members,
            partial(_get_prefix_shingles, similarity, n_orders),
            similarity,
            store,
        )
        return stage(
            sizes.join(components, "doc_id", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep the document with the minimum id in each component, plus rows with a null id, preserving all columns.

    Rows with the same id are deduplicated to one with the maximum text, which is the text used for comparison.
    """
    duplicate_ids = (
        jaccard_components(docs, similarity)
        .where("component_id <> doc_id")
        .select("doc_id")
    )
    retained_docs = docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    return retained_docs if has_unique_ids(docs) else deduplicate_by_id(retained_docs)


_SHINGLE_STATS_SCHEMA = (
    "documents array<struct<doc_id: bigint, lot: bigint, size: bigint>>, "
    "repeated array<struct<shingle: bigint, holders: bigint>>"
)


def _compute_shingle_stats(
    similarity: JaccardThreshold, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk with its shingle set sizes and the shingles that occur in several of its documents."""

    def to_struct_list(**fields: np.ndarray) -> pa.Array:
        records = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays([0, len(records)], records)

    for chunk in split_batches(batches, LARGE_CHUNK_BYTES):
        ids = chunk["doc_id"].to_numpy()
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        shingles, doc_counts = np.unique(sets.values, return_counts=True)
        yield pa.record_batch(
            {
                "documents": to_struct_list(
                    doc_id=ids, lot=bucket_hashes(ids), size=sets.sizes
                ),
                "repeated": to_struct_list(
                    shingle=shingles[doc_counts > 1], holders=doc_counts[doc_counts > 1]
                ),
            }
        )


def _find_hot_shingles(shingle_stats: DataFrame) -> np.ndarray:
    """Return the shingles repeated most within chunks, by ascending frequency. They affect the plan, not the result."""
    doc_counts = (
        shingle_stats.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot_shingles = doc_counts.where(col("holders") >= MIN_HOT_HOLDERS).orderBy(
        desc("holders"), "shingle"
    )
    return np.array(
        [row.shingle for row in reversed(hot_shingles.take(MAX_HOT_SHINGLES))], np.int64
    )


def _build_candidate_sets(
    texts: DataFrame,
    sizes: DataFrame,
    hot_shingles: np.ndarray,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return documents with enough shared ``shingles`` to possibly match, with those shingles sorted rarest first."""
    n_buckets = get_bucket_count(sizes.agg(F.sum(col("size") + 1)).first()[0])
    hot_ranks = np.argsort(hot_shingles)
    hot_shingles = hot_shingles[hot_ranks]

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, LARGE_CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            ids = np.repeat(chunk["doc_id"].to_numpy(), sets.sizes)
            partition_keys = np.where(
                _is_in(sets.values, hot_shingles), ids, sets.values
            )
            yield POSTINGS.pack(
                bucket_hashes(partition_keys) % n_buckets, sets.values, ids
            )

    def count_frequencies(packets: pa.Table) -> pa.Table:
        shingles, ids = POSTINGS.unpack(packets)
        distinct_shingles, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        hot_positions = find_sorted_positions(distinct_shingles, hot_shingles)
        frequencies[hot_positions[hot_positions >= 0]] = (
            HOT_FREQUENCY + hot_ranks[hot_positions >= 0]
        )
        shared_indices = np.flatnonzero(frequencies[inverse] > 1)
        ids = ids[shared_indices]
        shingles = shingles[shared_indices]
        frequencies = frequencies[inverse[shared_indices]]
        return pa.table(
            COUNTED_POSTINGS.pack(
                bucket_hashes(ids) % n_buckets, shingles, ids, frequencies
            )
        )

    def assemble_bucket(packets: pa.Table, documents: pa.Table) -> pa.Table:
        return _assemble_sets(packets, documents, similarity)

    shared_postings = (
        texts.mapInArrow(emit_postings, POSTINGS.schema)
        .groupBy("bucket")
        .applyInArrow(count_frequencies, COUNTED_POSTINGS.schema)
    )
    documents = sizes.withColumn("bucket", col("lot") % n_buckets)
    return (
        shared_postings.groupBy("bucket")
        .cogroup(documents.groupBy("bucket"))
        .applyInArrow(assemble_bucket, _SETS_SCHEMA)
    )


def _is_in(hashes: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    """Test membership in ``sorted_lookup``. A low-bits prefilter rejects most hashes much faster than binary search."""
    bitmap = np.zeros(32 * MAX_HOT_SHINGLES, bool)
    bitmap[sorted_lookup & (len(bitmap) - 1)] = True
    is_member = bitmap[hashes & (len(bitmap) - 1)]
    is_member[is_member] = find_sorted_positions(sorted_lookup, hashes[is_member]) >= 0
    return is_member


_SETS_SCHEMA = (
    "doc_id bigint, size bigint, shingles array<bigint>, digest binary, "
    "prefix_length bigint, lowest_frequency int, n_rarest bigint"
)


def _assemble_sets(
    packets: pa.Table, documents: pa.Table, similarity: JaccardThreshold
) -> pa.Table:
    shingles, ids, frequencies = COUNTED_POSTINGS.unpack(packets)
    order = np.lexsort((shingles, frequencies, ids))
    sets = Ragged(run_offsets(is_run_start(ids[order])), shingles[order])
    ids = ids[order[sets.starts]]
    frequencies = frequencies[order]
    documents = documents.sort_by("doc_id")
    sizes = documents["size"].to_numpy()[
        np.searchsorted(documents["doc_id"].to_numpy(), ids)
    ]
    n_unshared = sizes - sets.sizes
    min_frequencies = frequencies[sets.starts]
    # A set with unshared shingles cannot equal any other, so salt its digest with the document id.
    salted_sets = sets.holding(
        sets.values ^ np.repeat(np.where(n_unshared > 0, mix64(ids), 0), sets.sizes)
    )
    prefix_lengths = similarity.prefix_lengths(sizes) - n_unshared
    columns = {
        "doc_id": ids,
        "size": sizes,
        "shingles": sets.to_lists(),
        "digest": set_digests(salted_sets),
        "prefix_length": prefix_lengths,
        "lowest_frequency": min_frequencies,
        "n_rarest": sets.where(
            frequencies == np.repeat(min_frequencies, sets.sizes)
        ).sizes,
    }
    return pa.table(columns).filter(prefix_lengths > 0)


def _drop_unshared_shingles(representatives: DataFrame) -> DataFrame:
    """Drop shingles that occur only in a set and its exact duplicates, then drop sets left with an empty prefix."""
    n_unshared = when(
        col("lowest_frequency") == least("copies", lit(HOT_FREQUENCY - 1)),
        col("n_rarest"),
    )
    n_unshared = n_unshared.otherwise(0).cast("int")
    prefix_length = col("prefix_length").cast("int") - n_unshared
    return representatives.where(prefix_length > 0).select(
        "item",
        "size",
        "copies",
        F.slice("shingles", n_unshared + 1, size("shingles")).alias("shingles"),
        F.slice("shingles", n_unshared + 1, prefix_length).alias("prefix"),
    )


def _get_prefix_shingles(
    similarity: JaccardThreshold, n_orders: int, cells: CellBatch
) -> list[Ragged]:
    """Return the shared shingles in each set's prefix under each global ordering."""
    sets = Ragged.of_lists(cells.rows["shingles"])
    sizes = cells["size"]
    prefix_lengths = similarity.prefix_lengths(sizes) - (sizes - sets.sizes)
    permutations = (
        sets.holding(mix64(sets.values, seed)).sorted() for seed in range(1, n_orders)
    )
    return [
        sets.heads(prefix_lengths),
        *(permuted.heads(prefix_lengths) for permuted in permutations),
    ]
