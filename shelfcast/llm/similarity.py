"""Near-duplicate similarity threshold, and clustering of verified pairs into connected components."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.llm.cells import CellBatch, map_cells
from shelfcast.llm.components import component_roots
from shelfcast.llm.frames import Store, salted_join, with_group_totals
from shelfcast.llm.kernels.arrays import Ragged
from shelfcast.llm.kernels.overlap import find_similar_pairs, find_connected_components


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity between word shingle sets for two documents to be linked as near-duplicates."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths: under any global shingle ordering, the prefixes of similar sets overlap."""
        return (
            sizes
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.denominator
            + 1
        )


def group_identical_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the minimum id (``item``) and row count (``copies``) of its ``digest`` group."""
    members = shingle_sets.select("doc_id", "digest")
    aggregations = {"item": (F.min, col("doc_id")), "copies": (F.sum, lit(1))}
    return with_group_totals(members, "digest", "doc_id", **aggregations).drop("digest")


def cluster_candidates(
    candidates: DataFrame,
    members: DataFrame,
    get_filter_keys: Callable[[CellBatch], Sequence[Ragged]],
    similarity: JaccardThreshold,
    store: Store,
) -> DataFrame:
    """Verify candidates and return ``component_id`` and ``n_links`` for each ``doc_id`` from ``group_identical_sets``.

    ``candidates`` is the output of ``assign_cells`` with ``shingles``, ``size`` and ``copies`` columns. A pair is only
    verified if it shares a key in every array from ``get_filter_keys``. Pairs are never shuffled: within each cell,
    an item emits only its link count and the root of its local connected component.
    """

    def verify_batch(batch: CellBatch) -> pa.RecordBatch:
        shingle_sets = Ragged.of_lists(batch.rows["shingles"])
        filter_keys = get_filter_keys(batch)
        items = batch["item"]
        sizes = batch["size"]
        copies = batch["copies"]
        threshold = similarity.ratio
        roots = items.copy()
        n_links = np.zeros(len(items), np.int64)
        for left, right in batch.sides():
            src, dst = find_similar_pairs(
                left, right, shingle_sets, sizes, filter_keys, threshold
            )
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            node_idx, root_idx = find_connected_components(src, dst)
            np.minimum.at(roots, root_idx, items[node_idx])
            roots[node_idx] = roots[root_idx]
        return pa.record_batch(
            {"node": items, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)

    links = store(
        map_cells(candidates, verify_batch, "node bigint, root bigint, n_links bigint")
    )
    nodes = links.drop("root").unionByName(
        component_roots(links, store), allowMissingColumns=True
    )
    nodes = nodes.groupBy(col("node").alias("item")).agg(
        F.min("root").alias("root"), F.sum("n_links").alias("near")
    )
    return salted_join(members, nodes, "item", "doc_id", "left").select(
        "doc_id",
        coalesce("root", "item").alias("component_id"),
        (coalesce("near", lit(0)) + col("copies") - 1).alias("n_links"),
    )
