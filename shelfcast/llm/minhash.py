"""MinHash text fingerprints and near-duplicate clustering with banded locality-sensitive hashing (LSH)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    sequence,
    size,
    substring,
)

from shelfcast.llm.cells import CellBatch, assign_cells
from shelfcast.llm.frames import as_text, let, make_text_udf, texts_by_id, workspace
from shelfcast.llm.kernels.arrays import Ragged
from shelfcast.llm.kernels.signatures import MinHasher
from shelfcast.llm.packets import find_shared_keys
from shelfcast.llm.similarity import (
    JaccardThreshold,
    group_identical_sets,
    cluster_candidates,
)
from shelfcast.operators.joins import apply_bloom_filter
from shelfcast.sources.scratch import stage


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with signatures of ``n_bands * band_rows`` values, one per permutation of the shingle hashes.

    Texts with similarity ``s`` share a band with probability ``1 - (1 - s ** band_rows) ** n_bands``. By default that
    is 99.85% at 0.75, 99.99% at 0.8, and 0.02% at 0.1.
    """

    similarity: JaccardThreshold = JaccardThreshold()
    n_bands: int = 24
    band_rows: int = 5
    seed: int = 0

    def fingerprint(self, column: str) -> Column:
        """Return a fingerprint of the full text, with two bytes per MinHash value.

        Identical texts have the same fingerprint. Null texts and texts without words all share one fingerprint.
        """
        return make_text_udf(self._signer().fingerprints, "binary")(as_text(column))

    def near_copies(self, docs: DataFrame) -> DataFrame:
        """Cluster near duplicates, returning one row per ``doc_id`` with ``component_id`` and ``n_links``.

        Two documents are linked if they share a band and their exact Jaccard similarity is at least the threshold.
        ``component_id`` is the smallest id in the connected component. Null texts and texts without words have no
        links. Texts are never truncated. Rows that share an id are treated as one document with the greatest of their
        texts, rows with a null id are dropped, and other columns are ignored. Empty input gives an empty result.
        """
        sketch_udf = make_text_udf(
            self._signer().sketches, "size bigint, digest binary, keys binary"
        )
        shingles_udf = make_text_udf(self._signer().shingles, "array<bigint>")
        with workspace(docs.sparkSession) as store:
            texts = texts_by_id(docs)
            sketches = store(
                texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
                    "doc_id", "sketch.*"
                )
            )
            members = store(group_identical_sets(sketches.where("size > 0")))
            representatives = store(
                members.where("item = doc_id").join(sketches.drop("digest"), "doc_id")
            )
            postings = store(
                find_shared_keys(representatives).join(
                    representatives.select("item", "size"), "item"
                )
            )
            candidate_texts = apply_bloom_filter(
                texts, postings.select(col("item").alias("doc_id")), ["doc_id"]
            )
            shingle_sets = candidate_texts.select(
                col("doc_id").alias("item"), shingles_udf("text").alias("shingles")
            )
            candidates = (
                assign_cells(postings, store)
                .join(representatives, "item")
                .join(shingle_sets, "item")
            )
            clusters = cluster_candidates(
                candidates, members, _get_band_keys, self.similarity, store
            )
            return stage(
                sketches.join(clusters, "doc_id", "left").select(
                    "doc_id",
                    coalesce("component_id", "doc_id").alias("component_id"),
                    coalesce("n_links", lit(0)).alias("n_links"),
                )
            )

    def _signer(self) -> MinHasher:
        return MinHasher(
            self.similarity.shingle_words, self.n_bands, self.band_rows, self.seed
        )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of MinHash values on which two fingerprints agree."""

    def compute_match_fraction(pair: Column) -> Column:
        starts = sequence(lit(1), length(pair[0]), lit(2))
        matches = F.filter(
            starts,
            lambda start: substring(pair[0], start, 2) == substring(pair[1], start, 2),
        )
        return size(matches) / size(starts)

    return let(array(left, right), compute_match_fraction)


def _get_band_keys(cells: CellBatch) -> list[Ragged]:
    return [Ragged.of_bytes(cells.rows["keys"], np.int64)]
