"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors that model pairwise interactions. This lets the model learn that
an insult and a group name are harmless separately but toxic together, which a linear model cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, substring, xxhash64

from shelfcast.llm.frames import as_text, make_text_udf, texts_by_id, workspace
from shelfcast.llm.kernels.arrays import Ragged, SpooledRows, find_sorted_positions
from shelfcast.llm.kernels.factorization import FactorizationMachine, TrainingConfig
from shelfcast.llm.kernels.texts import letter_code_points, span_hashes, word_spans
from shelfcast.sources.sizes import estimate_input_bytes

# Word prefixes of these lengths are also used as terms, so the model generalises to word forms unseen in training.
STEM_LENGTHS = (3, 4, 5, 6)
# Number of feature hashing buckets. Bounds the model size regardless of vocabulary size.
N_BUCKETS = 1 << 22
# Approximate amount of training data fetched to the driver at a time.
BYTES_PER_FETCH = 1 << 21


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``terms`` holds the sorted hash buckets used as the factorization machine's features."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples_per_class: int = 10_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the full text of the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

        Up to ``max_examples_per_class`` documents per class are sampled by id hash. Spark hashes their terms into
        buckets and sorts the sparse rows. The driver spools them to a temporary file and reads them in batches, so
        they need not fit in memory. Buckets that occur in at least two examples become features.
        Null labels and labels with no matching document are ignored, conflicting labels resolve to toxic, and
        identical texts are deduplicated. If either class is missing, the model predicts a constant score, which is
        below 0.5 unless all examples are toxic.
        """
        texts = texts_by_id(docs).join(
            broadcast(_sample_per_class(labels, max_examples_per_class)), "doc_id"
        )
        texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
        hash_terms_udf = make_text_udf(
            lambda texts: _hash_terms(texts).to_binaries(), "binary"
        )
        with workspace(docs.sparkSession) as store, TemporaryFile() as spool_file:
            hashed_examples = store(
                texts.select("toxic", hash_terms_udf("text").alias("terms"))
            )
            examples = SpooledRows(spool_file)
            targets = []
            doc_freq = np.zeros(N_BUCKETS, np.int32)
            for target, packed_terms in _iter_sorted_examples(hashed_examples):
                buckets = np.frombuffer(packed_terms, np.int32)
                doc_freq[buckets] += 1
                examples.append(buckets)
                targets.append(target)
            is_toxic = np.array(targets, bool)
            is_feature = (doc_freq > 1) & is_toxic.any() & ~is_toxic.all()
            terms = np.flatnonzero(is_feature).astype(np.int32)
            ranks = np.cumsum(is_feature, dtype=np.int32)
            feature_rows = SpooledRows(
                spool_file,
                (ranks[buckets[is_feature[buckets]]] - 1 for buckets in examples),
            )
            return cls(
                terms,
                FactorizationMachine.fit(feature_rows, len(terms), is_toxic, training),
            )

    def probability(self, column: str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no known terms."""
        return make_text_udf(
            partial(_predict_probabilities, self.terms, self.machine), "double"
        )(as_text(column))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the text's ``probability``) and ``predicted`` (1 if score >= 0.5, else 0) without a shuffle.

        Rows are scored independently, including duplicates, so empty input gives empty output. Existing columns with
        the same names are overwritten.
        """
        scored = docs.withColumn("score", self.probability("text"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _predict_probabilities(
    terms: np.ndarray, machine: FactorizationMachine, texts: pa.Array
) -> pa.Array:
    buckets = _hash_terms(texts)
    feature_idx = find_sorted_positions(terms, buckets.values)
    return pa.array(
        machine.probabilities(buckets.holding(feature_idx).where(feature_idx >= 0))
    )


def _hash_terms(texts: pa.Array) -> Ragged:
    """Return the distinct hash buckets of each text's lowercased words and stems. Each unique word is stemmed once."""
    code_points = letter_code_points(texts)
    word_starts, lengths = word_spans(code_points.holding(code_points.values != 0))
    word_hashes, first_idx, word_ids = np.unique(
        span_hashes(code_points.values, word_starts.values, lengths),
        return_index=True,
        return_inverse=True,
    )
    starts, lengths = word_starts.values[first_idx], lengths[first_idx]
    stems = [
        span_hashes(code_points.values, starts, np.minimum(lengths, length), seed=1)
        for length in STEM_LENGTHS
    ]
    word_terms, (doc_words, _) = (
        np.column_stack([word_hashes, *stems]),
        word_starts.holding(word_ids).counted(),
    )
    word_terms = (word_terms % N_BUCKETS).astype(np.int32)
    return Ragged(
        word_terms.shape[1] * doc_words.offsets, word_terms[doc_words.values].ravel()
    ).counted()[0]


def _iter_sorted_examples(examples: DataFrame) -> Iterator[Row]:
    """Iterate over materialised examples, sorted by class and terms.

    Range partitioning uses only a prefix of the terms because Spark collects a sample of the keys to the driver.
    """
    n_partitions = estimate_input_bytes(examples) // BYTES_PER_FETCH + 1
    partitioned = examples.repartitionByRange(
        n_partitions, "toxic", substring("terms", 1, 64)
    )
    return partitioned.sortWithinPartitions("toxic", "terms").toLocalIterator()


def _sample_per_class(labels: DataFrame, max_per_class: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, non_toxic = (
        valid_labels.where(col("toxic") == value) for value in (True, False)
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    return (
        toxic.orderBy(sort_keys)
        .limit(max_per_class)
        .union(non_toxic.orderBy(sort_keys).limit(max_per_class))
    )
