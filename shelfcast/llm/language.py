"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of a text, or of all texts in a language. Profiles are compared by
out-of-place distance: the sum of the differences between each n-gram's rank in the text and its rank in the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from shelfcast.llm.frames import as_text, make_text_udf
from shelfcast.llm.kernels.arrays import Ragged, find_sorted_positions, concat_ranges
from shelfcast.llm.kernels.texts import iter_chunk_slices, letter_code_points

UNDETERMINED = "und"
# Limits the model size, since every task holds the model in memory.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[l, g]`` is the rank of the hashed n-gram ``grams[g]`` in the profile of language ``l``, or -1 if absent.

    An extra column, filled with -1, represents out-of-vocabulary n-grams.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int
    longest_gram: int

    @classmethod
    def fit(
        cls, training_df: DataFrame, profile_size: int = 1000, longest_gram: int = 3
    ) -> LanguageProfiles:
        """Fit profiles on the full ``text`` of rows with a non-null ``lang``, breaking frequency ties by n-gram hash."""
        labelled_df = training_df.select(
            col("lang").cast("string"), as_text("text").alias("text")
        ).dropna(subset="lang")
        counts_df = labelled_df.mapInArrow(
            partial(_count_ngrams, longest_gram), "lang string, gram bigint, n bigint"
        )
        rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
        ranked_df = (
            counts_df.groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .withColumn("rank", rank)
        )
        top_ngrams = (
            ranked_df.where(col("rank") <= profile_size)
            .limit(MAX_LANGUAGES * profile_size + 1)
            .toArrow()
        )
        languages, rows = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        ngrams, columns = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
        ranks = np.full(
            (len(languages), len(ngrams) + 1), -1, np.min_scalar_type(-profile_size)
        )
        ranks[rows, columns] = top_ngrams["rank"].to_numpy() - 1
        return cls(languages.tolist(), ngrams, ranks, profile_size, longest_gram)

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (1 - distance / maximum possible distance) without a shuffle.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Long texts are not truncated. Ties go to the first language in sort order. Rows are scored independently,
        including duplicates, and empty input gives empty output. Existing columns with these names are overwritten.
        """
        prediction = make_text_udf(self._nearest, "lang string, score double")(
            as_text("text")
        )
        scored_df = docs_df.withColumn("lang_pred", prediction)
        return scored_df.withColumns(
            {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        ngrams, counts = _ngram_hashes(texts, self.longest_gram).counted()
        profiles = (
            ngrams.holding(ngrams.values - (counts << 32))
            .sorted()
            .heads(self.profile_size)
        )
        text_ranks = concat_ranges(0, profiles.sizes)
        columns = find_sorted_positions(self.grams, profiles.values & 0xFFFFFFFF)
        scores = np.zeros((len(self.languages) + 1, len(profiles)))
        for lang_index, ranks in enumerate(self.ranks):
            lang_ranks = ranks[columns]
            distances = profiles.holding(
                np.where(
                    lang_ranks < 0, self.profile_size, np.abs(lang_ranks - text_ranks)
                )
            ).sums()
            scores[lang_index] = 1 - distances / (
                self.profile_size * np.maximum(profiles.sizes, 1)
            )
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.record_batch(
            {"lang": labels, "score": scores[best, np.arange(len(best))]}
        ).to_struct_array()


def _ngram_hashes(texts: pa.Array, longest: int) -> Ragged:
    """Return 32-bit hashes of the character n-grams in each text's lowercased words, space-padded on both sides."""
    code_points = letter_code_points(texts)
    length = len(code_points.values)
    padded = np.append(code_points.values, np.zeros(longest, np.uint32))
    is_letter = padded != 0
    hashes = np.empty((length, longest), np.uint32)
    is_valid = np.empty((length, longest), bool)
    running_hash = np.full(length, 0x811C9DC5, np.uint32)
    within_word = np.ones(length, bool)
    for offset in range(longest):
        hashes[:, offset] = running_hash = (
            running_hash ^ padded[offset : offset + length]
        ) * np.uint32(0x9E3779B1)
        if offset < 2:
            is_valid[:, offset] = (
                is_letter[:length] | is_letter[offset : offset + length]
            )
        else:
            is_valid[:, offset] = within_word = (
                within_word & is_letter[offset - 1 : offset - 1 + length]
            )
    return Ragged(code_points.offsets * longest, hashes.ravel()).where(is_valid.ravel())


def _count_ngrams(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunk_counts = [
                np.unique(
                    _ngram_hashes(texts[rows], longest).values, return_counts=True
                )
                for rows in iter_chunk_slices(texts)
            ]
            ngrams, counts = np.concatenate(chunk_counts, axis=1)
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": totals}
            )
