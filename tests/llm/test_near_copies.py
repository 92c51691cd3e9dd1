"""Tests for the Jaccard similarity join and MinHash, using brute-force pairwise comparison as the reference."""

from collections import Counter
from fractions import Fraction
from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm.jaccard import jaccard_components
from shelfcast.llm.kernels.arrays import Ragged
from shelfcast.llm.kernels.overlap import find_similar_pairs
from shelfcast.llm.minhash import MinHash, estimate_jaccard
from shelfcast.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from shelfcast.llm.similarity import JaccardThreshold
from shelfcast.session import create_small_dataframe
from tests.llm.support import (
    brute_force_similar_pairs,
    make_corpus_with_duplicates,
    make_documents_df,
    random_text,
    shingles,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import collect_tuples, run_sql

CORPUS = make_corpus_with_duplicates()


def expected_clusters(rows, shingle_words=5, threshold_pct=75):
    edges = brute_force_similar_pairs(rows, shingle_words, threshold_pct)
    component_ids = reference_connected_components(dict(rows), edges)
    n_links = Counter(chain(*edges))
    return [
        (
            doc_id,
            len(shingles(text, shingle_words)),
            component_ids[doc_id],
            n_links[doc_id],
        )
        for doc_id, text in sorted(rows)
    ]


def make_corpus_with_id_edge_cases(spark):
    """Return the corpus with duplicate rows, a null ID, an ID reused with empty text, and conflicting columns."""
    doc_id, text = next(row for row in CORPUS if row[1])
    return add_conflicting_columns(
        make_documents_df(spark, [*CORPUS, *CORPUS[:20], (None, text), (doc_id, "")]),
        "component_id",
    )


def test_join_finds_all_pairs_when_groups_exceed_block_size(spark, as_if_huge):
    assert sorted(
        collect_tuples(jaccard_components(make_corpus_with_id_edge_cases(spark)))
    ) == expected_clusters(CORPUS)


def test_join_is_exact_with_custom_shingle_size_threshold_and_n_orders(spark):
    result_df = jaccard_components(
        make_documents_df(spark, CORPUS),
        JaccardThreshold(shingle_words=2, threshold=0.4),
        n_orders=6,
    )
    assert sorted(collect_tuples(result_df)) == expected_clusters(CORPUS, 2, 40)


def test_matches_reference_sql_on_sample_documents(spark, data_root):
    result_df = near_duplicate_components(spark, f"{data_root}/sf0.1")
    columns, rows = run_sql(f"{data_root}/sf0.1", NEAR_DUPLICATE_COMPONENTS_SQL)
    assert result_df.columns == columns and sorted(collect_tuples(result_df)) == sorted(
        rows
    )


def test_verifies_only_pairs_that_pass_all_filters():
    rows = np.arange(3)
    sets = Ragged.of_matrix(np.array([[1, 2, 3]] * 3))
    filters = [
        Ragged.of_matrix(np.array([[1], [1], [1]])),
        Ragged.of_matrix(np.array([[2], [3], [2]])),
    ]
    pairs = find_similar_pairs(rows, rows, sets, sets.sizes, filters, Fraction(3, 4))
    assert np.transpose(pairs).tolist() == [[0, 2]]


def test_lsh_recovers_clusters_with_high_recall_and_no_false_positives(
    spark, as_if_huge
):
    actual = sorted(
        MinHash().near_copies(make_corpus_with_id_edge_cases(spark)).collect()
    )
    expected = expected_clusters(CORPUS)
    assert [row[:2] for row in actual] == [
        (doc_id, component_id) for doc_id, _, component_id, _ in expected
    ]
    assert all(row.n_links <= n_links for row, (*_, n_links) in zip(actual, expected))
    assert sum(row.n_links for row in actual) >= 0.99 * sum(
        n_links for *_, n_links in expected
    )


def test_minhash_estimates_jaccard_similarity_of_full_texts(spark):
    words = random_text(40_000, "words").split()
    pairs = [
        (" ".join(words[:20_000]), " ".join(words[start:][:20_000]))
        for start in range(0, 20_001, 2500)
    ]
    pairs += [(None, ""), ("", "a"), ("A  b", "a b")]
    pairs_df = create_small_dataframe(spark, pairs, "one string, other string")
    pairs_df = pairs_df.select(
        *[MinHash().fingerprint(name).alias(name) for name in pairs_df.columns]
    )
    estimates = [
        row[0]
        for row in pairs_df.select(estimate_jaccard(col("one"), col("other"))).collect()
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs[:-3]]
    assert estimates[:-3] == pytest.approx(
        [len(left & right) / len(left | right) for left, right in shingle_sets],
        abs=0.12,
    )
    assert (estimates[0], *estimates[-4:]) == (1, 0, 1, 0, 1)


@pytest.mark.parametrize("classes_of", [jaccard_components, MinHash().near_copies])
def test_empty_input_returns_no_clusters(spark, classes_of):
    assert classes_of(make_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardThreshold(threshold=0)
