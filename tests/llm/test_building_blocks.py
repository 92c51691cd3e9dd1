"""Tests for hashing, salted joins and aggregations, cell assignment and connected components."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from shelfcast.llm.cells import assign_cells
from shelfcast.llm.components import component_roots
from shelfcast.llm.frames import salted_join, with_group_totals, workspace
from shelfcast.llm.kernels.arrays import Ragged
from shelfcast.llm.kernels.overlap import intersection_sizes
from shelfcast.llm.kernels.texts import shingle_sets, span_hashes
from shelfcast.session import create_small_dataframe
from tests.llm.support import shingles, reference_connected_components
from tests.support import configured, group_rows_by_key


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=20), min_size=1))
def test_span_hashes_match_only_for_equal_spans(texts):
    spans = Ragged.of_bytes(pa.array(texts))
    hashes = span_hashes(spans.values, spans.starts, spans.sizes).tolist()
    assert len(set(texts)) == len(set(hashes)) == len(set(zip(texts, hashes)))


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé \n\x0b\xa0", max_size=30), min_size=1, max_size=30
    ),
    st.integers(1, 5),
)
def test_shingle_intersection_sizes_match_reference(texts, width):
    sets = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [shingles(text, width) for text in texts]
    assert intersection_sizes(sets, sets).tolist() == [
        [len(left & right) for right in expected] for left in expected
    ]


def test_intersection_sizes_count_rare_and_frequent_values():
    membership = np.random.default_rng(0).random((60, 5000)) < np.linspace(0, 0.6, 5000)
    sets = Ragged.of_matrix(np.indices(membership.shape)[1]).where(membership.ravel())
    assert np.array_equal(
        intersection_sizes(sets.take(slice(10)), sets),
        membership[:10].astype(int) @ membership.T,
    )


def test_salting_spreads_skewed_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key"
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        totals_df = with_group_totals(skewed_df, "key", "id", n=(F.sum, lit(1)))
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").agg(count("*").alias("n")), "key", "id"
        )
        for df in (totals_df, joined_df):
            rows = df.select("key", "n", spark_partition_id().alias("task")).collect()
            assert {row.key: row.n for row in rows} == Counter(
                row.key for row in rows
            ) and len(rows) == 9000
            assert max(Counter(row.task for row in rows).values()) < 1500


def test_items_sharing_a_key_are_paired_in_exactly_one_bounded_cell(spark, as_if_huge):
    rng = random.Random(0)
    keys = {
        item: {*rng.sample(range(400), 2), -1 if item % 3 == 0 else 500 + item}
        for item in range(300)
    }
    postings = [(key, item, 1) for item in keys for key in keys[item]]
    with workspace(spark) as store:
        rows = assign_cells(
            create_small_dataframe(
                spark, postings, "key bigint, item bigint, size bigint"
            ),
            store,
        ).collect()
    pair_counts = Counter()
    for (low, high), members in group_rows_by_key(rows, "low", "high").items():
        assert len(members) < 64
        pairs = combinations(sorted(members), 2)
        pair_counts.update(
            (left.item, right.item)
            for left, right in pairs
            if low == high or left.opposite != right.opposite
        )
    assert all(
        pair_counts[pair] == 1
        for pair in combinations(keys, 2)
        if keys[pair[0]] & keys[pair[1]]
    )


def test_connected_components_of_path_and_star_graphs_and_scratch_cleanup(spark):
    nodes = random.Random(0).sample(range(-50, 1000), 200)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:] * 2),
        (nodes[0], nodes[0]),
    ]
    edges_df = create_small_dataframe(
        spark, edges, "node bigint, root bigint"
    ).repartition(4)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(spark, shuffle_conf), workspace(spark) as store:
        roots_df = component_roots(edges_df, store)
        rows = roots_df.collect()
        files = [Path(file.removeprefix("file:")) for file in roots_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert sorted(rows) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
    assert files and not any(file.exists() for file in files)
