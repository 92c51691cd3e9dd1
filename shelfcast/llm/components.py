"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelfcast.llm.frames import Store, salted_join
from shelfcast.llm.kernels.overlap import find_connected_components


def component_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Given (``node``, ``root``) edges, return each ``node`` with the smallest node in its component as ``root``.

    The smallest node itself has no row. In each iteration, a node keeps the edge to its smallest neighbour (its
    parent), reattaches its other edges to that parent, and then points to its grandparent (pointer jumping).
    Paths shrink geometrically until every component is a star graph.
    """
    while True:
        edges = store(
            edges.select("node", "root").mapInArrow(
                _find_local_components, "node bigint, root bigint"
            )
        )
        # Each node now has at most one edge per batch, so only ``root`` can have hot keys.
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_ancestors = salted_join(
            edges, parents.toDF("root", "grandparent"), "root", "node", "left"
        ).join(parents, "node")
        is_parent_edge = col("root") == col("parent")
        edges = store(
            with_ancestors.select(
                when(is_parent_edge, col("node")).otherwise(col("root")).alias("node"),
                coalesce(when(is_parent_edge, col("grandparent")), "parent").alias(
                    "root"
                ),
                (~is_parent_edge | col("grandparent").isNotNull()).alias("moved"),
            )
        )
        if edges.where("moved").isEmpty():
            return edges.select("node", "root").distinct()


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = find_connected_components(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
