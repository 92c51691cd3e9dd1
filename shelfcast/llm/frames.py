"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    transform,
    xxhash64,
)

from shelfcast.llm.kernels.texts import CHUNK_BYTES, iter_chunk_slices
from shelfcast.session import shuffle_partitions
from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import application_folder, stage

Store = Callable[..., DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame as Parquet in shared storage, so it survives executor loss.

    Checkpointed DataFrames no longer need their shuffle files, so eager shuffle cleanup is enabled. Checkpoints are
    deleted when the context exits: use ``stage`` for any result that must outlive it.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Folder(spark, application_folder(spark)).temporary() as folder:
            yield partial(stage, folder=folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def as_text(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def has_unique_ids(docs: DataFrame) -> bool:
    return (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum text per ``doc_id``, breaking ties by row hash. Null-id rows are all kept."""
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", as_text("text").alias("text"), struct("*").alias("row")
    )
    deduplicated = keyed_docs.groupBy("doc_id").agg(
        max_by("row", struct("text", xxhash64(to_json("row")))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return the maximum ``text`` for each non-null ``doc_id``. Text is not shuffled if the ids are already unique."""
    texts = docs.select(
        col("doc_id").cast("bigint"), as_text("text").alias("text")
    ).where("doc_id IS NOT NULL")
    return (
        texts
        if has_unique_ids(docs)
        else texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    )


def join_columns(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup``, which must be unique on ``key``, replacing any existing columns with the same names.

    A shuffle hash join avoids sorting rows that may contain long texts.
    """
    value_cols = [name for name in lookup.columns if name != key]
    df, lookup = df.drop(*value_cols), lookup.select(
        col(key).alias(key), *value_cols
    ).hint("shuffle_hash")
    return df.join(lookup, df[key] == lookup[key], "left").drop(lookup[key])


def with_group_totals(
    df: DataFrame,
    key: str,
    id_col: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-key aggregates, each given as ``(F.min, F.max or F.sum, column)``. Rows with a null key are dropped.

    The aggregation and join are salted, so a skewed key is spread across all tasks and only its partial aggregates
    are combined in a single task. ``df`` is read twice.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(id_col), lit(shuffle_partitions(df.sparkSession)))
    )
    subtotals = salted.groupBy(key, "salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ]
    )
    key_window = Window.partitionBy(key)
    totals = subtotals.withColumns(
        {
            name: agg_func(col(name)).over(key_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, id_col: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the join key to spread its rows across all tasks. ``df`` is read twice.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys need little replication.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(id_col), lit(shuffle_partitions(df.sparkSession)))
    )
    return salted.join(
        salted.select(key, "salt").distinct().join(lookup, key), [key, "salt"], how
    ).drop("salt")


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to texts in chunks of bounded size."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    return arrow_udf(apply_kernel, return_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
