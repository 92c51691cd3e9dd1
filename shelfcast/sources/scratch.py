"""Materialise intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet codec for tables that are mostly hexadecimal IDs, which Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/shelfcast-{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the application directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregated result so that downstream steps do not recompute it."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame,
    folder: str | None = None,
    compression: str | None = None,
    page_rows: int | None = None,
) -> DataFrame:
    """Materialise a large result as Parquet, enabling column pruning and accurate size statistics for joins.

    ``page_rows`` caps the rows per Parquet page, so range scans of sorted data can skip at a finer granularity.
    """
    spark = frame.sparkSession
    path = f"{folder or application_folder(spark)}/stage-{uuid4().hex}"
    options = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    frame.write.options(**options).parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
