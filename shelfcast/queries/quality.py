"""Data quality profiles of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profiling
from shelfcast.plans import first_export
from shelfcast.queries.inputs import create_landing_folder
from shelfcast.sources.parquet import read_drop_tables, read_tables
from shelfcast.sources.scratch import scratch_folder


def raw_folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, nulls, duplicates and foreign key violations of each file in a landing folder.

    Profiling is exploratory, so data quality issues never fail the job; only a missing file does. Null and
    unparseable value counts per column and orphan counts per relationship are also published.
    """
    landing = first_export.read_landing(spark, create_landing_folder(spark, data_dir))
    return first_export.profile(
        spark, landing.tables, scratch_folder(spark, "profile"), landing.unreadable
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column.

    Empty strings and placeholders like 'nan' do not count as null. ``null_rank`` 1 is the column with the
    most nulls in its table.
    """
    return profiling.null_report(read_tables(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per relationship, in the initial export alone and combined with the drops.

    An orphan is a row whose foreign key is null or missing from the parent table, so an inner join would
    silently discard it. A product's category is allowed to be null.
    """
    return profiling.orphan_counts(
        read_tables(spark, data_dir), later=read_drop_tables(spark, data_dir)
    )


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, distinct count and most frequent value of each raw string column."""
    return profiling.text_summary(read_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column without shuffling its values.

    The estimate is deterministic and has a standard error below one percent.
    """
    return profiling.column_cardinality(read_tables(spark, data_dir))
