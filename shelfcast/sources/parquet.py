"""Readers for the Parquet tables in a data directory: the initial export and the monthly drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import ITEMS, ORDERS, PAYMENTS, TABLES

# Maps each table delivered in monthly drops to the Parquet table holding its rows from all drops.
DROP_TABLES = {
    ORDERS: "monthly_orders",
    ITEMS: "monthly_order_items",
    PAYMENTS: "monthly_order_payments",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name].schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables from the initial export (all nine by default)."""
    return {name: read_table(spark, data_dir, name) for name in names or TABLES}


def read_drop_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name].drop_schema).parquet(
        f"{data_dir}/{DROP_TABLES[name]}.parquet"
    )


def read_drop_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the unparsed rows from all monthly drops for the named tables (all three by default)."""
    return {
        name: read_drop_table(spark, data_dir, name) for name in names or DROP_TABLES
    }
