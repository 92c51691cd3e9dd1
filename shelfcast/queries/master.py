"""Queries for the master table, its derived columns and the monthly base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.derived import order_time_columns, review_columns
from shelfcast.operators import master
from shelfcast.operators.demand import build_monthly_base
from shelfcast.plans import marts
from shelfcast.queries.inputs import read_sold_items
from shelfcast.sources.parquet import read_table, read_tables
from shelfcast.sources.schemas import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS
from shelfcast.sources.scratch import scratch_folder


def master_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to its order, customer, product, seller, first payment and one review.

    Items without a matching order, customer or product are excluded. The review with the highest id is
    used. A duplicate payment row duplicates the rows of its order.
    """
    return master.join_master_with_duplicates(
        master.prepare_master_inputs(read_tables(spark, data_dir))
    )


def master_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated master table with joined and derived columns and standardised text.

    It has one row per order item, regardless of order status, and is the starting point for all sales
    analysis.
    """
    tables = master.prepare_master_inputs(read_tables(spark, data_dir))
    return marts.build_master(tables, scratch_folder(spark, "master")).table


def order_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, delivery durations and delivery speed for each raw order."""
    derived_columns = order_time_columns()
    return (
        read_table(spark, data_dir, ORDERS)
        .withColumns(derived_columns)
        .select("order_id", *derived_columns)
    )


def item_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive volume, value, ratios and business segments for each raw item."""
    return master.item_values(
        *read_tables(spark, data_dir, ITEMS, PRODUCTS, PAYMENTS).values()
    )


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive message length and sentiment for each raw review."""
    derived_columns = review_columns()
    return (
        read_table(spark, data_dir, REVIEWS)
        .withColumns(derived_columns)
        .select("review_id", "order_id", *derived_columns)
    )


def monthly_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gap-filled sales per category and month, with next month's demand as the target.

    Only delivered orders count. Months without sales are zero-filled, so that a lag of one row is a lag
    of one month. The last month has no target and is excluded.
    """
    return marts.build_monthly_base(
        read_sold_items(spark, data_dir), scratch_folder(spark, "monthly-base")
    ).table


def monthly_base_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row, category and month counts and the date range of the monthly base table."""
    return marts.coverage(build_monthly_base(read_sold_items(spark, data_dir)))


def inventory_impact_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's last-value forecast error as overstock or stockout, in orders and revenue.

    Errors are valued at that month's revenue per order, which is undefined for a month without orders.
    Stockouts are negative.
    """
    return _inventory_impact(spark, data_dir)["detail"]


def inventory_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the overstock, stockout and revenue impact of last-value forecasting per category."""
    return _inventory_impact(spark, data_dir)["summary"]


def _inventory_impact(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return marts.report_inventory_impact(
        build_monthly_base(read_sold_items(spark, data_dir)),
        scratch_folder(spark, "impact"),
    )
