"""Input readers and setup helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.operators.demand import category_demand
from shelfcast.operators.master import join_master, standardise_text
from shelfcast.operators.series import MonthlySeries
from shelfcast.sources.csv import write_csv_folder
from shelfcast.sources.drops import DropFolder
from shelfcast.sources.parquet import read_drop_tables, read_table, read_tables
from shelfcast.sources.schemas import (
    CATEGORY,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
)
from shelfcast.sources.scratch import scratch_folder
from shelfcast.sources.warehouse import Warehouse

Result = TypeVar("Result")


def read_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_table(spark, data_dir, ORDERS))


def read_removed_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.removed_order_ids(read_table(spark, data_dir, ORDERS))


def read_categorised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products and repair their categories, leaving their measurements unchanged."""
    return cleaning.repair_categories(
        read_table(spark, data_dir, PRODUCTS), read_table(spark, data_dir, TRANSLATION)
    )


def read_demand_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the orders, items and products used to compute demand."""
    return (
        read_cleaned_orders(spark, data_dir),
        read_table(spark, data_dir, ITEMS),
        read_categorised_products(spark, data_dir),
    )


def read_category_series(spark: SparkSession, data_dir: str) -> MonthlySeries:
    return MonthlySeries.of(category_demand(*read_demand_inputs(spark, data_dir)))


def read_sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reduced master table for sales metrics, without sellers, reviews or imputed measurements."""
    tables = {
        **read_tables(spark, data_dir, CUSTOMERS, ITEMS, PAYMENTS),
        ORDERS: read_cleaned_orders(spark, data_dir),
        PRODUCTS: standardise_text(
            read_categorised_products(spark, data_dir), [CATEGORY]
        ),
    }
    return standardise_text(join_master(tables), ["order_id"])


def read_initial_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the tables of the initial export that monthly drops append to or reference."""
    raw_tables = read_tables(spark, data_dir, CUSTOMERS, SELLERS, ITEMS, PAYMENTS)
    removed_ids = read_removed_order_ids(spark, data_dir)
    return {
        **raw_tables,
        PRODUCTS: read_categorised_products(spark, data_dir),
        ORDERS: read_cleaned_orders(spark, data_dir),
        ITEMS: cleaning.clean_items(raw_tables[ITEMS], removed_ids),
        PAYMENTS: cleaning.clean_payments(raw_tables[PAYMENTS], removed_ids),
    }


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the initial export to a landing folder as nine CSV files and return its path."""
    folder = scratch_folder(spark, "landing")
    write_csv_folder(spark, read_tables(spark, data_dir), folder)
    return folder


def create_drop_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    """Write each monthly drop to its own CSV folder."""
    drops = DropFolder(spark, scratch_folder(spark, "drops"))
    drops.deliver(read_drop_tables(spark, data_dir))
    return drops


def create_scratch_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Warehouse:
    """Create a warehouse in the scratch folder and load the given tables into it."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.load(tables)
    return warehouse


def replay_drops(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    run_stream: Callable[[DropFolder], Result],
) -> Result:
    """Replay the drops in order: run the stream on the backlog, then restart it for the latest drop."""
    drops = DropFolder(spark, scratch_folder(spark, "drops"))
    months = drops.prepare(read_drop_tables(spark, data_dir, *table_names))
    if backlog := months[:-1]:
        drops.release(backlog)
        run_stream(drops)
    drops.release(months[-1:])
    return run_stream(drops)
