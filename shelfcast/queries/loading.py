"""Queries for CSV export, warehouse loads and ingestion of the monthly drops."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import arrivals, cleaning
from shelfcast.plans import first_export, monthly_drops
from shelfcast.plans.demand_refresh import refresh_demand
from shelfcast.queries.inputs import (
    read_cleaned_orders,
    create_drop_folder,
    read_removed_order_ids,
    read_initial_tables,
    create_scratch_warehouse,
)
from shelfcast.session import run_in_parallel
from shelfcast.sources.csv import read_csv, write_csv, write_csv_folder
from shelfcast.sources.drops import DropFolder
from shelfcast.sources.parquet import (
    read_drop_table,
    read_drop_tables,
    read_table,
    read_tables,
)
from shelfcast.sources.schemas import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
)
from shelfcast.sources.scratch import scratch_folder
from shelfcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def reviews_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the free-text reviews to CSV and read them back unchanged.

    Reviews contain quotes, line breaks and surrounding whitespace, so they show that exchanging CSV between
    jobs is lossless.
    """
    path = scratch_folder(spark, "reviews")
    row_count = write_csv(read_table(spark, data_dir, REVIEWS), path)
    logger.info("exported %d reviews to %s", row_count, path)
    return read_csv(spark, path, TABLES[REVIEWS].schema)


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned CSV files into an empty warehouse and verify the row counts.

    The nine tables are committed atomically, and only if each has the expected row count. A warehouse
    that already has orders is skipped unless the load is forced.
    """
    cleaned_dir = scratch_folder(spark, "cleaned")
    expected_counts = write_csv_folder(
        spark, cleaning.clean_tables(read_tables(spark, data_dir)), cleaned_dir
    )
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return first_export.load(warehouse, cleaned_dir, expected_counts).drop(
        "rejected_rows"
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files each monthly drop contains, and their shapes.

    There are nine rows per drop. Only the orders file is required; a drop without it is never loaded.
    """
    return create_drop_folder(spark, data_dir).manifest()


def typed_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps of incoming orders; unparseable values become null and are counted."""
    return arrivals.cast_to_schema(read_drop_table(spark, data_dir, ORDERS), ORDERS)


def typed_monthly_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amounts and deadline of incoming items; unparseable values become null and are counted."""
    return arrivals.cast_to_schema(read_drop_table(spark, data_dir, ITEMS), ITEMS)


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders with new ids and return all stored orders with their source drop.

    The merge is insert-only: the first version of an order is kept and never updated. Foreign keys are not
    validated.
    """
    return _merge_drops(spark, data_dir, ORDERS, read_cleaned_orders(spark, data_dir))


def append_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payments with new keys and return all stored payments with their source drop.

    The key is the order id and payment sequence number, so a redelivered file creates no duplicates.
    """
    existing_payments = cleaning.clean_payments(
        read_table(spark, data_dir, PAYMENTS), read_removed_order_ids(spark, data_dir)
    )
    return _merge_drops(spark, data_dir, PAYMENTS, existing_payments.distinct())


def append_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming items, classifying each row as inserted, duplicate, orphan or removed.

    Unlike the monthly load, this never rejects an entire drop. Orphans go to a quarantine table, where they
    can be repaired.
    """
    initial_tables = {
        **read_tables(spark, data_dir, SELLERS, PRODUCTS),
        ORDERS: read_cleaned_orders(spark, data_dir),
        ITEMS: cleaning.clean_items(
            read_table(spark, data_dir, ITEMS), read_removed_order_ids(spark, data_dir)
        ),
    }
    return monthly_drops.merge_items(
        create_scratch_warehouse(spark, initial_tables),
        read_drop_tables(spark, data_dir, ORDERS, ITEMS),
    )


def monthly_increment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each drop atomically, or reject it for a foreign key violation, and log the row outcomes.

    Foreign keys may reference stored rows or rows in the same drop. A drop without orders is also rejected,
    and a rejection does not block later drops. Only new keys are appended.
    """
    return monthly_drops.load_drops(*_prepare_warehouse_and_drops(spark, data_dir))


def demand_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert category demand for each accepted drop and return it alongside the initial values.

    Late-arriving orders and items count towards their purchase month. Only the changed category-months are
    written, and the result matches a full recomputation.
    """
    warehouse, drops = _prepare_warehouse_and_drops(spark, data_dir)
    monthly_drops.load_drops(warehouse, drops)
    return refresh_demand(warehouse)


def _merge_drops(
    spark: SparkSession, data_dir: str, name: str, stored: DataFrame
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, {name: stored})
    monthly_drops.merge_unchecked(
        warehouse, read_drop_tables(spark, data_dir, ORDERS, name), name
    )
    return warehouse.read(name, arrival=True).select(*stored.columns, "drop_month")


def _prepare_warehouse_and_drops(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DropFolder]:
    initial_tables = read_initial_tables(spark, data_dir)
    return tuple(
        run_in_parallel(
            spark,
            lambda: create_scratch_warehouse(spark, initial_tables),
            lambda: create_drop_folder(spark, data_dir),
        )
    )
