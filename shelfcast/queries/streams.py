"""Queries that run the streaming jobs on the monthly drops in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries.inputs import (
    read_categorised_products,
    read_cleaned_orders,
    replay_drops,
    create_scratch_warehouse,
)
from shelfcast.sources.schemas import ARRIVAL_COLUMNS, ITEMS, ORDERS, TABLES
from shelfcast.sources.scratch import scratch_folder
from shelfcast.streaming.demand import update_demand_from_stream
from shelfcast.streaming.orders import ingest_orders
from shelfcast.streaming.quality import update_missing_value_profile


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of order files into the warehouse and return the inserted orders.

    Each file is processed once, late-arriving orders are accepted, and a restart creates no duplicates.
    """
    warehouse = create_scratch_warehouse(
        spark, {ORDERS: read_cleaned_orders(spark, data_dir)}
    )
    state_dir = scratch_folder(spark, "state")
    replay_drops(
        spark,
        data_dir,
        [ORDERS],
        lambda drops: ingest_orders(drops, warehouse, state_dir),
    )
    return warehouse.read(ORDERS, warehouse.parts()[1:], arrival=True).select(
        *TABLES[ORDERS].columns, *ARRIVAL_COLUMNS
    )


def stream_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update category demand from streams of order and item files.

    An item is counted as soon as both it and its order have arrived, regardless of which came first. Orders
    from the initial export are not used.
    """
    products = read_categorised_products(spark, data_dir)
    state_dir = scratch_folder(spark, "state")
    return replay_drops(
        spark,
        data_dir,
        [ORDERS, ITEMS],
        lambda drops: update_demand_from_stream(drops, products, state_dir),
    )


def stream_drop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally profile missing and unparseable values per drop from a stream of item files.

    A rising ``missing_percent`` indicates an upstream format change.
    """
    state_dir = scratch_folder(spark, "state")
    return replay_drops(
        spark,
        data_dir,
        [ITEMS],
        lambda drops: update_missing_value_profile(drops, ITEMS, state_dir),
    )
