"""Incremental category demand from orders and items that may arrive late, separately or as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators import arrivals
from shelfcast.operators.cleaning import clean_orders
from shelfcast.plans.demand_refresh import DEMAND_KEY_SCHEMA, iter_pending_deltas
from shelfcast.plans.monthly_drops import append_unseen
from shelfcast.sources.drops import DropFolder
from shelfcast.sources.outputs import CountTable
from shelfcast.sources.schemas import ITEMS, ORDERS, TABLES
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.batches import process_available_batches


def update_demand_from_stream(
    drops: DropFolder, products_df: DataFrame, state_dir: str
) -> DataFrame:
    """Update the demand table from new files and return it. ``products_df`` is the category lookup.

    An item may arrive any number of drops before or after its order, so no watermark could safely evict
    the state of a stream-stream join. Previously seen rows are stored in Parquet tables instead, and each
    micro-batch adds the demand from newly matched orders and items.
    """
    spark = drops.spark
    state_store = Warehouse(spark, f"{state_dir}/seen")
    demand_table = CountTable(
        spark, f"{state_dir}/demand", DEMAND_KEY_SCHEMA, ["demand", "n_items"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        orders_df, items_df = (
            arrivals.cast_to_schema(
                batch_df.where(col("table_name") == name).select(
                    TABLES[name].drop_schema.names
                ),
                name,
            )
            for name in (ORDERS, ITEMS)
        )
        append_unseen(state_store, {ORDERS: clean_orders(orders_df), ITEMS: items_df})
        for label, delta_df in iter_pending_deltas(
            state_store, demand_table, products_df
        ):
            demand_table.add(delta_df.drop("drop_month"), label)

    process_available_batches(
        drops.stream(ORDERS, ITEMS), process_batch, f"{state_dir}/checkpoint"
    )
    return demand_table.read()
