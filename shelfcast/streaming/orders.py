"""Streaming ingestion of orders from incoming drops into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.plans.monthly_drops import merge_unchecked
from shelfcast.sources.drops import DropFolder
from shelfcast.sources.schemas import ORDERS
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.batches import process_available_batches


def ingest_orders(drops: DropFolder, warehouse: Warehouse, checkpoint_dir: str) -> None:
    """Clean new order files and append the orders that are not yet in the warehouse.

    Order IDs are deduplicated against the target table itself, so late orders are never dropped, there is
    no unbounded streaming state, and replaying a batch adds no rows.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_unchecked(warehouse, {ORDERS: batch_df}, ORDERS)

    process_available_batches(drops.stream(ORDERS), process_batch, checkpoint_dir)
