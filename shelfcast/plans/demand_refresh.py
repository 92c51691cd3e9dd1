"""Incremental refresh of the warehouse's category demand, without recomputing its history."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.demand import category_demand, compute_demand_deltas
from shelfcast.sources.outputs import CountTable
from shelfcast.sources.schemas import CATEGORY, ITEMS, ORDERS, PRODUCTS
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.warehouse import Warehouse

DEMAND_KEY_SCHEMA = f"year_month date, {CATEGORY} string"
FULL_LOAD = "full-load"


def get_demand_table(warehouse: Warehouse) -> CountTable:
    """Return the demand table for the warehouse's current load."""
    return CountTable(
        warehouse.spark, warehouse.side_folder("demand"), DEMAND_KEY_SCHEMA, ["demand"]
    )


def iter_pending_deltas(
    warehouse: Warehouse, table: CountTable, products: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the label and demand deltas of each increment not yet applied to the table."""
    parts = warehouse.parts()
    applied_labels = table.labels()
    for index, increment in enumerate(parts[1:], start=1):
        label = f"increment-{increment.number}"
        if label not in applied_labels:
            existing_tables, increment_tables = (
                {
                    name: warehouse.read(name, selected_parts, arrival=True)
                    for name in (ORDERS, ITEMS)
                }
                for selected_parts in (parts[:index], [increment])
            )
            yield label, compute_demand_deltas(
                existing_tables, increment_tables, products
            )


def refresh_demand(warehouse: Warehouse) -> DataFrame:
    """Upsert demand for each drop appended since the last refresh, and return the updated table.

    Only the category-months that a drop changes are written, including past months with late-arriving rows.
    ``initial_demand`` is a row's demand as of the full load.
    """
    table = get_demand_table(warehouse)
    full_load = warehouse.parts()[:1]
    if FULL_LOAD not in table.labels():
        table.add(
            category_demand(
                *[warehouse.read(name, full_load) for name in (ORDERS, ITEMS, PRODUCTS)]
            ),
            FULL_LOAD,
        )

    for label, deltas in iter_pending_deltas(
        warehouse, table, warehouse.read(PRODUCTS)
    ):
        deltas = checkpoint(deltas.where(col("demand") > 0).drop("n_items"))
        drop_months = sorted(
            month for (month,) in deltas.select("drop_month").distinct().collect()
        )
        for month in drop_months[:-1]:
            table.add(
                deltas.where(col("drop_month") == month).drop("drop_month"),
                f"{label}-{month}",
            )
        # The last drop's upsert uses the unsuffixed label, which marks the increment as fully applied.
        table.add(
            deltas.where(col("drop_month").isin(drop_months[-1:])).drop("drop_month"),
            label,
        )

    initial_demand = table.read(table.versions()[:1]).withColumnRenamed(
        "demand", "initial_demand"
    )
    return table.read().join(initial_demand, ["year_month", CATEGORY], "left").fillna(0)
