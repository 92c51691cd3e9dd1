"""Data quality monitoring for incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.numbers import percent
from shelfcast.operators.arrivals import count_missing_values
from shelfcast.sources.drops import DropFolder
from shelfcast.sources.outputs import CountTable
from shelfcast.streaming.batches import process_available_batches


def update_missing_value_profile(
    drops: DropFolder, table_name: str, state_dir: str
) -> DataFrame:
    """Update a table's profile of null and unparseable values from new files, and return the profile.

    Each update is labelled with its batch ID, so a replayed batch is not counted twice.
    """
    count_columns = ["n_rows", "null_count", "unreadable_count"]
    profile = CountTable(
        drops.spark,
        f"{state_dir}/profile",
        "drop_month date, column_name string",
        count_columns,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        profile.add(count_missing_values(batch_df, table_name), f"batch-{batch_id}")

    process_available_batches(
        drops.stream(table_name), process_batch, f"{state_dir}/checkpoint"
    )
    missing_count = col("null_count") + col("unreadable_count")
    return profile.read().withColumn(
        "missing_percent", percent(missing_count, col("n_rows"))
    )
