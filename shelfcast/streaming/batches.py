"""Micro-batch processing of the currently available files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.sources.drops import numbered


def process_available_batches(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Call ``handler`` with each new micro-batch and its ID, then stop. A failed batch is replayed on restart."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(numbered(batch_df), batch_id)
    )
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
