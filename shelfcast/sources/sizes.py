"""Input size estimates for DataFrames. Estimates only affect the choice of plan, never the result."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Inputs up to this many bytes are safe to broadcast or process in a single task.
SMALL_INPUT_SETTING = "spark.shelfcast.smallInputBytes"
SMALL_INPUT_BYTES = 10 * 1024 * 1024

# This much Parquet input takes about a second on one core once all columns are joined onto its rows.
BYTES_PER_CPU_BOUND_TASK = 256 * 1024

# Target sample size, in input bytes. Sampling reads files totalling at least SAMPLED_FILES_BYTES, and at
# least one in every MAX_FILE_STRIDE files, so that it also detects keys whose rows are clustered.
SAMPLE_BYTES = 4 * 1024 * 1024
SAMPLED_FILES_BYTES = 64 * 1024**3
MAX_FILE_STRIDE = 32


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source files and tables. Unknown sizes are treated as very large."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_small(frame: DataFrame) -> bool:
    """Return whether the inputs are within the size threshold. This bounds the output unless rows fan out."""
    return estimate_input_bytes(frame) <= int(
        frame.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def repartition_if_small(frame: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition a small table before CPU-bound per-row work, which Spark would otherwise run in one task."""
    if not is_small(frame):
        return frame
    n_partitions = min(
        estimate_input_bytes(frame) // BYTES_PER_CPU_BOUND_TASK,
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    return frame.repartition(n_partitions, *id_columns) if n_partitions > 1 else frame


def sample_keys(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Sample enough rows to estimate the key distribution, skipping most files of a very large table."""
    input_bytes = max(estimate_input_bytes(frame), 1)
    if (stride := min(input_bytes // SAMPLED_FILES_BYTES, MAX_FILE_STRIDE)) > 1:
        # The _metadata column is only available on rows read directly from a file source.
        with suppress(AnalysisException):
            file_path = frame.metadataColumn("_metadata")["file_path"]
            frame, input_bytes = (
                frame.where(pmod(xxhash64(file_path), lit(stride)) == 0),
                input_bytes // stride,
            )
    return frame.select(columns).sample(
        min(1.0, max(SAMPLE_BYTES / input_bytes, 1e-6)), seed=0
    )
