"""Batch-level compute kernels that run inside Spark tasks. Partitioning and grouping are left to Spark."""
