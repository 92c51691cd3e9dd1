"""Structured Streaming jobs that ingest files from the drop directory.

Each run processes the files that have arrived since the previous run and then stops. Spark's checkpoint
tracks the processed files, and every sink is idempotent, so an interrupted job is safe to restart.
"""
