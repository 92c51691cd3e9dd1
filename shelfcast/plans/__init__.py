"""Batch jobs that read input folders, run operators and publish results. Each can be safely interrupted and rerun."""
