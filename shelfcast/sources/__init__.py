"""Schemas and I/O for CSV folders and stored tables. Paths may be on any file system that Spark can access."""
