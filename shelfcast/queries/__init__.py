"""Query entry points, each called as ``query(spark, data_dir)`` on a folder of Parquet tables.

Queries only pass tables to operators and jobs. Those that write output do so in a new folder
under ``spark.checkpoint.dir``; to keep the outputs, call the job in ``shelfcast.plans`` with a path.
"""
