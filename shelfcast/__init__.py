"""Monthly demand analytics for marketplaces, on Apache Spark.

* ``functions``: column expressions
* ``operators``: DataFrame transformations
* ``sources``: schemas, CSV directories and stored tables
* ``plans``: batch jobs that read and publish directories
* ``streaming``: streaming jobs that monitor the drop folder
* ``queries``: one entry point per result, run against a directory of Parquet tables
"""

__version__ = "0.1.0"
