"""Named jobs.  Each job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the raw input tables as ``<name>.parquet``.
Jobs that write tables put them in the session catalog under the workspace
named by ``spark.checkpoint.dir``.  SQL files beside the modules state what
several jobs return, as DuckDB queries over the raw tables.
"""
