"""The library's jobs, each exposed as a function that takes ``(spark, snapshot_dir)`` and returns a DataFrame.

A snapshot is an export of one deployment as Parquet tables; see `crosstally.queries.snapshot`. Jobs
write any output to new folders under ``spark.checkpoint.dir`` and never modify the snapshot.

Where a result can be expressed in plain SQL, a ``..._SQL`` constant next to the function holds the DuckDB
query. It is a simple, unoptimized reference implementation that the tests compare the Spark job against.
"""
