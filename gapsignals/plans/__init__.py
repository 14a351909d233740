"""End-to-end queries: functions that take `(spark, data_dir)` and return a DataFrame.

The data directory is read-only and contains each input table as `<name>.parquet`. Queries that
write tables use scratch directories under `spark.checkpoint.dir`. To persist tables, call the
functions in `gapsignals.jobs` and `gapsignals.streaming` with your own output paths.
"""
