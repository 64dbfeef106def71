"""The named batch jobs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Jobs that keep
results (models, logs, quarantines) write them below ``spark.checkpoint.dir``.
"""
