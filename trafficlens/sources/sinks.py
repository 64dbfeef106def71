"""Writers of tables that jobs leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)


def replace_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table (lineage cut at the write).

    The table is read with the schema it was written with, so an empty one can be read too.
    """
    replace_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
