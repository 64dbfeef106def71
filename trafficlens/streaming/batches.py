"""Idempotent per-batch output folders and helpers to run and read streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Folders and batch ids that ``write_batch`` has written in this process.
_written: set[tuple[str, int]] = set()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows so that replaying the batch replaces them.

    Rows land in ``root/[<partitions>/]batch_id=<id>``; with ``partition_by``
    (for example a date) only the partitions this batch touches are replaced.
    """
    _written.add((root, batch_id))
    if not partition_by:
        df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        return
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, "batch_id").parquet(root)


def drop_batches(spark: SparkSession, root: str, upto: int) -> None:
    """Delete the batches up to ``upto`` below ``root`` that this process has written, dates or other partitions included.

    Nothing may still need them. Batches of earlier processes stay.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for own in sorted(w for w in _written if w[0] == root and w[1] <= upto):
        for pattern in (f"{root}/batch_id={own[1]}", f"{root}/*/batch_id={own[1]}"):
            path = jvm.org.apache.hadoop.fs.Path(pattern)
            files = path.getFileSystem(conf)
            for found in files.globStatus(path) or ():
                files.delete(found.getPath(), True)
        _written.remove(own)


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str | None = None, source: str = "parquet") -> DataFrame:
    """All batches written below ``root`` (with their ``batch_id`` column, which ``schema`` may leave out).

    With a schema, a folder that no batch has written to yet is an empty table; every other error is raised.
    """
    if schema is None:
        return spark.read.load(root, source).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if "batch_id" not in fields.names:
        fields = T.StructType([*fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(fields).format(source).load(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], fields)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows of one batch that ``write_batch`` has partitioned by one column, without looking at other batches."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/*/batch_id={batch_id}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_emission(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row emitted in the latest batch (update-mode output to final result)."""
    value_cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def await_all(*queries: StreamingQuery) -> None:
    """Wait until all these queries have ended; if one fails, stop the others at once and raise its error.

    Other queries of the session are left alone.
    """
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(0.2)  # raises the query's error
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
