"""Message topics: Kafka when its connector is on the classpath, folders otherwise.

A message has a string ``key`` and a string ``value``. The same functions
serve batch and streaming writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.schemas import MESSAGE_SCHEMA


def read_kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a message stream with the landed-table columns.

    Kafka has no event id, so one is made from partition and offset (unique
    and increasing within a partition).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")).alias("event_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source watches folders; a landed table that is one file is named
    through a one-file glob pattern of its folder instead.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def read_landed_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed table (a folder of Parquet files, or one file) as a stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def read_landed_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or file) of landed messages as a stream, with the declared message schema."""
    return read_landed_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def write_text_messages(messages: DataFrame, path: str) -> None:
    """Write (key, value) messages as text, replacing what is at ``path``: a line each, the key, a tab and the value.

    Neither may hold a line break and the key no tab; JSON never does.
    """
    messages.select(F.concat_ws("\t", F.col("key").cast("string"), "value")).write.mode("overwrite").text(path)


def split_text_messages(lines: DataFrame) -> DataFrame:
    """Key and value of text messages, other columns kept."""
    others = [c for c in lines.columns if c != "value"]
    return lines.select(F.substring_index("value", "\t", 1).alias("key"), F.expr("substring(value, instr(value, '\t') + 1)").alias("value"), *others)


def read_text_messages(spark: SparkSession, path: str) -> DataFrame:
    """Key and value of the text messages below ``path``."""
    return split_text_messages(spark.read.text(path))
