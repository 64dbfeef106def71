"""Readers of the landed tables.

Each reader selects only the columns its callers need, so the Parquet scan
reads no other column and time filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.config import table_path


#: Session setting: deal the messages of each input out to this many partitions before parsing. Off by default; it
#: helps where few large files without row groups would keep most cores idle, and costs a shuffle of the raw input.
INPUT_PARTITIONS = "spark.trafficlens.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session setting ``INPUT_PARTITIONS`` asks for, or as it is."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` below ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def access_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access-event topic as landed: event_id, topic_partition, topic_offset, broker_ts, value."""
    return spread(
        read_table(spark, base_dir, "access_messages").select(
            "event_id", "topic_partition", "topic_offset", "broker_ts", "value"
        )
    )


def alt_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second feed as landed: msg_id, received_at, body."""
    return spread(read_table(spark, base_dir, "alt_messages").select("msg_id", "received_at", "body"))


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature rows: row_id, response_size, latency_ms, is_error, label."""
    return read_table(spark, base_dir, "training_rows").select(
        "row_id", "response_size", "latency_ms", "is_error", "label"
    )


def store_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expiring store's write log: write_id, key, value, written_at, ttl_s."""
    return spread(read_table(spark, base_dir, "store_writes").select("write_id", "key", "value", "written_at", "ttl_s"))


def sqli_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injection patterns: sig_id, pattern, family, added_at."""
    return read_table(spark, base_dir, "sqli_signatures").select("sig_id", "pattern", "family", "added_at")
