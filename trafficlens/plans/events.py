"""Jobs over the access topic as landed: typed events, quarantine, features, times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.payload import corrupt_reason, has_text
from trafficlens.operators import events as ev
from trafficlens.plans.common import dataset_path, landed_bytes, prepare, up_to_date
from trafficlens.schemas import EVENT_FIELDS, TYPED_EVENT_SCHEMA
from trafficlens.sources import tables
from trafficlens.sources.current import replace_current
from trafficlens.sources.sinks import replace_and_read

PARSED_COLUMNS = (
    "event_id",
    "topic_partition",
    "topic_offset",
    "broker_ts",
    "timestamp",
    "source_ip",
    "destination_ip",
    "http_method",
    "url_path",
    "user_agent",
    "response_status",
    "response_size",
    "latency_ms",
    "attack_type",
    "event_time",
    "is_corrupt",
)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message as a typed event (lazy; nothing is written)."""
    prepare(spark)
    return ev.parse_events(tables.access_messages(spark, data_dir)).select(*PARSED_COLUMNS)


def land_typed_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every landed message once and write the typed events table and, beside it,
    the quarantine of corrupt payloads, in one pass over the input.

    Both land in one Parquet table partitioned by ``part`` ('typed' or
    'quarantine'); a corrupt message appears in both parts. It goes to ``out_dir`` or
    replaces the data folder's current one. Returns the written table.
    """
    prepare(spark)
    parsed = ev.parse_events(tables.access_messages(spark, data_dir), keep_payload=True)
    parts = F.when(F.col("is_corrupt"), F.array(F.lit("typed"), F.lit("quarantine"))).otherwise(F.array(F.lit("typed")))
    rows = parsed.withColumn("part", F.explode(parts))
    quarantine = F.col("part") == "quarantine"
    rows = rows.withColumn("payload", F.when(quarantine, F.col("payload"))).withColumn(
        "reason", F.when(quarantine, corrupt_reason(F.col("payload")))
    )
    rows = rows.select(*PARSED_COLUMNS, "payload", "reason", "part")
    if out_dir:
        return replace_and_read(rows, out_dir, partition_by=["part"])
    size = landed_bytes(spark, data_dir, "access_messages")
    return replace_current(rows, dataset_path(spark, data_dir, "events"), ["part"], size)


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed events as stored by ``parse_access_events``; messages are parsed again only if new ones have landed."""
    prepare(spark)
    landed = up_to_date(spark, data_dir, "events", "access_messages", TYPED_EVENT_SCHEMA, lambda: land_typed_events(spark, data_dir))
    return landed.where(F.col("part") == "typed").select(*PARSED_COLUMNS)


def parse_access_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every message into the ten typed fields, write the typed events table and
    the quarantine of corrupt payloads beside it, and return the typed table."""
    landed = land_typed_events(spark, data_dir, out_dir)
    return landed.where(F.col("part") == "typed").select(*PARSED_COLUMNS)


def malformed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corrupt messages with their text and reason, as written to the quarantine."""
    landed = land_typed_events(spark, data_dir, out_dir)
    return landed.where(F.col("part") == "quarantine").select(
        "event_id", "topic_partition", "topic_offset", "payload", "reason"
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's three features for every parsed event, and whether one is missing."""
    prepare(spark)
    parsed = ev.parse_events(
        tables.access_messages(spark, data_dir), fields=("response_status", "response_size", "latency_ms")
    )
    return ev.with_features(parsed).select("event_id", "response_size", "latency_ms", "is_error", "has_null_feature")


def event_time_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's timestamp as a UTC instant, its canonical text and its lag behind arrival."""
    prepare(spark)
    parsed = ev.parse_events(tables.access_messages(spark, data_dir), fields=("timestamp",))
    return ev.event_time_normalised(parsed)


def deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per access event, however often its message was delivered or landed.

    Messages with the same bytes are deliveries of one event; the first one gives event_id and broker_ts.
    Corrupt and empty payloads are left out.
    """
    prepare(spark)
    first = F.min(F.struct("broker_ts", "event_id")).alias("first")
    messages = tables.access_messages(spark, data_dir).where(F.col("value").isNotNull())
    unique = messages.groupBy("value").agg(first, F.count_distinct("event_id").alias("deliveries"))
    meta = ("event_id", "broker_ts", "deliveries")
    parsed = ev.parse_events(unique.select("first.*", "value", "deliveries"), meta=meta, keep_payload=True)
    clean = parsed.where(~F.col("is_corrupt") & has_text(F.col("payload")))
    return clean.select("event_id", "broker_ts", *EVENT_FIELDS, "event_time", "deliveries")
