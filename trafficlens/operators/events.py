"""Parsing landed access messages into typed events, features and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.payload import CORRUPT_FIELD, corrupt_reason, decode_utf8, parsed_fields
from trafficlens.functions.rules import error_flag
from trafficlens.functions.timefmt import canonical_instant, floor_millis_between, parse_iso_instant
from trafficlens.schemas import EVENT_FIELDS, event_payload_schema

MESSAGE_META = ("event_id", "topic_partition", "topic_offset", "broker_ts")


def decode_messages(messages: DataFrame, meta=MESSAGE_META) -> DataFrame:
    """Keep the message metadata and decode ``value`` to UTF-8 text as ``payload``."""
    return messages.select(*meta, decode_utf8(F.col("value")).alias("payload"))


def parse_events(messages: DataFrame, fields=EVENT_FIELDS, meta=MESSAGE_META, keep_payload: bool = False) -> DataFrame:
    """Typed access events, one row per message, repeats kept.

    Adds the payload ``fields`` (all ten by default; pass fewer to read fewer),
    ``event_time`` (the ISO-8601 ``timestamp`` as a UTC instant, null if it does
    not parse) and ``is_corrupt`` (junk, truncated JSON, arrays, or a field of
    the wrong type; empty and null payloads are not corrupt).
    """
    fields = tuple(fields)
    need_time = "timestamp" in fields
    decoded = decode_messages(messages, meta)
    parsed = decoded.select(
        *meta,
        *(["payload"] if keep_payload else []),
        parsed_fields(F.col("payload"), event_payload_schema(fields)),
    )
    cols = [F.col(m) for m in meta]
    if keep_payload:
        cols.append(F.col("payload"))
    cols += [F.col(f) for f in fields]
    if need_time:
        cols.append(parse_iso_instant(F.col("timestamp")).alias("event_time"))
    cols.append(F.col(CORRUPT_FIELD).isNotNull().alias("is_corrupt"))
    return parsed.select(*cols)


def malformed_messages(parsed_with_payload: DataFrame) -> DataFrame:
    """Quarantine rows: the corrupt messages with their text and the reason.

    Input is ``parse_events(..., keep_payload=True)``.
    """
    return parsed_with_payload.where(F.col("is_corrupt")).select(
        "event_id",
        "topic_partition",
        "topic_offset",
        "payload",
        corrupt_reason(F.col("payload")).alias("reason"),
    )


def with_features(events: DataFrame) -> DataFrame:
    """Adds ``is_error`` and ``has_null_feature`` (size or latency missing)."""
    return events.withColumn("is_error", error_flag(F.col("response_status"))).withColumn(
        "has_null_feature", F.col("response_size").isNull() | F.col("latency_ms").isNull()
    )


def event_time_normalised(events: DataFrame) -> DataFrame:
    """event_id, timestamp, event_time, the canonical UTC text and the lag behind arrival."""
    return events.select(
        "event_id",
        "timestamp",
        "event_time",
        canonical_instant(F.col("event_time")).alias("canonical"),
        floor_millis_between(F.col("broker_ts"), F.col("event_time")).alias("lag_ms"),
    )
