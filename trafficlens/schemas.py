"""Declared schemas of the inputs and records."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of an access event, in payload order.
EVENT_TEXT_FIELDS = ("timestamp", "source_ip", "destination_ip", "http_method", "url_path", "user_agent")
EVENT_INT_FIELDS = ("response_status", "response_size", "latency_ms")
EVENT_FIELDS = (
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
)

# A stored threat record: the ten access fields plus the flags and the score.
RECORD_FIELDS = EVENT_FIELDS + ("is_error", "is_threat", "ml_score")
RECORD_INT_FIELDS = EVENT_INT_FIELDS + ("is_error", "is_threat")

# The model's features, in order.
FEATURES = ("response_size", "latency_ms", "is_error")

# Columns of a landed topic message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Columns of the second feed as landed.
ALT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Columns of the threat store's write log.
STORE_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("ttl_s", T.IntegerType()),
    ]
)


# Columns of the typed events table and the quarantine beside it.
TYPED_EVENT_SCHEMA = T.StructType(
    [
        *MESSAGE_SCHEMA.fields[:-1],
        *[T.StructField(f, T.IntegerType() if f in EVENT_INT_FIELDS else T.StringType()) for f in EVENT_FIELDS],
        T.StructField("event_time", T.TimestampType()),
        T.StructField("is_corrupt", T.BooleanType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("part", T.StringType()),
    ]
)

# Columns of the threat log; only the streaming job's log has batch_id.
THREAT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        *[T.StructField(f, T.IntegerType() if f in EVENT_INT_FIELDS else T.StringType()) for f in EVENT_FIELDS],
        T.StructField("event_time", T.TimestampType()),
        T.StructField("is_error", T.IntegerType()),
        T.StructField("is_threat", T.IntegerType()),
        T.StructField("ml_score", T.DoubleType()),
        T.StructField("flagged_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("flag_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def event_payload_schema(fields=EVENT_FIELDS) -> T.StructType:
    """Schema of the access-event JSON payload, restricted to ``fields``."""
    return T.StructType(
        [T.StructField(f, T.IntegerType() if f in EVENT_INT_FIELDS else T.StringType()) for f in fields]
    )


# Fields of the second feed's JSON body.
ALT_TEXT_FIELDS = ("event_id", "timestamp", "source_ip", "method", "path", "user_agent")
ALT_INT_FIELDS = ("status_code", "response_size_bytes", "is_attack", "attack_type")


def alt_payload_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in ALT_TEXT_FIELDS]
        + [T.StructField(f, T.IntegerType()) for f in ALT_INT_FIELDS]
    )


def record_payload_schema() -> T.StructType:
    """Schema for decoding stored threat records.

    Numeric fields are read as doubles so that integers written as floats
    (``401.0``) and NaN can be recognised and normalised afterwards.
    """
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in EVENT_TEXT_FIELDS + ("attack_type",)]
        + [T.StructField(f, T.DoubleType()) for f in RECORD_INT_FIELDS + ("ml_score",)]
    )
