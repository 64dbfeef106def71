"""Traffic profiles and arrival rates over the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import events as ev
from trafficlens.operators import logins
from trafficlens.operators import traffic as tr
from trafficlens.plans.common import prepare
from trafficlens.sources import tables

PROFILE_FIELDS = ("timestamp", "source_ip", "response_size", "latency_ms")

# DuckDB SQL over the ``access_messages`` table, used as an independent check:
# messages per 5 s bucket of arrival time, with the running total and rate.
INGEST_RATE_SQL = """
WITH b AS (
  SELECT (epoch_us(broker_ts) // 5000000) AS bucket, count(*) AS events FROM access_messages GROUP BY 1
), bounds AS (SELECT min(bucket) AS lo, max(bucket) AS hi FROM b),
grid AS (SELECT unnest(generate_series(lo, hi)) AS bucket, lo FROM bounds),
filled AS (
  SELECT g.bucket, g.lo, coalesce(b.events, 0)::BIGINT AS events FROM grid g LEFT JOIN b ON b.bucket = g.bucket
), totals AS (
  SELECT bucket, lo, events, (sum(events) OVER (ORDER BY bucket))::BIGINT AS total FROM filled
)
SELECT make_timestamp(bucket * 5000000) AS bucket_start, events, total,
       total / ((bucket - lo + 1) * 5.0) AS rate,
       printf('%.2f', round(total / ((bucket - lo + 1) * 5.0), 2)) AS rate_text
FROM totals
"""


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and 10 s window sliding by 5 s (event time): mean size, largest latency."""
    prepare(spark)
    parsed = ev.parse_events(tables.access_messages(spark, data_dir), fields=PROFILE_FIELDS)
    return tr.sliding_profile(parsed, "event_time")


def arrival_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile on broker arrival time, every message included."""
    prepare(spark)
    parsed = ev.parse_events(
        tables.access_messages(spark, data_dir), fields=("source_ip", "response_size", "latency_ms")
    )
    return tr.sliding_profile(parsed, "broker_ts")


def ingest_rate(spark: SparkSession, data_dir: str, bucket_seconds: int = 5) -> DataFrame:
    """Messages per 5 s bucket of arrival time, with the running total and average rate."""
    prepare(spark)
    messages = tables.access_messages(spark, data_dir).select("broker_ts")
    return tr.arrival_rate(messages, "broker_ts", bucket_seconds)


def network_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly traffic spreads over source and destination addresses in each sliding window."""
    prepare(spark)
    fields = ("timestamp", "source_ip", "destination_ip")
    return tr.address_entropy(ev.parse_events(tables.access_messages(spark, data_dir), fields=fields), "event_time")


def breached_logins(spark: SparkSession, data_dir: str, min_failures: int = 5, lookback_seconds: int = 300) -> DataFrame:
    """Brute-force attacks that may have got in: successful logins right after many failed ones."""
    prepare(spark)
    fields = ("timestamp", "source_ip", "http_method", "url_path", "response_status")
    events = ev.parse_events(tables.access_messages(spark, data_dir), fields=fields)
    return logins.breached_logins(events, min_failures, lookback_seconds)
