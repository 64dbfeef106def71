"""Logins that succeed after many failed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def breached_logins(events: DataFrame, min_failures: int = 5, lookback_seconds: int = 300) -> DataFrame:
    """Successful logins with at least ``min_failures`` failed ones of the same address in the time before.

    A failure counts from exactly ``lookback_seconds`` before the success up to just before it. Copies of one
    event_id count once. Each address's logins are dealt out by time slices of that length, a failure to its own and
    the next one, so a flood from one address is spread over many tasks.
    """
    span = lookback_seconds * 1_000_000
    status = F.col("response_status")
    logins = events.where("http_method = 'POST' AND url_path = '/login' AND source_ip IS NOT NULL AND event_time IS NOT NULL")
    logins = logins.where((status == 401) | status.between(200, 399)).dropDuplicates(["event_id"])
    logins = logins.select("event_id", "source_ip", (status == 401).alias("failed"), F.unix_micros("event_time").alias("us"))
    part = F.floor(F.col("us") / span)
    failures = logins.where("failed").select(
        F.lit(None).cast("bigint").alias("event_id"), "source_ip", "us", F.col("us").alias("failed_us"), F.explode(F.array(part, part + 1)).alias("part")
    )
    # Both ends of each success's lookback; the failures before one less those before the other lie between them.
    ends = logins.where("NOT failed").select(
        "event_id", "source_ip", F.explode(F.array(F.col("us") - span, F.col("us"))).alias("us"), F.lit(None).cast("bigint").alias("failed_us"), part.alias("part")
    )
    slices = Window.partitionBy("source_ip", "part")
    before = slices.orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    since = slices.orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = failures.unionByName(ends).select(
        "event_id", "source_ip", "us",
        F.count("failed_us").over(before).alias("earlier"),
        F.max("failed_us").over(before).alias("last"),
        F.min("failed_us").over(since).alias("first"),
    )
    found = counted.where("event_id IS NOT NULL").groupBy("event_id", "source_ip").agg(
        F.timestamp_micros(F.max("us")).alias("event_time"),
        (F.max("earlier") - F.min("earlier")).alias("failures"),
        F.timestamp_micros(F.min("first")).alias("first_failure_at"),
        F.timestamp_micros(F.max("last")).alias("last_failure_at"),
    )
    return found.where(F.col("failures") >= min_failures)
