"""The expiring store at every minute, worked out twice: by replaying its writes and by compacting them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.sequence import keyed_neighbours

MINUTE = timedelta(minutes=1)
ENTRY = ("event_id", "value", "flagged_at", "expires_at")


def minute_from(time: Column) -> Column:
    """The first whole minute at or after ``time``."""
    whole = F.date_trunc("minute", time)
    return F.when(whole == time, whole).otherwise(whole + MINUTE)


def _at_minutes(entries: DataFrame, since: Column, until: Column) -> DataFrame:
    """One row for each whole minute from ``since`` up to but not at ``until``."""
    minutes = F.sequence(since, until - timedelta(microseconds=1), F.lit(MINUTE))
    return entries.withColumns({"_since": since, "_until": until}).where("_since < _until").select(F.explode(minutes).alias("as_of"), "key", *ENTRY)


def replayed(entries: DataFrame, start: Column, end: Column) -> DataFrame:
    """The store's content at every minute: each entry lives until it expires or its key is written again.

    ``entries`` has key, event_id, value, flagged_at and expires_at, and is written in (flagged_at, event_id) order.
    """
    ordered = keyed_neighbours(entries, "key", "flagged_at", "event_id", ["flagged_at"])
    until = F.least("expires_at", "next_flagged_at", end + MINUTE)
    return _at_minutes(ordered, F.greatest(minute_from(F.col("flagged_at")), start), until)


def compacted(entries: DataFrame, start: Column, end: Column) -> DataFrame:
    """The same content from each key's latest entry at every minute, if that one hasn't expired by then."""
    minute = F.greatest(minute_from(F.col("flagged_at")), start).alias("minute")
    latest = entries.groupBy("key", minute).agg(F.max_by(F.struct(*ENTRY), F.struct("flagged_at", "event_id")).alias("entry"))
    following = F.lead("minute").over(Window.partitionBy("key").orderBy("minute"))  # a row per minute at most
    rows = latest.withColumn("following", following).select("key", "minute", "following", "entry.*")
    return _at_minutes(rows, F.col("minute"), F.least("following", "expires_at", end + MINUTE))


def compare(one: DataFrame, other: DataFrame) -> DataFrame:
    """Every minute and key that is live in either, and whether both hold the same value and expiry."""
    joined = one.alias("a").join(other.alias("b"), ["as_of", "key"], "full")
    same = (F.col("a.value") == F.col("b.value")) & (F.col("a.expires_at") == F.col("b.expires_at"))
    either = lambda name: F.coalesce(f"a.{name}", f"b.{name}").alias(name)
    return joined.select("as_of", "key", either("event_id"), either("flagged_at"), either("expires_at"), F.coalesce(same, F.lit(False)).alias("matches"))
