"""What the blocklist does to traffic: events it would have stopped, and how long it blocks an address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.config import THREAT_TTL_SECONDS
from trafficlens.operators.sequence import keyed_neighbours

#: Events and threats are dealt out by address and slices of this length, so that a flooding address fills many tasks.
SLICE_SECONDS = 30


def stopped_events(events: DataFrame, log: DataFrame, ttl_seconds: int = THREAT_TTL_SECONDS) -> DataFrame:
    """The events whose address was blocked when they came, one row for each event id.

    ``events`` has event_id, source_ip, event_time, attack_type and response_size; ``log`` has event_id, source_ip,
    flagged_at and expires_at, which is ``ttl_seconds`` after flagged_at. A threat blocks later events only, not those
    of its own instant. blocked_by and blocked_until are those of the latest threat before the event; is_threat says
    whether the event is in the log itself.

    An event needs the threats before it in its own slice, and of earlier slices only the last one within reach. So
    each slice passes on one threat, and no address is ever joined with all its threats.
    """
    micros = F.unix_micros("at")
    slices = F.floor(micros / (SLICE_SECONDS * 1_000_000)).alias("slice")
    known = lambda table, time: table.where(F.col("source_ip").isNotNull() & F.col(time).isNotNull())
    threats = known(log, "flagged_at").select("source_ip", F.col("flagged_at").alias("at"), "event_id", F.struct("flagged_at", "event_id", "expires_at").alias("threat"))
    threats = threats.select("*", slices)
    last = threats.groupBy("source_ip", "slice").agg(F.max("threat").alias("threat"))
    reached = F.sequence(F.col("slice") + 1, F.col("slice") + ttl_seconds // SLICE_SECONDS + 1)
    earlier = last.select("source_ip", F.explode(reached).alias("slice"), "threat").groupBy("source_ip", "slice").agg(F.max("threat").alias("earlier"))

    event = F.struct("source_ip", F.col("event_time").alias("at"), "attack_type", "response_size").alias("event")
    rows = known(events, "event_time").select("source_ip", F.col("event_time").alias("at"), "event_id", event).select("*", slices)
    rows = rows.unionByName(threats, allowMissingColumns=True)
    before = Window.partitionBy("source_ip", "slice").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("latest", F.max("threat").over(before)).join(earlier, ["source_ip", "slice"], "left")
    block = F.coalesce("latest", "earlier")
    stopped = rows.withColumn("block", block).where(F.col("at") < F.col("block.expires_at"))
    found = stopped.groupBy("event_id").agg(
        F.max(F.when(F.col("event").isNotNull(), F.struct("event", "block"))).alias("row"), F.max(F.col("threat").isNotNull().cast("int")).alias("is_threat")
    )
    return found.where("row IS NOT NULL").select(
        "event_id", "row.event.source_ip", F.col("row.event.at").alias("event_time"), "row.event.attack_type", "row.event.response_size",
        "is_threat", F.col("row.block.event_id").alias("blocked_by"), F.col("row.block.expires_at").alias("blocked_until"),
    )


def blocked_seconds(log: DataFrame) -> DataFrame:
    """Per address: flagged_events, and blocked_s, how long it was blocked in all, overlaps counted once.

    Each threat blocks until it expires or the address's next threat takes over, as all of them last equally long.
    Threats without a time count but don't block.
    """
    timed = log.where(F.col("source_ip").isNotNull() & F.col("flagged_at").isNotNull()).select("source_ip", "event_id", "flagged_at", "expires_at")
    ordered = keyed_neighbours(timed, "source_ip", "flagged_at", "event_id", ["flagged_at"])
    until = F.least("expires_at", "next_flagged_at")
    lengths = ordered.groupBy("source_ip").agg((F.sum(F.unix_micros(until) - F.unix_micros("flagged_at")) / 1_000_000).alias("blocked_s"))
    counts = log.where(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(F.count("*").alias("flagged_events"))
    return counts.join(lengths, "source_ip", "left").fillna(0.0, ["blocked_s"])
