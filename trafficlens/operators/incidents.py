"""Attack hits of one address joined into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.sequence import keyed_neighbours, keyed_running_sum


def incidents(hits: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """One row per incident: hits of an address of which none comes more than ``gap_seconds`` after the one before.

    ``hits`` has event_id, source_ip, event_time, attack_label and destination_ip; copies with one event id count once,
    and neither address nor time is null. Returns source_ip, started_at, ended_at, events, attack_labels (sorted) and
    destinations (different addresses). Hits are put in order per address and minute, so one that attacks all the time
    is still spread over many tasks.
    """
    hits = hits.dropDuplicates(["event_id"])
    ordered = keyed_neighbours(hits, "source_ip", "event_time", "event_id", ["event_time"])
    pause = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    begins = F.when(F.col("has_prev") & (pause <= gap_seconds * 1_000_000), 0).otherwise(1)
    numbered = keyed_running_sum(ordered.withColumn("begins", begins), "source_ip", "event_time", "event_id", "begins", "incident")
    found = numbered.groupBy("source_ip", "incident").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count("*").alias("events"),
        F.sort_array(F.collect_set("attack_label")).alias("attack_labels"), F.count_distinct("destination_ip").alias("destinations"),
    )
    return found.drop("incident")
