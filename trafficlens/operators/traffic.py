"""Traffic profiles and arrival rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.config import checkpoint_root
from trafficlens.functions.formatting import fixed
from trafficlens.operators.sequence import running_total

PROFILE_LENGTH = "10 seconds"
PROFILE_SLIDE = "5 seconds"


def sliding_profile(
    events: DataFrame, time_col: str, length: str = PROFILE_LENGTH, slide: str = PROFILE_SLIDE
) -> DataFrame:
    """Per window and source_ip: mean response size and largest latency.

    Windows are epoch-aligned and half-open; with a 10 s length and a 5 s slide
    every event lies in two of them. Rows without a time are left out; a null
    source_ip is a group of its own. Partial aggregation runs before the
    shuffle, so a flooding address is combined map-side. A table's events are
    first combined per slide, so each of them enters one group and not one for
    every window; streams, which allow one aggregation here, do without.
    """
    if not events.isStreaming:
        return _combined_slides(events, time_col, length, slide)
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, length, slide).alias("w"), "source_ip")
        .agg(F.avg("response_size").alias("avg_response_size"), F.max("latency_ms").alias("max_latency_ms"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "source_ip",
            "avg_response_size",
            "max_latency_ms",
        )
    )


def _combined_slides(events: DataFrame, time_col: str, length: str, slide: str) -> DataFrame:
    """The sliding profile from sums per slide; the length is a multiple of the slide."""
    slides = events.where(F.col(time_col).isNotNull()).groupBy(F.window(time_col, slide).alias("s"), "source_ip").agg(
        F.sum("response_size").alias("size"), F.count("response_size").alias("sizes"), F.max("latency_ms").alias("latency")
    )
    windows = slides.groupBy(F.window(F.col("s.start"), length, slide).alias("w"), "source_ip").agg(
        F.try_divide(F.sum("size"), F.sum("sizes")).alias("avg_response_size"), F.max("latency").alias("max_latency_ms")
    )
    return windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source_ip", "avg_response_size", "max_latency_ms")


def address_entropy(
    events: DataFrame, time_col: str, length: str = PROFILE_LENGTH, slide: str = PROFILE_SLIDE
) -> DataFrame:
    """Per window: events, and the Shannon entropy in bits of their source and of their destination addresses.

    Windows are those of ``sliding_profile``. A flood from or to one address shows as a drop towards 0. Null counts
    as an address. Events are counted per address before windows are put together.
    """
    sides = F.array(F.struct(F.lit("source").alias("side"), F.col("source_ip").alias("ip")), F.struct(F.lit("destination").alias("side"), F.col("destination_ip").alias("ip")))
    rows = events.where(F.col(time_col).isNotNull()).select(time_col, F.explode(sides).alias("end")).select(time_col, "end.*")
    counts = rows.groupBy(F.window(time_col, length, slide).alias("w"), "side", "ip").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    by_side = counts.groupBy("w", "side").agg(F.sum("n").alias("events"), F.sum(n * F.log2(n)).alias("weighted"), F.count(F.lit(1)).alias("addresses"))
    bits = F.log2("events") - F.col("weighted") / F.col("events")
    # Rounding must not carry it out of its bounds.
    bits = F.greatest(F.lit(0.0), F.least(bits, F.log2("addresses")))
    entropy = lambda side: F.max(F.when(F.col("side") == side, bits)).alias(f"{side}_entropy")
    windows = by_side.groupBy("w").agg(F.max("events").alias("events"), entropy("source"), entropy("destination"))
    return windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "source_entropy", "destination_entropy")


def bucket_counts(rows: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Rows per epoch-aligned bucket: bucket index (time // seconds) and events."""
    idx = F.floor(F.unix_micros(F.col(time_col)) / F.lit(seconds * 1_000_000)).cast("bigint")
    return rows.where(F.col(time_col).isNotNull()).groupBy(idx.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events")
    )


def arrival_rate(rows: DataFrame, time_col: str, seconds: int = 5) -> DataFrame:
    """Per bucket from the first non-empty to the last: events, running total and rate.

    Empty buckets in between are included with 0. ``rate`` is the total so far
    divided by the seconds from the first bucket's start to this bucket's end.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    counts = bucket_counts(rows, time_col, seconds).checkpoint()  # read again below, so the rows are counted once
    bounds = counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame(
            [], "bucket_start timestamp, events bigint, total bigint, rate double, rate_text string"
        )
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    grid = spark.range(lo, hi + 1).withColumnRenamed("id", "bucket")
    filled = grid.join(counts, "bucket", "left").select(
        "bucket", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")
    )
    totals = running_total(filled, "bucket", "events", "total")
    rate = F.col("total") / ((F.col("bucket") - F.lit(lo) + 1) * F.lit(seconds))
    return totals.select(
        F.timestamp_micros(F.col("bucket") * F.lit(seconds * 1_000_000)).alias("bucket_start"),
        "events",
        "total",
        rate.alias("rate"),
        fixed(rate, 2).alias("rate_text"),
    )
