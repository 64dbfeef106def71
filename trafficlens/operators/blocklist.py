"""The blocklist built from scored events (the threat log).

A flagged event blocks its source address from ``flagged_at`` (its event
time) until ``expires_at = flagged_at + ttl``. A newer flagged event of the
same address replaces the entry and restarts the ttl, even with a lower
score; benign events change nothing. Null addresses stay in the log but never
enter the blocklist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.config import THREAT_TTL_SECONDS
from trafficlens.functions.payload import to_json_keep_nulls
from trafficlens.functions.rules import threat_key
from trafficlens.functions.timefmt import add_seconds, bucket_start
from trafficlens.schemas import EVENT_FIELDS, RECORD_FIELDS

THREAT_LOG_COLUMNS = (
    "event_id",
    *EVENT_FIELDS,
    "event_time",
    "is_error",
    "is_threat",
    "ml_score",
    "flagged_at",
    "expires_at",
)


def threat_log(flagged: DataFrame, ttl_seconds: int = THREAT_TTL_SECONDS) -> DataFrame:
    """Flagged events with their block period: flagged_at = event_time, expires_at = + ttl."""
    return flagged.withColumn("flagged_at", F.col("event_time")).withColumn(
        "expires_at", add_seconds(F.col("event_time"), ttl_seconds)
    ).select(*THREAT_LOG_COLUMNS)


def latest_per_address(log: DataFrame, as_of: Column, columns: list[str]) -> DataFrame:
    """Per source_ip, the flagged row with the greatest (flagged_at, event_id) at or before ``as_of``.

    Partial aggregation combines each address map-side, so a flooding address
    does not pile its rows into one task.
    """
    order = F.struct("flagged_at", "event_id")
    latest = (
        log.where((F.col("flagged_at") <= as_of) & F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(F.max_by(F.struct(*[c for c in columns if c != "source_ip"]), order).alias("_r"))
    )
    return latest.select("source_ip", *[F.col(f"_r.{c}").alias(c) for c in columns if c != "source_ip"])


def latest_per_slice(log: DataFrame, slice_seconds: int) -> DataFrame:
    """Per address and time slice, the flagged row with the greatest (flagged_at, event_id).

    As long as a block lasts no shorter than a slice, the rows left out change neither when an address is blocked nor
    by what, slice by slice. Rows without an address or a time are left out too. A flood is reduced before the shuffle.
    """
    timed = log.where("source_ip IS NOT NULL AND flagged_at IS NOT NULL")
    latest = timed.groupBy("source_ip", bucket_start(F.col("flagged_at"), slice_seconds)).agg(
        F.max_by(F.struct(*log.columns), F.struct("flagged_at", "event_id")).alias("latest")
    )
    return latest.select("latest.*")


def updated_entries(entries: DataFrame, writes: DataFrame, delay: str) -> DataFrame:
    """Apply ``writes`` to the blocklist's ``entries``, one per key: what changed, and the new entries.

    Both have ``key, ts, seq, value, expires_at``. A write is applied if its (ts, seq) is greater than that of the
    key's entry, however late it comes. The result has an 'upsert' per applied write and an 'expire' per entry that
    ended before the next write, or ``delay`` before the newest write of all keys. Rows without a ``change`` are the
    new entries; one that has ended keeps its time but no value.
    """
    clock = entries.select("ts").unionByName(writes.select("ts")).agg((F.max("ts") - F.lit(delay).cast("interval")).alias("clock"))
    order = F.struct("ts", "seq")
    rows = entries.withColumn("is_write", F.lit(False)).unionByName(writes.withColumn("is_write", F.lit(True)))
    rows = rows.withColumn("entry", F.max(F.when(~F.col("is_write"), order)).over(Window.partitionBy("key")))
    newer = rows.where(~F.col("is_write") | F.col("entry").isNull() | (order > F.col("entry"))).dropDuplicates(["key", "ts", "seq"])

    by_time = Window.partitionBy("key").orderBy("ts", "seq")
    last_end = F.lag(F.when(F.col("value").isNotNull(), F.col("expires_at"))).over(by_time)
    rows = newer.withColumns({"last_end": last_end, "is_latest": F.lead("ts").over(by_time).isNull()}).crossJoin(F.broadcast(clock))
    is_write, is_latest = F.col("is_write"), F.col("is_latest")
    has_ended = F.coalesce(is_latest & F.col("value").isNotNull() & (F.col("expires_at") <= F.col("clock")), F.lit(False))

    def row(change: str | None, at: Column | None, expires_at: Column, seq: Column | None = None, value: Column | None = None, ts: Column | None = None) -> Column:
        return F.struct(
            "key",
            F.lit(at).cast("timestamp").alias("change_at"),
            F.lit(change).cast("string").alias("change"),
            F.lit(seq).cast("bigint").alias("seq"),
            F.lit(value).cast("string").alias("value"),
            F.lit(ts).cast("timestamp").alias("ts"),
            expires_at.alias("expires_at"),
        )

    last_end, seq, value, ts, expires_at = map(F.col, ("last_end", "seq", "value", "ts", "expires_at"))
    found = F.array(
        F.when(is_write & (last_end <= ts), row("expire", last_end, last_end)),
        F.when(is_write, row("upsert", ts, expires_at, seq, value, ts)),
        F.when(has_ended, row("expire", expires_at, expires_at)),
        F.when(is_latest, row(None, None, expires_at, seq, F.when(~has_ended, value), ts)),
    )
    return rows.select(F.explode(F.array_compact(found)).alias("row")).select("row.*")


def live_blocklist(log: DataFrame, as_of: Column, columns: list[str], ttl_seconds: int | None = None) -> DataFrame:
    """Addresses blocked at ``as_of``: the latest entry per address, if not yet expired.

    With ``ttl_seconds`` (every entry lives exactly that long) only the last
    ``ttl_seconds`` before ``as_of`` can hold a live entry, and an address
    whose latest entry is older is not live either, so only that slice of the
    log is read. When the log has a ``flag_date`` partition column, whole days
    outside the slice are pruned at the scan.
    """
    cols = list(dict.fromkeys(["source_ip", *columns, "expires_at"]))
    if ttl_seconds is not None:
        start = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
        log = log.where(F.col("flagged_at") > start)
        if "flag_date" in log.columns:
            log = log.where((F.col("flag_date") >= F.to_date(start)) & (F.col("flag_date") <= F.to_date(as_of)))
    latest = latest_per_address(log, as_of, cols)
    return latest.where(as_of < F.col("expires_at")).select(*columns)


def store_entries(flagged_log: DataFrame) -> DataFrame:
    """Key-value store entries of flagged events: key, JSON record (nulls kept), expiry."""
    record = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    return flagged_log.where(F.col("source_ip").isNotNull()).select(
        "event_id",
        threat_key(F.col("source_ip")).alias("key"),
        to_json_keep_nulls(record).alias("value"),
        "flagged_at",
        "expires_at",
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """The store's table form: per key, the entry applied last in (flagged_at, event_id) order."""
    order = F.struct("flagged_at", "event_id")
    latest = entries.groupBy("key").agg(F.max_by(F.struct("event_id", "value", "flagged_at", "expires_at"), order).alias("_e"))
    return latest.select("key", "_e.*")
