"""Scoring jobs: threat scores, the threat log, the event-based blocklist, store entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import DEFAULT_AS_OF, THREAT_TTL_SECONDS
from trafficlens.functions.formatting import percent
from trafficlens.functions.payload import has_text, to_json_keep_nulls
from trafficlens.functions.rules import attack_class, request_label
from trafficlens.functions.timefmt import time_of_day
from trafficlens.operators import blocklist as bl
from trafficlens.operators import events as ev
from trafficlens.operators import model as mdl
from trafficlens.operators.labels import with_rule_label
from trafficlens.operators.sequence import global_rank
from trafficlens.plans.common import dataset_path, instant, landed_bytes, prepare, up_to_date, version_path
from trafficlens.plans.model import saved_model
from trafficlens.schemas import EVENT_FIELDS, THREAT_LOG_SCHEMA
from trafficlens.sources import tables
from trafficlens.sources.current import read_current, replace_current
from trafficlens.sources.sinks import replace_and_read
from trafficlens.sources.topics import read_text_messages, write_text_messages

SCORED_COLUMNS = ("event_id", *EVENT_FIELDS, "event_time", "is_error", "is_threat", "ml_score")


def scored_events(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every parsed event with features, ``ml_score`` and ``is_threat`` (lazy)."""
    prepare(spark)
    model = saved_model(spark, data_dir, model_path)
    parsed = ev.parse_events(tables.access_messages(spark, data_dir))
    return mdl.score_events(model, ev.with_features(parsed))


def threat_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Class-1 probability and the 0.5 threshold flag for every parsed event."""
    prepare(spark)
    model = saved_model(spark, data_dir, model_path)
    parsed = ev.parse_events(
        tables.access_messages(spark, data_dir), fields=("response_status", "response_size", "latency_ms")
    )
    feats = ev.with_features(parsed).select("event_id", "response_size", "latency_ms", "is_error")
    return mdl.score_events(model, feats).select(
        "event_id", "response_size", "latency_ms", "is_error", "ml_score", "is_threat"
    )


def threat_events(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The full record of every event scored above 0.5."""
    scored = scored_events(spark, data_dir, model_path)
    return scored.where(F.col("is_threat") == 1).select(*SCORED_COLUMNS)


def threat_log_backfill(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    log_path: str | None = None,
    ttl_seconds: int = THREAT_TTL_SECONDS,
) -> DataFrame:
    """Score the whole history in one job and write the threat log, partitioned by date.

    It replaces the data folder's current log, or what is at ``log_path``. Returns the written log.
    """
    flagged = threat_events(spark, data_dir, model_path)
    log = bl.threat_log(flagged, ttl_seconds).withColumn("flag_date", F.to_date("flagged_at"))
    if log_path:
        written = replace_and_read(log, log_path, partition_by=["flag_date"])
    else:
        written = replace_current(log, dataset_path(spark, data_dir, "threat_log"), ["flag_date"], landed_bytes(spark, data_dir, "access_messages"))
    return written.select(*bl.THREAT_LOG_COLUMNS)


def threat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's current threat log; history is scored again only if new messages have landed."""
    prepare(spark)
    return up_to_date(spark, data_dir, "threat_log", "access_messages", THREAT_LOG_SCHEMA, lambda: threat_log_backfill(spark, data_dir))


BLOCKLIST_COLUMNS = ["source_ip", "event_id", "flagged_at", "expires_at", "attack_type", "ml_score"]


def _live(spark, data_dir, as_of, columns, model_path=None, log_path=None) -> DataFrame:
    """Addresses blocked at ``as_of``, read from the current threat log or from the one at ``log_path``, which the
    backfill or the streaming job wrote. With a model of one's own, the events of the last 300 s are scored instead."""
    prepare(spark)
    if log_path:
        log = spark.read.schema(THREAT_LOG_SCHEMA).parquet(log_path)
    elif not model_path:
        log = threat_log(spark, data_dir)
    else:
        parsed = ev.parse_events(tables.access_messages(spark, data_dir))
        start = instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(THREAT_TTL_SECONDS))
        recent = parsed.where((F.col("event_time") > start) & (F.col("event_time") <= instant(as_of)))
        scored = mdl.score_events(saved_model(spark, data_dir, model_path), ev.with_features(recent))
        log = bl.threat_log(scored.where(F.col("is_threat") == 1))
    return bl.live_blocklist(log, instant(as_of), columns, THREAT_TTL_SECONDS)


def blocklist_from_events(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    model_path: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Addresses blocked at ``as_of`` according to the scored events."""
    return _live(spark, data_dir, as_of, BLOCKLIST_COLUMNS, model_path, log_path)


def blocked_now_newest_first(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    model_path: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Which addresses are blocked at ``as_of``, newest first: the latest flagged event per address,
    from the threat log of scored messages, ranked."""
    live = _live(spark, data_dir, as_of, BLOCKLIST_COLUMNS + ["http_method", "url_path"], model_path, log_path)
    ranked = global_rank(live, [F.col("flagged_at").desc(), F.col("source_ip").asc()])
    return ranked.select(
        "rank", "source_ip", "event_id", "flagged_at", "expires_at", "attack_type", "http_method", "url_path", "ml_score"
    )


def threat_store_records(
    spark: SparkSession, data_dir: str, model_path: str | None = None, store_path: str | None = None
) -> DataFrame:
    """Store entries for flagged events: 'threat:' key, JSON record with nulls, expiry.

    The entries are also merged into the store's table form, the current table
    at ``store_path``: each key keeps its last entry by flagged_at, then event id.
    Events are scored once: both come from the entries as written.
    """
    flagged = threat_events(spark, data_dir, model_path)
    entries = replace_and_read(bl.store_entries(bl.threat_log(flagged)), version_path(spark, data_dir, "store_entries"))
    store = store_path or dataset_path(spark, data_dir, "threat_store")
    replace_current(bl.latest_entries(entries.unionByName(read_current(spark, store, entries.schema))), store)
    return entries


def event_publish(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish each cleanly parsed event as one JSON message (all ten fields, nulls kept)
    to a folder of text messages, and return the published messages."""
    prepare(spark)
    parsed = ev.parse_events(tables.access_messages(spark, data_dir), keep_payload=True)
    published = parsed.where(~F.col("is_corrupt") & has_text(F.col("payload"))).select(
        F.col("event_id").alias("key"), to_json_keep_nulls(F.struct(*[F.col(f) for f in EVENT_FIELDS])).alias("value")
    )
    path = out_path or version_path(spark, data_dir, "published")
    write_text_messages(published, path)
    return read_text_messages(spark, path).select(F.col("key").cast("bigint").alias("event_id"), "value")


def threat_feed_from_events(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    time_zone: str = "UTC",
    model_path: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """The dashboard feed built from the event-based blocklist instead of the store:
    newest flagged event first (ties by address), time of day, address, attack
    type and class, request and confidence."""
    live = _live(spark, data_dir, as_of, BLOCKLIST_COLUMNS + ["http_method", "url_path"], model_path, log_path)
    feed = live.select(
        "source_ip",
        "event_id",
        F.col("flagged_at").alias("event_time"),
        time_of_day(F.col("flagged_at"), time_zone).alias("time_of_day"),
        "attack_type",
        attack_class(F.col("attack_type")).alias("attack_class"),
        request_label(F.col("http_method"), F.col("url_path")).alias("request"),
        percent(F.col("ml_score"), 1).alias("confidence"),
    )
    ranked = global_rank(feed, [F.col("event_time").desc(), F.col("source_ip").asc()])
    return ranked.select(
        "rank", "source_ip", "event_id", "event_time", "time_of_day", "attack_type", "attack_class", "request", "confidence"
    )


def threshold_tuning(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """For each rule label and threshold from 5 to 95 %, how many events the model would flag."""
    scored = with_rule_label(scored_events(spark, data_dir, model_path), tables.sqli_signatures(spark, data_dir))
    flagged = F.array(
        *(F.struct(F.lit(t).alias("threshold_pct"), F.count_if(F.col("ml_score") > t / 100).alias("flagged")) for t in range(5, 100, 5))
    )
    counts = scored.groupBy("rule_label").agg(F.count("*").alias("events"), flagged.alias("at"))
    rows = counts.select("rule_label", "events", F.inline("at"))
    return rows.select("rule_label", "threshold_pct", "events", "flagged", (F.col("flagged") / F.col("events")).alias("flagged_share"))
