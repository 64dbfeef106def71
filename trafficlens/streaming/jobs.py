"""Streaming jobs over landed topics, and their reports.

Each ``start_*`` function starts one query over a streaming DataFrame and
returns its handle; the output folders and the checkpoint make it
restartable. Each job function of ``(spark, data_dir, ...)`` reads the landed
table as a file stream, runs the query until the input is drained
(``availableNow``), and returns the job's result as a table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.config import DEFAULT_AS_OF, run_path, table_path
from trafficlens.functions.payload import corrupt_reason, has_text, to_json_keep_nulls
from trafficlens.functions.rules import ATTACK_RULE_LABELS, is_threat_key
from trafficlens.functions.timefmt import bucket_start
from trafficlens.operators import events as ev
from trafficlens.operators import labels as lb
from trafficlens.plans.common import attach_one_row, prepare
from trafficlens.plans.events import PARSED_COLUMNS
from trafficlens.plans.labels import ALT_COLUMNS
from trafficlens.plans.model import saved_model
from trafficlens.schemas import ALT_MESSAGE_SCHEMA, EVENT_FIELDS, STORE_WRITE_SCHEMA, THREAT_LOG_SCHEMA, TYPED_EVENT_SCHEMA
from trafficlens.sources import tables
from trafficlens.sources.topics import read_landed_messages, read_landed_stream, split_text_messages, write_text_messages
from trafficlens.streaming import detection as det
from trafficlens.streaming.batches import await_all, last_emission, read_batches, write_batch
from trafficlens.streaming.keyed_state import CHANGE_SCHEMA, latest_with_ttl
from trafficlens.streaming.retention import keep_live_threats

AVAILABLE_NOW = {"availableNow": True}

# DuckDB SQL statements of what the streaming jobs hold once their input is drained.

# SQL: events per non-empty 5 s bucket of arrival time.
STREAM_INGEST_RATE_SQL = """
SELECT make_timestamp((epoch_us(broker_ts) // 5000000) * 5000000) AS bucket_start, count(*)::BIGINT AS events
FROM access_messages GROUP BY 1
"""

# SQL: the threat keys live at the table's last write time, from each key's newest write.
STREAM_BLOCKLIST_STATE_SQL = """
WITH horizon AS (SELECT max(written_at) AS h FROM store_writes),
latest AS (
  SELECT key, value, write_id, written_at, written_at + ttl_s * INTERVAL 1 SECOND AS expires_at, ttl_s,
         row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
  FROM store_writes WHERE starts_with(key, 'threat:')
)
SELECT key, value, write_id, timezone('UTC', written_at) AS written_at, timezone('UTC', expires_at) AS expires_at
FROM latest, horizon
WHERE rn = 1 AND value IS NOT NULL AND (ttl_s IS NULL OR horizon.h < expires_at)
"""


def _stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landed_stream(spark, path, schema, max_files_per_trigger)


def _start(df: DataFrame, name: str, process, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# -- parse ---------------------------------------------------------------------------------------


def start_parse_events(messages: DataFrame, out_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append typed events to ``out_root/messages/part=events`` and corrupt messages to ``part=quarantine`` beside it.

    One pass over a batch writes both, so nothing of it is held in memory.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parse_events(batch, keep_payload=True)
        corrupt = F.col("is_corrupt")
        rows = parsed.select(
            *[c for c in PARSED_COLUMNS if c != "is_corrupt"],
            F.when(corrupt, F.col("payload")).alias("payload"),
            F.when(corrupt, corrupt_reason(F.col("payload"))).alias("reason"),
            F.when(corrupt, "quarantine").otherwise("events").alias("part"),
        )
        write_batch(rows, f"{out_root}/messages", batch_id, ["part"])

    return _start(messages, "parse_events", process, f"{out_root}/checkpoint", trigger)


def stream_parse_events(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The typed events table written by the streaming parser once the topic is drained."""
    prepare(spark)
    root = run_path(spark, "stream_parse_events")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(start_parse_events(src, root))
    fields = [f for f in TYPED_EVENT_SCHEMA if f.name in PARSED_COLUMNS and f.name != "is_corrupt"]
    return read_batches(spark, f"{root}/messages/part=events", T.StructType(fields)).drop("batch_id")


# -- second feed ---------------------------------------------------------------------------------


def start_alt_normalise(bodies: DataFrame, out_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the normalised second feed to ``out_root/normalised``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(lb.parse_alt(batch).select(*ALT_COLUMNS), f"{out_root}/normalised", batch_id)

    return _start(bodies, "alt_normalise", process, f"{out_root}/checkpoint", trigger)


def stream_alt_normalise(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    prepare(spark)
    root = run_path(spark, "stream_alt_normalise")
    src = _stream(spark, source_path or table_path(data_dir, "alt_messages"), ALT_MESSAGE_SCHEMA, max_files_per_trigger)
    await_all(start_alt_normalise(src, root))
    schema = lb.parse_alt(spark.createDataFrame([], ALT_MESSAGE_SCHEMA)).select(*ALT_COLUMNS).schema
    return read_batches(spark, f"{root}/normalised", schema).drop("batch_id")


# -- publish -------------------------------------------------------------------------------------


def publishable(parsed_with_payload: DataFrame) -> DataFrame:
    """(event_id, value): one JSON message per cleanly parsed object, all ten fields, nulls kept."""
    return parsed_with_payload.where(~F.col("is_corrupt") & (has_text(F.col("payload")))).select(
        "event_id", to_json_keep_nulls(F.struct(*[F.col(f) for f in EVENT_FIELDS])).alias("value")
    )


def start_event_publish(
    messages: DataFrame, out_root: str, trigger: dict | None = None, kafka: dict | None = None
) -> StreamingQuery:
    """Publish each event: to Kafka with ``kafka`` options, else once each to text files below ``out_root/messages``.

    A batch that is run again after a failure replaces its text files; to Kafka it may send messages again.
    """
    out = publishable(ev.parse_events(messages, keep_payload=True)).select(
        F.col("event_id").cast("string").alias("key"), "value"
    )
    if kafka:
        return (
            out.writeStream.format("kafka")
            .options(**kafka)
            .option("checkpointLocation", f"{out_root}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )
    return _start(out, "event_publish", lambda df, b: write_text_messages(df, f"{out_root}/messages/batch_id={b}"), f"{out_root}/checkpoint", trigger)


def stream_event_publish(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    prepare(spark)
    root = run_path(spark, "stream_event_publish")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(start_event_publish(src, root))
    messages = split_text_messages(read_batches(spark, f"{root}/messages", "value string", "text"))
    return messages.select(F.col("key").cast("bigint").alias("event_id"), "value")


# -- counts --------------------------------------------------------------------------------------


def start_ingest_rate(messages: DataFrame, out_root: str, trigger: dict | None = None, seconds: int = 5):
    """Events per bucket of arrival time, updated as messages arrive; no row is dropped as late."""
    counts = messages.groupBy(bucket_start(F.col("broker_ts"), seconds).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return _start(counts, "ingest_rate", lambda df, b: write_batch(df, f"{out_root}/updates", b), f"{out_root}/checkpoint", trigger, "update")


def stream_ingest_rate(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    prepare(spark)
    root = run_path(spark, "stream_ingest_rate")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(start_ingest_rate(src, root))
    updates = read_batches(spark, f"{root}/updates", "bucket_start timestamp, events bigint")
    return last_emission(updates, ["bucket_start"]).select("bucket_start", "events")


def start_attack_hits(
    messages: DataFrame,
    signatures: DataFrame,
    out_root: str,
    trigger: dict | None = None,
    min_hits: int = 20,
    bucket_seconds: int = 60,
) -> StreamingQuery:
    """Attack-pattern hits per minute, address and label, updated as the stream arrives."""
    parsed = ev.parse_events(messages, fields=("timestamp", "source_ip", "http_method", "url_path", "user_agent", "response_status"))
    labelled = lb.with_rule_label(parsed, signatures)
    hits = (
        labelled.where(
            F.col("rule_label").isin(*ATTACK_RULE_LABELS) & F.col("source_ip").isNotNull() & F.col("event_time").isNotNull()
        )
        .groupBy(bucket_start(F.col("event_time"), bucket_seconds).alias("bucket_start"), "source_ip", "rule_label")
        .agg(F.count(F.lit(1)).alias("hits"))
        .withColumn("flagged", F.col("hits") >= min_hits)
    )
    return _start(hits, "attack_hits", lambda df, b: write_batch(df, f"{out_root}/updates", b), f"{out_root}/checkpoint", trigger, "update")


def stream_attack_hits(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    prepare(spark)
    root = run_path(spark, "stream_attack_hits")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(start_attack_hits(src, tables.sqli_signatures(spark, data_dir), root))
    schema = "bucket_start timestamp, source_ip string, rule_label string, hits bigint, flagged boolean"
    updates = read_batches(spark, f"{root}/updates", schema)
    return last_emission(updates, ["bucket_start", "source_ip", "rule_label"]).select(
        "bucket_start", "source_ip", "rule_label", "hits", "flagged"
    )


# -- store state ---------------------------------------------------------------------------------


def start_store_state(
    writes: DataFrame, out_root: str, trigger: dict | None = None, watermark_delay: str = "15 minutes"
) -> StreamingQuery:
    """Keyed TTL state of the threat keys of a store write stream, as a change log."""
    keyed = writes.where(is_threat_key(F.col("key"))).select(
        "key", F.col("written_at").alias("ts"), F.col("write_id").alias("seq"), "value", "ttl_s"
    )
    changes = latest_with_ttl(keyed, watermark_delay)
    return _start(changes, "store_state", lambda df, b: write_batch(df, f"{out_root}/changes", b), f"{out_root}/checkpoint", trigger)


def state_from_changes(changes: DataFrame, as_of: DataFrame) -> DataFrame:
    """The live state at the one-row ``as_of`` time from a keyed-state change log.

    The latest applied write per key is its state (the operator applies only
    increasing writes), live when it is an upsert that has not expired.
    """
    applied = changes.where(F.col("change").isin("upsert", "delete"))
    latest = applied.groupBy("key").agg(
        F.max_by(F.struct("change", "value", "seq", "ts", "expires_at"), F.struct("ts", "seq")).alias("_s")
    )
    s = attach_one_row(latest.select("key", "_s.*"), as_of.select(F.col(as_of.columns[0]).alias("as_of")))
    as_of = F.col("as_of")
    return s.where(
        (F.col("change") == "upsert") & (F.col("expires_at").isNull() | (as_of < F.col("expires_at")))
    ).select("key", "value", F.col("seq").alias("write_id"), F.col("ts").alias("written_at"), "expires_at")


def stream_blocklist_state(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The threat-key state after the store's write log has streamed through, live at its last write."""
    prepare(spark)
    root = run_path(spark, "stream_blocklist_state")
    src = _stream(spark, source_path or table_path(data_dir, "store_writes"), STORE_WRITE_SCHEMA, max_files_per_trigger)
    await_all(start_store_state(src, root))
    changes = read_batches(spark, f"{root}/changes", CHANGE_SCHEMA + ", batch_id bigint")
    as_of = tables.store_writes(spark, data_dir).agg(F.max("written_at").alias("as_of"))
    return state_from_changes(changes, as_of)


# -- detection -----------------------------------------------------------------------------------


def run_detection(
    spark: SparkSession,
    messages: DataFrame,
    model: PipelineModel,
    root: str,
    with_profile: bool = False,
) -> det.DetectionPaths:
    """Run detection and blocklist (and optionally the profile) over one message stream until drained."""
    paths = det.DetectionPaths(root)
    queries = [det.start_detection(messages, model, paths)]
    if with_profile:
        queries.append(det.start_profile(messages, paths.profile, paths.checkpoint("profile")))
    await_all(*queries)
    # The blocklist follows the detection query; with a drain-and-stop trigger
    # it runs once that one is done.
    await_all(det.start_blocklist(spark, paths))
    return paths


def run_analytics(spark: SparkSession, messages: DataFrame, model: PipelineModel, root: str, trigger: dict) -> None:
    """Run detection, blocklist and profile over a message stream until one of them fails, which stops the others.

    Results and checkpoints land below ``root``; started again with the same ``root``, the job goes on where it was.
    """
    paths = det.DetectionPaths(root)
    await_all(
        det.start_detection(messages, model, paths, trigger),
        det.start_blocklist(spark, paths, trigger),
        det.start_profile(messages, paths.profile, paths.checkpoint("profile"), trigger),
    )


def _detection_source(spark, data_dir, source_path, max_files_per_trigger):
    return read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)


THREAT_LOG_COLUMNS = (
    "event_id", *EVENT_FIELDS, "event_time", "is_error", "is_threat", "ml_score", "flagged_at", "expires_at",
)


def threat_detection_stream(
    spark: SparkSession,
    data_dir: str,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """The threat log written by the streaming detection job."""
    prepare(spark)
    model = saved_model(spark, data_dir, model_path)
    root = run_path(spark, "threat_detection_stream")
    paths = run_detection(spark, _detection_source(spark, data_dir, source_path, max_files_per_trigger), model, root)
    return read_batches(spark, paths.threat_log, THREAT_LOG_SCHEMA).select(*THREAT_LOG_COLUMNS)


def threat_log_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """The threat log of the streaming detection job once expired threats are gone and its batches are merged."""
    prepare(spark)
    messages = _detection_source(spark, data_dir, None, None)
    paths = run_detection(spark, messages, saved_model(spark, data_dir, model_path), run_path(spark, "threat_log_retention"))
    return keep_live_threats(spark, paths, as_of).select(*THREAT_LOG_COLUMNS)


def batch_summary(
    spark: SparkSession,
    data_dir: str,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Messages read and threats flagged per non-empty micro-batch of the detection job."""
    prepare(spark)
    model = saved_model(spark, data_dir, model_path)
    root = run_path(spark, "batch_summary")
    paths = run_detection(spark, _detection_source(spark, data_dir, source_path, max_files_per_trigger), model, root)
    return read_batches(spark, paths.summary, "messages bigint, threats bigint").select("batch_id", "messages", "threats")


def analytics_entry(
    spark: SparkSession,
    data_dir: str,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Start traffic profiling, detection and the blocklist over one parsed stream and run them
    until the input is drained or one fails; report each batch's counts."""
    prepare(spark)
    model = saved_model(spark, data_dir, model_path)
    root = run_path(spark, "analytics")
    paths = run_detection(
        spark, _detection_source(spark, data_dir, source_path, max_files_per_trigger), model, root, with_profile=True
    )
    return read_batches(spark, paths.summary, "messages bigint, threats bigint").select("batch_id", "messages", "threats")


# -- profiles ------------------------------------------------------------------------------------

PROFILE_KEYS = ["window_start", "source_ip"]
PROFILE_SCHEMA = "window_start timestamp, window_end timestamp, source_ip string, avg_response_size double, max_latency_ms int"
PROFILE_COLUMNS = ("window_start", "window_end", "source_ip", "avg_response_size", "max_latency_ms")


def traffic_profile_stream(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The event-time sliding profile kept up to date over the stream; last emission per window and address."""
    prepare(spark)
    root = run_path(spark, "traffic_profile_stream")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(
        det.start_profile(src, f"{root}/updates", f"{root}/checkpoint")
    )
    return last_emission(read_batches(spark, f"{root}/updates", PROFILE_SCHEMA), PROFILE_KEYS).select(*PROFILE_COLUMNS)


def processing_time_profile_stream(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The profile windowed on processing time, as the original streaming job computes it."""
    prepare(spark)
    root = run_path(spark, "processing_time_profile_stream")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(det.start_profile(src, f"{root}/updates", f"{root}/checkpoint", time_col="processing_time"))
    return last_emission(read_batches(spark, f"{root}/updates", PROFILE_SCHEMA), PROFILE_KEYS).select(*PROFILE_COLUMNS)


LATE_COUNTS = "input_rows bigint, dropped_events bigint, newest_us bigint"


def start_late_counts(
    messages: DataFrame, out_root: str, trigger: dict | None = None, delay_seconds: int = 10, slide_seconds: int = 5
) -> StreamingQuery:
    """Count, per micro-batch, the events that an event-time profile leaves out of at least one of their windows.

    A window is closed to batch n once its end is at or before the watermark after batch n - 2: the newest event time
    up to then less the delay. Each batch stores its counts and the newest time so far, so a restart goes on from there.
    """
    counts = f"{out_root}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        reader = batch.sparkSession.read.schema(LATE_COUNTS)
        before, last = (reader.parquet(f"{counts}/batch_id={n}").first().newest_us if n >= 0 else None for n in (batch_id - 2, batch_id - 1))
        time = F.unix_micros("event_time")
        slide = slide_seconds * 1_000_000
        first_end = (F.floor(time / slide) + 1) * slide
        closed = F.lit(None if before is None else before - delay_seconds * 1_000_000).cast("bigint")
        events = ev.parse_events(batch, fields=("timestamp",))
        summary = events.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(first_end <= closed).alias("dropped_events"),
            F.greatest(F.max(time), F.lit(last).cast("bigint")).alias("newest_us"),
        )
        write_batch(summary, counts, batch_id)

    return _start(messages, "late_counts", process, f"{out_root}/checkpoint", trigger)


def late_event_drops(
    spark: SparkSession, data_dir: str, source_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages read, and events too late for some window of the traffic profile, for every micro-batch."""
    prepare(spark)
    root = run_path(spark, "late_event_drops")
    src = read_landed_messages(spark, source_path or table_path(data_dir, "access_messages"), max_files_per_trigger)
    await_all(start_late_counts(src, root))
    counts = read_batches(spark, f"{root}/counts", LATE_COUNTS + ", batch_id bigint")
    return counts.select("batch_id", "input_rows", "dropped_events")
