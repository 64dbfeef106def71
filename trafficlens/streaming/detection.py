"""The streaming detection job: parse, score, log threats, keep the blocklist, profile traffic.

One parsed message stream feeds independent queries, each with its own
checkpoint:

* detection: every micro-batch is scored with the saved forest (loaded once
  at start); flagged events go to the threat log (partitioned by date, then
  batch id), one audit line per flagged event goes to the audit sink, and the
  batch's message and threat counts go to the batch summary. All writes
  replace the batch's own folder, so a replayed batch leaves one copy.
* blocklist: follows the newest threat of each address and ten seconds, which
  the detection query picks from every batch, and joins it with the stored
  entry of its source address, which lives for 300 s; what changes goes to a
  change log (messages are parsed and scored once, and a flood reaches the
  blocklist as a few rows).
* profile: per address, mean size and largest latency in sliding windows
  under an event-time watermark, in update mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.config import THREAT_TTL_SECONDS
from trafficlens.functions.payload import to_json_keep_nulls
from trafficlens.operators import blocklist as bl
from trafficlens.operators import events as ev
from trafficlens.operators import model as mdl
from trafficlens.operators import reports
from trafficlens.operators import traffic as tr
from trafficlens.schemas import RECORD_FIELDS, THREAT_LOG_SCHEMA
from trafficlens.sources.tables import spread
from trafficlens.streaming.batches import drop_batches, read_batch, read_batches, write_batch
from trafficlens.streaming.keyed_state import CHANGE_SCHEMA


# Of an address's threats in one batch, the newest in each slice of this length goes to the blocklist.
BLOCK_SLICE_SECONDS = 10


@dataclass(frozen=True)
class DetectionPaths:
    """Where the detection job writes; all below one shared folder."""

    root: str

    @property
    def threat_log(self) -> str:
        return f"{self.root}/threat_log"

    @property
    def newest_threats(self) -> str:
        return f"{self.root}/newest_threats"

    @property
    def kept_threats(self) -> str:
        return f"{self.root}/kept_threats"

    @property
    def summary(self) -> str:
        return f"{self.root}/batch_summary"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit_lines"

    @property
    def blocklist(self) -> str:
        return f"{self.root}/blocklist_changes"

    @property
    def blocklist_entries(self) -> str:
        return f"{self.root}/blocklist_entries"

    @property
    def profile(self) -> str:
        return f"{self.root}/traffic_profile"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def scored_stream(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Parsed, featured and scored events of a message stream (or table)."""
    return mdl.score_events(model, ev.with_features(ev.parse_events(messages)))


def _detection_batch(model: PipelineModel, paths: DetectionPaths, ttl_seconds: int):
    """Score a batch in one pass that counts its events and writes the flagged ones; the rest follows from those."""

    def process(messages: DataFrame, batch_id: int) -> None:
        counts = Observation()
        events = scored_stream(spread(messages), model).observe(
            counts, F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("is_threat"), F.lit(0)).alias("threats")
        )
        flagged = bl.threat_log(events.where(F.col("is_threat") == 1), ttl_seconds)
        write_batch(flagged.withColumn("flag_date", F.to_date("flagged_at")), paths.threat_log, batch_id, ["flag_date"])
        found = {"messages": 0, "threats": 0} | counts.get
        summary = messages.sparkSession.range(1).select(*[F.lit(found[name]).cast("bigint").alias(name) for name in ("messages", "threats")])
        write_batch(summary.where(F.col("messages") > 0), paths.summary, batch_id)
        flagged = read_batch(messages.sparkSession, paths.threat_log, batch_id, flagged.schema)
        slice_seconds = max(1, min(BLOCK_SLICE_SECONDS, ttl_seconds))
        write_batch(bl.latest_per_slice(flagged, slice_seconds), paths.newest_threats, batch_id)
        lines = flagged.select(
            "event_id",
            "source_ip",
            "attack_type",
            "ml_score",
            reports.audit_line(F.col("source_ip"), F.col("attack_type"), F.col("ml_score")).alias("line"),
        )
        write_batch(lines, paths.audit, batch_id)

    return process


def start_detection(
    messages: DataFrame,
    model: PipelineModel,
    paths: DetectionPaths,
    trigger: dict | None = None,
    ttl_seconds: int = THREAT_TTL_SECONDS,
    name: str = "threat_detection",
) -> StreamingQuery:
    """Start the detection query (threat log, audit lines, batch summary).

    The model is loaded once by the caller and scores every micro-batch.
    """
    writer = (
        messages.writeStream.queryName(name)
        .foreachBatch(_detection_batch(model, paths, ttl_seconds))
        .option("checkpointLocation", paths.checkpoint("detection"))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def flagged_writes(log: DataFrame) -> DataFrame:
    """Threat-log rows with an address and a time, as writes to the blocklist."""
    record = to_json_keep_nulls(F.struct(*[F.col(f) for f in RECORD_FIELDS]))
    return log.where(F.col("source_ip").isNotNull() & F.col("flagged_at").isNotNull()).select(
        F.col("source_ip").alias("key"),
        F.col("flagged_at").alias("ts"),
        F.col("event_id").alias("seq"),
        record.alias("value"),
        "expires_at",
    )


def newest_threats_stream(spark: SparkSession, paths: DetectionPaths) -> DataFrame:
    """The newest threats of every detection batch, read as a stream.

    A replayed detection batch rewrites its own folder; the rewritten files
    are read again, which the blocklist ignores (a write is applied only if
    it is newer than the address's entry), and files replaced before they were read are
    skipped.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(paths.newest_threats)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return (
        spark.readStream.schema(THREAT_LOG_SCHEMA)
        .option("ignoreMissingFiles", "true")
        .option("basePath", paths.newest_threats)
        .parquet(paths.newest_threats)
    )


def _blocklist_batch(paths: DetectionPaths, delay: str):
    """Join a batch's writes with the entries that the batch before left, and write the new entries and what changed."""

    def process(threats: DataFrame, batch_id: int) -> None:
        spark = threats.sparkSession
        before = read_batches(spark, f"{paths.blocklist_entries}/batch_id={batch_id - 1}", CHANGE_SCHEMA)
        entries = before.where("change IS NULL").select("key", "ts", "seq", "value", "expires_at")
        write_batch(bl.updated_entries(entries, flagged_writes(threats), delay), paths.blocklist_entries, batch_id)
        updated = spark.read.schema(CHANGE_SCHEMA).parquet(f"{paths.blocklist_entries}/batch_id={batch_id}")
        write_batch(updated.where("change IS NOT NULL"), paths.blocklist, batch_id)
        # The batch before is finished, so only its entries can still be needed.
        drop_batches(spark, paths.blocklist_entries, batch_id - 2)

    return process


def start_blocklist(
    spark: SparkSession,
    paths: DetectionPaths,
    trigger: dict | None = None,
    watermark_delay: str = "15 minutes",
    name: str = "blocklist_state",
) -> StreamingQuery:
    """Start the blocklist query: the latest flagged record per address until it expires, as a change log.

    It follows what the detection query writes, so each message is parsed and
    scored once, by the detection query.
    """
    return (
        newest_threats_stream(spark, paths)
        .writeStream.queryName(name)
        .foreachBatch(_blocklist_batch(paths, watermark_delay))
        .option("checkpointLocation", paths.checkpoint("blocklist_entries"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def profile_updates(
    parsed: DataFrame, time_col: str = "event_time", watermark_delay: str = "10 seconds"
) -> DataFrame:
    """Sliding-window profile of a parsed stream under a watermark (update-mode rows)."""
    return tr.sliding_profile(parsed.withWatermark(time_col, watermark_delay), time_col)


def start_profile(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    time_col: str = "event_time",
    watermark_delay: str = "10 seconds",
    name: str = "traffic_profile",
    console: bool = False,
) -> StreamingQuery:
    """Start the traffic profile query; each batch's changed windows land in ``out_path``
    (or, with ``console``, are printed untruncated to the driver's console)."""
    parsed = ev.parse_events(messages, fields=("timestamp", "source_ip", "response_size", "latency_ms"))
    if time_col == "processing_time":
        parsed = parsed.withColumn("processing_time", F.current_timestamp())
    updates = profile_updates(parsed, time_col, watermark_delay)
    writer = updates.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
    if console:
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.foreachBatch(lambda df, batch_id: write_batch(df, out_path, batch_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
