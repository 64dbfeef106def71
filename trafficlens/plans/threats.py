"""Jobs that answer from stored threats: the current store, stopped traffic, dossiers, drift and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import DEFAULT_LOG_END, DEFAULT_LOG_START, run_path
from trafficlens.functions.rules import BRUTE_FORCE, DDOS, SQLI
from trafficlens.functions.timefmt import bucket_start
from trafficlens.operators import blocking, drift, replay
from trafficlens.operators import blocklist as bl
from trafficlens.operators import events as ev
from trafficlens.operators import model as mdl
from trafficlens.operators.labels import with_rule_label
from trafficlens.plans.common import instant, prepare
from trafficlens.plans.detection import threat_log
from trafficlens.plans.events import event_features, typed_events
from trafficlens.plans.labels import unified_access_events
from trafficlens.plans.model import saved_model, training_table
from trafficlens.schemas import FEATURES
from trafficlens.sources import tables
from trafficlens.sources.current import read_current, replace_current

STORE_SCHEMA = "source_ip string, event_id bigint, flagged_at timestamp, expires_at timestamp, attack_type string, ml_score double"


def merge_threats(spark: SparkSession, store: str, threats: DataFrame, as_of: str) -> DataFrame:
    """Merge new threats into the current store at ``store`` and drop what has expired by ``as_of``.

    The store keeps each address's newest threat by (event_time, event_id), so threats may come late, again, or in
    any order. Returns the new state; if the job fails, the old one stays.
    """
    columns = [c.split()[0] for c in STORE_SCHEMA.split(", ")]
    new = bl.threat_log(threats).where(F.col("source_ip").isNotNull() & F.col("flagged_at").isNotNull()).select(columns)
    newest = F.max_by(F.struct(*columns[1:]), F.struct("flagged_at", "event_id")).alias("newest")
    merged = read_current(spark, store, STORE_SCHEMA).unionByName(new).groupBy("source_ip").agg(newest).select("source_ip", "newest.*")
    return replace_current(merged.where(F.col("expires_at") > instant(as_of)), store)


def current_threat_store(spark: SparkSession, data_dir: str, load_seconds: int = 600, store: str | None = None) -> DataFrame:
    """Take the topic in loads of ten minutes of arrival time, merge each into one stored blocklist, and return the
    blocklist after every load.

    Only a load's own messages are read, parsed and scored for it.
    """
    prepare(spark)
    store, states = store or run_path(spark, "current_threats"), run_path(spark, "current_threat_states")
    model, messages = saved_model(spark, data_dir), tables.access_messages(spark, data_dir)
    first, last = messages.agg(F.min("broker_ts"), F.max("broker_ts")).select(*(F.unix_seconds(bucket_start(F.col(c), load_seconds)) for c in ("min(broker_ts)", "max(broker_ts)"))).first()
    for start in range(first, last + 1, load_seconds) if first is not None else ():
        begin, end = (F.timestamp_seconds(F.lit(t)) for t in (start, start + load_seconds))
        load = messages.where((F.col("broker_ts") >= begin) & (F.col("broker_ts") < end))
        scored = mdl.score_events(model, ev.with_features(ev.parse_events(load)))
        load_end = spark.range(1).select(F.date_format(end, "yyyy-MM-dd HH:mm:ss")).first()[0]
        state = merge_threats(spark, store, scored.where("is_threat = 1"), load_end)
        state.withColumn("load_end", instant(load_end)).write.mode("append").parquet(states)
    schema = "load_end timestamp, " + STORE_SCHEMA
    return spark.read.schema(schema).parquet(states) if first is not None else spark.createDataFrame([], schema)


def stopped_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access events that a firewall with the blocklist would have stopped, from the stored events and threats."""
    prepare(spark)
    return blocking.stopped_events(typed_events(spark, data_dir), threat_log(spark, data_dir))


def address_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known about each source address over both feeds: traffic, errors, attack patterns, and blocks."""
    prepare(spark)
    events = unified_access_events(spark, data_dir).where(F.col("source_ip").isNotNull())
    labelled = with_rule_label(events, tables.sqli_signatures(spark, data_dir))
    hits = lambda label: F.count_if(F.col("rule_label") == label)
    seen = labelled.groupBy("source_ip").agg(
        F.count_if(F.col("origin") == "main").alias("main_events"), F.count_if(F.col("origin") == "alt").alias("alt_events"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count_if(F.col("response_status") >= 400).alias("errors"),
        hits(SQLI).alias("sqli_hits"), hits(BRUTE_FORCE).alias("brute_force_hits"), hits(DDOS).alias("ddos_hits"),
    )
    blocks = blocking.blocked_seconds(threat_log(spark, data_dir))
    return seen.join(blocks, "source_ip", "left").fillna(0, ["flagged_events", "blocked_s"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the events' features have moved from the rows that the threat model was trained on."""
    prepare(spark)
    return drift.feature_drift(training_table(spark, data_dir), event_features(spark, data_dir).where("NOT has_null_feature"), FEATURES)


def threat_store_replay(spark: SparkSession, data_dir: str, start: str = DEFAULT_LOG_START, end: str = DEFAULT_LOG_END) -> DataFrame:
    """The store's content at every minute, from replaying the flagged events' entries, checked against compacting them."""
    prepare(spark)
    entries = bl.store_entries(threat_log(spark, data_dir)).where(F.col("flagged_at").isNotNull()).dropDuplicates(["event_id"])
    span = instant(start), instant(end)
    return replay.compare(replay.replayed(entries, *span), replay.compacted(entries, *span))
