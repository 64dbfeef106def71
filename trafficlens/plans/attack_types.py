"""Train the model of attack types, and name the attacks in the traffic with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import attack_types as at
from trafficlens.operators import events as ev
from trafficlens.operators.forest import load_forest, save_forest
from trafficlens.operators.model import with_split
from trafficlens.plans.common import dataset_path, landed_bytes, prepare, version_path
from trafficlens.sources import tables
from trafficlens.sources.current import current_version, read_current, replace_current
from trafficlens.sources.sinks import replace_and_read

# The landed tables that the description of an event is made from.
SOURCES = ("access_messages", "sqli_signatures")


def described_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean event once, with the signs that the model judges it by."""
    prepare(spark)
    events = ev.parse_events(tables.access_messages(spark, data_dir)).where("NOT is_corrupt")
    signs = at.with_event_signs(events, tables.sqli_signatures(spark, data_dir)).select("event_id", "source_ip", "event_time", "attack_type", *at.EVENT_SIGNS)
    # Stored, since the history reads it twice.
    return at.with_history(replace_and_read(signs.dropDuplicates(["event_id"]), version_path(spark, data_dir, "event_signs")))


def store_described_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the events, store them for those that need them next, and return the stored table."""
    size = landed_bytes(spark, data_dir, *SOURCES)
    path = version_path(spark, data_dir, "described_events")
    events = replace_and_read(described_events(spark, data_dir), path)
    replace_current(spark.range(1).select(F.lit(path).alias("path")), dataset_path(spark, data_dir, "current_described_events"), mark=size)
    return events


def stored_described_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events as described last; they are described again only if messages or signatures have landed since."""
    root = dataset_path(spark, data_dir, "current_described_events")
    version = current_version(spark, root)
    if version is None or version[1] != landed_bytes(spark, data_dir, *SOURCES):
        return store_described_events(spark, data_dir)
    return spark.read.parquet(read_current(spark, root, "path string").first()["path"])


def attack_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on four fifths of the events that senders labelled, save it, and predict the held-out fifth.

    The model sees what an event looks like and what its address sent in the minutes before, never the address itself.
    """
    labelled = store_described_events(spark, data_dir).where(F.col("attack_type").isin(*at.CLASSES))
    rows = with_split(labelled, id_col="event_id")
    model = at.fit_attack_types(rows.where("NOT is_test"))
    path = version_path(spark, data_dir, "attack_type_forests")
    save_forest(spark, model, path)
    replace_current(spark.range(1).select(F.lit(path).alias("path")), dataset_path(spark, data_dir, "attack_type_forest"))
    predicted = at.predict_attack_types(model, rows.where("is_test"))
    return predicted.select("event_id", F.col("attack_type").alias("sender_label"), "predicted_label")


def named_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event that the saved model takes for an attack, labelled or not, with the kind of attack.

    Trains the model first if there is none.
    """
    root = dataset_path(spark, data_dir, "attack_type_forest")
    chosen = read_current(spark, root, "path string").first()
    if chosen is None:
        attack_type_model(spark, data_dir)
        chosen = read_current(spark, root, "path string").first()
    events = at.predict_attack_types(load_forest(spark, chosen["path"]), stored_described_events(spark, data_dir))
    return events.where(F.col("predicted_label") != at.NORMAL).select("event_id", "source_ip", "event_time", "predicted_label")
