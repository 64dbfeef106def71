"""Published messages, store entries, the unified table and event-labelled training rows."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from plain_parse import FIELDS, parse_payload
from trafficlens.plans import detection, events, model
from trafficlens.schemas import event_payload_schema


def test_publish_round_trip(spark):
    folder = data_dir("odd")
    published = detection.event_publish(spark, folder)
    parsed = events.parsed_events(spark, folder)
    back = published.select("event_id", F.from_json("value", event_payload_schema()).alias("d")).select("event_id", "d.*")
    expected = parsed.where(~F.col("is_corrupt")).join(published.select("event_id").distinct(), "event_id", "left_semi")
    assert back.count() == expected.count()
    assert back.exceptAll(expected.select("event_id", *FIELDS)).count() == 0
    # Every message carries exactly the ten fields, nulls written out.
    for r in published.limit(200).collect():
        assert sorted(json.loads(r["value"])) == sorted(FIELDS)
    rows = pq.read_table(f"{folder}/access_messages.parquet").to_pylist()
    objects = 0
    for r in rows:
        fields, corrupt = parse_payload(r["value"])
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        if not corrupt and text is not None and text.strip():
            objects += 1
    assert published.count() == objects


def test_store_records_follow_threat_events(spark):
    folder = data_dir("sf0.01")
    threats = detection.threat_events(spark, folder)
    records = detection.threat_store_records(spark, folder)
    assert records.count() == threats.where(F.col("source_ip").isNotNull()).count()
    bad = records.where(~F.col("key").startswith("threat:") | (F.col("expires_at") != F.col("flagged_at") + F.expr("INTERVAL 300 SECONDS")))
    assert bad.count() == 0
    for r in records.limit(100).collect():
        rec = json.loads(r["value"])
        assert len(rec) == 13 and rec["is_threat"] == 1 and rec["ml_score"] > 0.5
        assert r["key"] == "threat:" + rec["source_ip"]


def test_training_from_events(spark):
    folder = data_dir("odd")
    rows = model.training_table_from_events(spark, folder)
    parsed = events.parsed_events(spark, folder)
    kept = parsed.where(
        ~F.col("is_corrupt") & F.col("response_size").isNotNull() & F.col("latency_ms").isNotNull() & F.col("attack_type").isNotNull()
    )
    assert rows.count() == kept.count()
    labels_by_type = kept.join(rows, "event_id").select("attack_type", "label").distinct().collect()
    assert all(r["label"] == (0 if r["attack_type"] == "Normal" else 1) for r in labels_by_type)
    result = model.train_on_event_labels(spark, folder).first()
    assert result["train_rows"] + result["test_rows"] == rows.count()
    assert 0 <= result["accuracy"] <= 1 and 0 <= result["flagged_share"] <= 1
