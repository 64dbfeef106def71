"""Jobs that must not lose, mix up or hide results: empty histories, held results, damaged models, odd payloads."""

from __future__ import annotations

import json
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.operators import events as ev
from trafficlens.operators import model as mdl
from trafficlens.plans import detection, model
from trafficlens.schemas import MESSAGE_SCHEMA
from trafficlens.streaming.batches import await_all


def landed(spark, path, payloads):
    rows = [(i, 0, i, None, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{path}/access_messages.parquet")
    return str(path)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "forest")
    model.model_training(spark, data_dir("sf0.001"), path).collect()
    return path


def test_history_without_threats_gives_empty_results(spark, tmp_path, model_path):
    # A made-up harmless request.
    quiet = json.dumps({"timestamp": "2026-11-03T09:09:00Z", "source_ip": "10.0.0.1", "response_status": 200, "response_size": 900, "latency_ms": 20})
    folder = landed(spark, tmp_path, [quiet])
    assert detection.threat_log_backfill(spark, folder, model_path).count() == 0
    assert detection.blocked_now_newest_first(spark, folder, model_path=model_path).count() == 0


def test_live_blocklist_from_events_and_from_the_log_agree(spark, tmp_path, model_path):
    folder, log = data_dir("sf0.01"), str(tmp_path / "log")
    held = detection.threat_log_backfill(spark, folder, model_path, log_path=log)
    scored = detection.blocklist_from_events(spark, folder, model_path=model_path)
    read = detection.blocklist_from_events(spark, folder, log_path=log)
    assert sorted(scored.collect()) == sorted(read.collect()) and read.count() > 0
    detection.threat_log_backfill(spark, folder, model_path).count()
    assert held.count() > 0  # another run leaves the first one's table alone


def test_damaged_model_raises_and_stays(spark, tmp_path):
    path = tmp_path / "model"
    path.mkdir()
    (path / "note").write_text("not a model")
    with pytest.raises(Exception):
        model.saved_model(spark, data_dir("sf0.001"), str(path))
    assert (path / "note").read_text() == "not a model"


def test_deep_forest_exports_every_node(spark, tmp_path):
    rows = spark.range(3000).select(
        (F.col("id") % 97).cast("int").alias("response_size"), (F.col("id") % 89).cast("int").alias("latency_ms"),
        (F.col("id") % 2).cast("int").alias("is_error"), (F.pmod(F.xxhash64("id"), F.lit(2))).cast("int").alias("label"), F.col("id").alias("row_id"),
    )
    fitted = mdl.fit_forest(rows, num_trees=3, max_depth=6)
    mdl.save_model(fitted, str(tmp_path / "deep"))
    nodes = model.forest_nodes(spark, str(tmp_path / "deep"))
    assert nodes.count() == fitted.stages[-1].totalNumNodes
    assert nodes.agg(F.max("depth")).first()[0] == 6


def test_only_one_whole_json_object_is_clean(spark, tmp_path):
    # Made-up payloads: two objects, one brace too many, single quotes, an array, a text, blank ones.
    good = '{"source_ip":"a","response_status":200}'
    payloads = [good, good + good, good + "}", "{'source_ip':'a'}", "[1]", '"a"', "null", "\n", "", None, '{"source_ip":"a","response_status":"x"}', f"  {good}\n"]
    parsed = ev.parse_events(spark.read.parquet(landed(spark, tmp_path, payloads) + "/access_messages.parquet"))
    found = {r["event_id"]: (r["is_corrupt"], r["source_ip"]) for r in parsed.collect()}
    assert found == {
        0: (False, "a"), **{i: (True, None) for i in range(1, 7)}, **{i: (False, None) for i in range(7, 10)}, 10: (True, "a"), 11: (False, "a"),
    }
    assert detection.event_publish(spark, str(tmp_path)).count() == 2


def test_a_failing_query_stops_the_others_at_once(spark, tmp_path):
    def fail(batch, number):
        raise ValueError("made to fail")

    rate = spark.readStream.format("rate").load()
    begin = lambda name, work: rate.writeStream.foreachBatch(work).option("checkpointLocation", str(tmp_path / name)).start()
    endless, failing, other = begin("a", lambda b, n: None), begin("b", fail), begin("c", lambda b, n: None)
    started = time.time()
    with pytest.raises(Exception, match="made to fail"):
        await_all(endless, failing)
    assert time.time() - started < 60 and not endless.isActive and other.isActive
    other.stop()


def test_one_row_for_each_event(spark):
    import pyarrow.parquet as pq
    from plain_parse import parse_payload

    from trafficlens.plans import events

    groups = {}
    for m in pq.read_table(f"{data_dir('odd')}/access_messages.parquet").to_pylist():
        if m["value"] and m["value"].strip() and not parse_payload(m["value"])[1]:
            groups.setdefault(m["value"], []).append((m["broker_ts"], m["event_id"]))
    expected = {min(g)[1]: len({i for _, i in g}) for g in groups.values()}
    rows = events.deduplicated_events(spark, data_dir("odd")).collect()
    assert {r["event_id"]: r["deliveries"] for r in rows} == expected and len(rows) == len(expected)


def test_flagged_events_fall_as_the_threshold_rises(spark, model_path):
    rows = detection.threshold_tuning(spark, data_dir("sf0.01"), model_path).orderBy("rule_label", "threshold_pct").collect()
    assert all(a["flagged"] >= b["flagged"] for a, b in zip(rows, rows[1:]) if a["rule_label"] == b["rule_label"])
    at_half = [r for r in rows if r["threshold_pct"] == 50]
    assert len(rows) == 19 * len(at_half)
    assert sum(r["flagged"] for r in at_half) == detection.threat_events(spark, data_dir("sf0.01"), model_path).count()
