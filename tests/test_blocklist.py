"""The event-based blocklist: expiry, refresh, latest-wins and historic times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trafficlens.operators import blocklist as bl

T0 = dt.datetime(2024, 1, 1)


def _log(spark):
    # Made-up flagged events (seconds from T0, address, score); c has no event time twice.
    flagged = [(1, 0, "a", 0.9), (2, 0, "b", 0.7), (3, 200, "a", 0.6), (4, 400, "c", 0.8), (5, None, "d", 0.9), (6, 100, None, 0.9)]
    rows = [
        (eid, None if t is None else T0 + dt.timedelta(seconds=t), ip, score, "Normal", "GET", "/")
        for eid, t, ip, score in flagged
    ]
    df = spark.createDataFrame(
        rows, "event_id long, event_time timestamp, source_ip string, ml_score double, attack_type string, http_method string, url_path string"
    )
    return df.withColumn("flagged_at", F.col("event_time")).withColumn(
        "expires_at", F.col("event_time") + F.expr("INTERVAL 300 SECONDS")
    )


def _live(spark, seconds):
    as_of = F.lit(T0 + dt.timedelta(seconds=seconds)).cast("timestamp")
    cols = ["source_ip", "event_id", "flagged_at", "ml_score"]
    full = {(r["source_ip"], r["event_id"]) for r in bl.live_blocklist(_log(spark), as_of, cols).collect()}
    # Reading only the last ttl of the log must give the same blocklist.
    sliced = {(r["source_ip"], r["event_id"]) for r in bl.live_blocklist(_log(spark), as_of, cols, 300).collect()}
    assert full == sliced
    return full


def test_blocklist_over_time(spark):
    assert _live(spark, 100) == {("a", 1), ("b", 2)}
    assert _live(spark, 299) == {("a", 3), ("b", 2)}
    assert _live(spark, 300) == {("a", 3)}
    assert _live(spark, 450) == {("a", 3), ("c", 4)}
    assert _live(spark, 500) == {("c", 4)}
    assert _live(spark, 700) == set()


def test_store_entries_keep_nulls(spark):
    import json

    # A made-up flagged event with most fields missing.
    df = spark.createDataFrame(
        [(1, None, "10.0.0.1", None, None, None, None, None, None, None, None, None, 0, 1, 0.7, None, None)],
        "event_id long, timestamp string, source_ip string, destination_ip string, http_method string, url_path string,"
        " user_agent string, response_status int, response_size int, latency_ms int, attack_type string,"
        " event_time timestamp, is_error int, is_threat int, ml_score double, flagged_at timestamp, expires_at timestamp",
    )
    row = bl.store_entries(df).first()
    assert row["key"] == "threat:10.0.0.1"
    rec = json.loads(row["value"])
    assert len(rec) == 13 and rec["destination_ip"] is None and rec["ml_score"] == 0.7


def test_feed_from_events_matches_blocklist(spark):
    from conftest import data_dir

    from trafficlens.plans import detection

    folder = data_dir("sf0.01")
    feed = detection.threat_feed_from_events(spark, folder).orderBy("rank").collect()
    blocked = detection.blocked_now_newest_first(spark, folder).orderBy("rank").collect()
    assert [(r["rank"], r["source_ip"], r["event_id"]) for r in feed] == [(r["rank"], r["source_ip"], r["event_id"]) for r in blocked]
    assert all(r["confidence"].endswith("%") and r["time_of_day"] == r["event_time"].strftime("%H:%M:%S") for r in feed)


def test_newest_threat_per_slice_blocks_the_same(spark):
    # Made-up threats: one address floods, others come now and then, and some rows have no address or no time.
    rows = [(i, "flood" if i % 3 else f"rare{i % 7}", i * 2) for i in range(600)] + [(600, None, 5), (601, "rare1", None)]
    log = spark.createDataFrame(rows, "event_id long, source_ip string, second int").select(
        "event_id", "source_ip", F.timestamp_seconds("second").alias("flagged_at"), F.timestamp_seconds(F.col("second") + 60).alias("expires_at")
    )
    newest = bl.latest_per_slice(log, 10)
    assert newest.where("source_ip = 'flood'").count() == 120 and newest.columns == log.columns
    for second in (9, 209, 1199, 1239):  # the last second of a slice
        as_of = F.timestamp_seconds(F.lit(second))
        live = [{tuple(r) for r in bl.live_blocklist(t, as_of, ["source_ip", "event_id", "expires_at"]).collect()} for t in (log, newest)]
        assert live[0] == live[1] and live[0]


def test_entries_follow_writes_of_any_lateness(spark):
    # Made-up writes, one list per batch: (key, second, number, value, second of expiry).
    batches = [
        [("a", 10, 1, "first", 20), ("a", 30, 2, "again", 40), ("b", 35, 3, "only", 45), ("a", 10, 1, "first", 20)],
        [("a", 25, 4, "older than the entry", 35), ("a", 30, 2, "again", 40), ("b", 40, 5, "renewed", 50)],
        [("c", 100, 6, "newest", 110), ("b", 45, 7, "late", 55)],
        [("b", 60, 8, "after the end", 105)],
    ]
    schema = "key string, ts long, seq long, value string, expires_at long"
    times = {name: F.timestamp_seconds(name) for name in ("ts", "expires_at")}
    entries, changes = spark.createDataFrame([], schema).withColumns(times), []
    for batch in batches:
        rows = bl.updated_entries(entries, spark.createDataFrame(batch, schema).withColumns(times), "30 seconds")
        found = rows.withColumns({name: F.unix_seconds(name) for name in ("change_at", "ts", "expires_at")}).collect()
        changes.append(sorted((r.key, r.change_at, r.change, r.value) for r in found if r.change))
        kept = [(r.key, r.ts, r.seq, r.value, r.expires_at) for r in found if not r.change]
        entries = spark.createDataFrame(kept, schema).withColumns(times)
    assert changes == [
        [("a", 10, "upsert", "first"), ("a", 20, "expire", None), ("a", 30, "upsert", "again"), ("b", 35, "upsert", "only")],
        [("b", 40, "upsert", "renewed")],
        [("a", 40, "expire", None), ("b", 45, "upsert", "late"), ("b", 55, "expire", None), ("c", 100, "upsert", "newest")],
        [("b", 60, "upsert", "after the end")],
    ]
    assert sorted(kept) == [("a", 30, 2, None, 40), ("b", 60, 8, "after the end", 105), ("c", 100, 6, "newest", 110)]
