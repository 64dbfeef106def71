"""Threat-store queries against a plain-Python statement of the store rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import data_dir

import plain_store as ref
from trafficlens.operators import reports
from trafficlens.plans import store
from trafficlens.schemas import RECORD_FIELDS

AS_OF = dt.datetime(2026, 11, 3, 9, 10)
FOLDERS = ["sf0.01", "odd"]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def _same_rows(actual, expected):
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(e)
    for x, y in zip(a, e):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compaction(spark, folder):
    writes = ref.load_writes(data_dir(folder))
    expected = [
        (k, w["value"], w["write_id"], w["written_at"], ref.expires(w))
        for k, w in ref.state_at(writes, AS_OF).items()
        if ref.is_live(w, AS_OF)
    ]
    got = store.store_state_compaction(spark, data_dir(folder))
    _same_rows([tuple(r) for r in got.select("key", "value", "write_id", "written_at", "expires_at").collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_threats_and_count(spark, folder):
    writes = ref.load_writes(data_dir(folder))
    live = ref.live_threats(writes, AS_OF)
    expected = []
    for k, w in live.items():
        rec = ref.decode(w["value"])
        expected.append((k, *[rec[f] for f in ref.RECORD_FIELDS], w["written_at"], ref.expires(w), len(live)))
    got = store.active_threats_api(spark, data_dir(folder))
    cols = ["key", *ref.RECORD_FIELDS, "written_at", "expires_at", "active_count"]
    _same_rows([tuple(r[c] for c in cols) for r in got.collect()], expected)
    count = store.active_threat_count(spark, data_dir(folder)).collect()
    assert len(count) == 1 and count[0]["active_count"] == len(live)
    assert count[0]["status"] == ("red" if live else "green")
    ips = store.blocked_ips_api(spark, data_dir(folder))
    _same_rows([tuple(r) for r in ips.collect()], [(k, ref.decode(w["value"])["source_ip"]) for k, w in live.items()])


def test_count_when_nothing_live(spark):
    row = store.active_threat_count(spark, data_dir("sf0.01"), as_of="2020-01-01 00:00:00").collect()
    assert [(r["active_count"], r["status"]) for r in row] == [(0, "green")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_timeline(spark, folder):
    writes = ref.load_writes(data_dir(folder))
    got = {r["as_of"]: (r["active_count"], r["distinct_ips"]) for r in store.active_count_timeline(spark, data_dir(folder)).collect()}
    assert len(got) == 121
    for i in range(0, 121, 7):
        m = dt.datetime(2026, 11, 3, 8, 0) + dt.timedelta(minutes=i)
        live = ref.live_threats(writes, m)
        ips = {ref.decode(w["value"])["source_ip"] for w in live.values()} - {None}
        assert got[m] == (len(live), len(ips)), m


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_per_ip(spark, folder):
    writes = ref.load_writes(data_dir(folder))
    live_keys = set(ref.live_threats(writes, AS_OF))
    best = {}
    for w in writes:
        if w["key"].startswith("threat:") and w["value"] is not None and w["written_at"] <= AS_OF:
            ip = ref.decode(w["value"])["source_ip"]
            if ip is None:
                continue
            if ip not in best or (w["written_at"], w["write_id"]) > (best[ip]["written_at"], best[ip]["write_id"]):
                best[ip] = w
    expected = []
    for ip, w in best.items():
        rec = ref.decode(w["value"])
        expected.append((ip, w["key"], w["write_id"], w["written_at"], rec["attack_type"], rec["ml_score"], w["key"] in live_keys))
    got = store.latest_threat_per_ip(spark, data_dir(folder))
    _same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_episodes(spark, folder):
    expected = ref.episodes(ref.load_writes(data_dir(folder)))
    got = store.block_episodes(spark, data_dir(folder)).select("key", "started_at", "ended_at", "writes", "last_write_id")
    _same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changelog(spark, folder):
    expected = ref.changelog(ref.load_writes(data_dir(folder)))
    got = store.blocklist_changelog(spark, data_dir(folder))
    _same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_lines(spark, folder):
    writes = ref.load_writes(data_dir(folder))
    expected = []
    for w in writes:
        if w["key"].startswith("threat:") and w["value"] is not None:
            rec = ref.decode(w["value"])
            score = "None" if rec["ml_score"] is None else f"{round(rec['ml_score'] + 1e-12, 2):.2f}"
            line = f"  [BLOCKED] IP: {rec['source_ip'] or 'None'} | Type: {rec['attack_type'] or 'None'} | Score: {score}"
            expected.append((w["write_id"], line))
    got = store.block_audit_lines(spark, data_dir(folder)).select("write_id", "line")
    _same_rows([tuple(r) for r in got.collect()], expected)


def test_threat_feed_order(spark):
    feed = store.threat_feed_view(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in feed] == list(range(1, len(feed) + 1))
    times = [r["event_time"] for r in feed]
    non_null = [t for t in times if t is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(t is None for t in times[len(non_null):])
    assert store.active_threat_count(spark, data_dir("sf0.01")).first()["active_count"] == len(feed)


@pytest.mark.parametrize("bucket_seconds", [1, 7, 100_000])
def test_bucket_edges_do_not_change_results(spark, bucket_seconds):
    from pyspark.sql import functions as F

    from trafficlens.operators import store as st
    from trafficlens.sources import tables

    writes = ref.load_writes(data_dir("odd"))
    threat = st.threat_writes(tables.store_writes(spark, data_dir("odd")))
    got = st.episodes(threat, bucket_seconds).select("key", "started_at", "ended_at", "writes", "last_write_id")
    _same_rows([tuple(r) for r in got.collect()], ref.episodes(writes))
    horizon = max(w["written_at"] for w in writes)
    log = st.changelog(threat, F.lit(horizon).cast("timestamp"), bucket_seconds)
    _same_rows([tuple(r) for r in log.select("key", "change_at", "change", "write_id", "expires_at").collect()], ref.changelog(writes))


def test_nan_inside_quoted_text_is_no_problem(spark):
    # Made-up records: the same text once within a user agent, with an escaped quote, and once as a field's value.
    fields = dict.fromkeys(RECORD_FIELDS, 1) | {"source_ip": "10.0.0.1", "user_agent": 'a " b: NaN, c'}
    text = json.dumps(fields)
    rows = [(1, text), (2, text.replace('"latency_ms": 1', '"latency_ms": NaN'))]
    writes = spark.createDataFrame(rows, "write_id long, value string").selectExpr("write_id", "'threat:10.0.0.1' AS key", "timestamp_seconds(0) AS written_at", "value")
    assert [(r["write_id"], r["problem"]) for r in reports.store_value_problems(writes).collect()] == [(2, "nan")]
