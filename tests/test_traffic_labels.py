"""Profiles, arrival rates, rule labels and the second feed against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from plain_parse import parse_instant, parse_payload
from trafficlens.operators import labels as lb
from trafficlens.plans import traffic

EPOCH = dt.datetime(1970, 1, 1)


def _events(folder):
    rows = pq.read_table(f"{data_dir(folder)}/access_messages.parquet").to_pylist()
    out = []
    for r in rows:
        f, corrupt = parse_payload(r["value"])
        f["event_id"] = r["event_id"]
        f["broker_ts"] = r["broker_ts"].replace(tzinfo=None)
        f["event_time"] = parse_instant(f["timestamp"])
        f["is_corrupt"] = corrupt
        out.append(f)
    return out


def _windows(t):
    s = math.floor((t - EPOCH).total_seconds() / 5) * 5
    return [EPOCH + dt.timedelta(seconds=s), EPOCH + dt.timedelta(seconds=s - 5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traffic_profile(spark, folder):
    groups = {}
    for e in _events(folder):
        if e["event_time"] is None:
            continue
        for w in _windows(e["event_time"]):
            g = groups.setdefault((w, e["source_ip"]), [[], []])
            if e["response_size"] is not None:
                g[0].append(e["response_size"])
            if e["latency_ms"] is not None:
                g[1].append(e["latency_ms"])
    got = {(r["window_start"], r["source_ip"]): r for r in traffic.traffic_profile(spark, data_dir(folder)).collect()}
    assert len(got) == len(groups)
    for k, (sizes, lats) in groups.items():
        r = got[k]
        assert r["window_end"] == k[0] + dt.timedelta(seconds=10)
        assert (r["avg_response_size"] is None) == (not sizes)
        if sizes:
            assert abs(r["avg_response_size"] - sum(sizes) / len(sizes)) < 1e-9
        assert r["max_latency_ms"] == (max(lats) if lats else None)


def test_ingest_rate(spark):
    events = _events("sf0.01")
    counts = {}
    for e in events:
        b = math.floor((e["broker_ts"] - EPOCH).total_seconds() / 5)
        counts[b] = counts.get(b, 0) + 1
    lo, hi = min(counts), max(counts)
    got = sorted(traffic.ingest_rate(spark, data_dir("sf0.01")).collect(), key=lambda r: r["bucket_start"])
    assert len(got) == hi - lo + 1
    total = 0
    for i, r in enumerate(got):
        n = counts.get(lo + i, 0)
        total += n
        assert r["bucket_start"] == EPOCH + dt.timedelta(seconds=(lo + i) * 5)
        assert (r["events"], r["total"]) == (n, total)
        assert abs(r["rate"] - total / ((i + 1) * 5)) < 1e-12
        assert r["rate_text"] == f"{r['rate']:.2f}" or abs(float(r["rate_text"]) - r["rate"]) <= 0.005 + 1e-12


def _rule(e, patterns):
    path, agent = e["url_path"], e["user_agent"]
    if (agent is not None and agent.startswith("sqlmap")) or (path is not None and any(p in path for p in patterns)):
        return "SQLi"
    if e["http_method"] == "POST" and path == "/login" and e["response_status"] == 401:
        return "Brute Force"
    if e["http_method"] == "GET" and path == "/":
        return "DDoS"
    return "Normal"


def test_rule_golden_cases(spark):
    # Made-up requests covering each rule, in priority order.
    rows = [
        (1, "POST", "/login", 401, "sqlmap/1.4.11"),
        (2, "GET", "/api/data?q=admin'/* --", 200, "Mozilla/5.0"),
        (3, "POST", "/login", 401, "Mozilla/5.0"),
        (4, "POST", "/login", 200, "Mozilla/5.0"),
        (5, "GET", "/", 200, "Mozilla/5.0"),
        (6, "get", "/", 200, "Mozilla/5.0"),
        (7, "POST", "/login?next=1", 401, None),
        (8, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "event_id long, http_method string, url_path string, response_status int, user_agent string")
    sigs = spark.createDataFrame([(1, "admin'/*")], "sig_id int, pattern string")
    got = {r["event_id"]: r["rule_label"] for r in lb.with_rule_label(df, sigs).collect()}
    assert got == {1: "SQLi", 2: "SQLi", 3: "Brute Force", 4: "Normal", 5: "DDoS", 6: "Normal", 7: "Normal", 8: "Normal"}


def test_any_number_of_patterns(spark):
    # Made-up paths and patterns, more than a thousand of them.
    df = spark.createDataFrame(
        [(1, "/a?q=UNION ALL SELECT NULL"), (2, "/b"), (3, None), (4, "/x' or 'a'='a")], "event_id long, url_path string"
    ).selectExpr("*", "'GET' as http_method", "200 as response_status", "'ua' as user_agent")
    patterns = ["UNION ALL SELECT NULL", "' or 'a'='a", None, "", *(f"zzz{i}" for i in range(1000))]
    sigs = spark.createDataFrame(list(enumerate(patterns)), "sig_id int, pattern string")
    found = {r["event_id"]: r["rule_label"] for r in lb.with_rule_label(df, sigs).collect()}
    assert found == {1: "SQLi", 2: "Normal", 3: "Normal", 4: "SQLi"}
