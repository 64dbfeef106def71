"""Address entropy and breached logins against plain Python over the same events."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.operators.logins import breached_logins
from trafficlens.operators.traffic import address_entropy
from trafficlens.plans import events, traffic


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_network_entropy(spark, name):
    parsed = events.parse_access_events(spark, data_dir(name)).where("event_time IS NOT NULL")
    windows = defaultdict(lambda: (Counter(), Counter()))
    for us, source, destination in parsed.select(F.unix_micros("event_time"), "source_ip", "destination_ip").collect():
        for start in (us // 5_000_000, us // 5_000_000 - 1):
            windows[start * 5_000_000][0][source] += 1
            windows[start * 5_000_000][1][destination] += 1
    entropy = lambda counts: sum(-n / counts.total() * math.log2(n / counts.total()) for n in counts.values())
    rows = traffic.network_entropy(spark, data_dir(name)).withColumn("us", F.unix_micros("window_start")).collect()
    assert {r["us"]: r["events"] for r in rows} == {start: sources.total() for start, (sources, _) in windows.items()}
    for r in rows:
        assert (r["source_entropy"], r["destination_entropy"]) == pytest.approx(tuple(map(entropy, windows[r["us"]])), abs=1e-9)
        assert r["source_entropy"] == 0 or len(windows[r["us"]][0]) > 1


def test_entropy_of_one_address_is_zero(spark):
    rows = spark.range(49).selectExpr("timestamp_seconds(3) AS t", "'a' AS source_ip", "CAST(NULL AS STRING) AS destination_ip")
    assert {(r["events"], r["source_entropy"], r["destination_entropy"]) for r in address_entropy(rows, "t").collect()} == {(49, 0.0, 0.0)}


def brute_force(rows, min_failures, lookback):
    """``rows``: event_id, address, microseconds, status of every login."""
    failed = defaultdict(list)
    for _, ip, us, status in set(rows):
        if status == 401:
            failed[ip].append(us)
    found = set()
    for event_id, ip, us, status in set(rows):
        times = [t for t in failed[ip] if us - lookback * 1_000_000 <= t < us]
        if status is not None and 200 <= status <= 399 and len(times) >= min_failures:
            found.add((event_id, ip, us, len(times), min(times), max(times)))
    return found


def as_set(found):
    micros = [F.unix_micros(c) for c in ("first_failure_at", "last_failure_at")]
    rows = found.select("event_id", "source_ip", F.unix_micros("event_time"), "failures", *micros).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_breached_logins_of_the_topic(spark, name):
    logins = events.parse_access_events(spark, data_dir(name)).where(
        "http_method = 'POST' AND url_path = '/login' AND source_ip IS NOT NULL AND event_time IS NOT NULL"
    )
    rows = [tuple(r) for r in logins.select("event_id", "source_ip", F.unix_micros("event_time"), "response_status").collect()]
    for failures in (1, 5):
        assert as_set(traffic.breached_logins(spark, data_dir(name), failures)) == brute_force(rows, failures, 300)


def test_breached_logins_at_the_edges(spark):
    # Made-up logins: failures exactly at both ends of the lookback, at equal times, and a copy of one event.
    times = [(0, 401), (0, 401), (100, 401), (299, 401), (300, 401), (300, 200), (300, 302), (301, 200), (599, 404), (600, 200), (601, 200), (900, 200)]
    rows = [(i, "a", s * 1_000_000, status) for i, (s, status) in enumerate(times)]
    rows += [rows[2], (50, "b", 5_000_000, 200), (51, "a", 0, None)]
    table = spark.createDataFrame(rows, "event_id long, source_ip string, us long, response_status int")
    table = table.selectExpr("event_id", "source_ip", "timestamp_micros(us) AS event_time", "response_status", "'POST' AS http_method", "'/login' AS url_path")
    for failures in (1, 3, 4):
        assert as_set(breached_logins(table, failures)) == brute_force(rows, failures, 300)
