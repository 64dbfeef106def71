"""Stopped traffic, dossiers, drift and replay against plain-Python statements of the same rules, on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.operators import blocking, drift, replay
from trafficlens.plans import detection, threats
from trafficlens.plans.common import instant

START = datetime(2026, 11, 3, 8)
EVENTS = "event_id long, source_ip string, event_time timestamp, attack_type string, response_size int"
LOG = "event_id long, source_ip string, flagged_at timestamp, expires_at timestamp"


def made_up_traffic(events: int, hot_share: float, seed: int):
    """Events of a few addresses, one of which may send most; some are threats, some repeat or lack a field."""
    rng = random.Random(seed)
    rows, log = [], []
    for i in range(events):
        ip = "hot" if rng.random() < hot_share else rng.choice(["a", "a ", "b", None])
        time = None if rng.random() < 0.02 else START + timedelta(seconds=rng.choice([rng.randrange(4000), rng.random() * 4000]))
        rows.append((i, ip, time, "Normal", i % 7))
        if rng.random() < 0.05:
            log.append((i, ip, time, time and time + timedelta(seconds=300)))
    return rows + rows[:20], log + log[:5]


@pytest.mark.parametrize("hot_share", [0.1, 0.9])
def test_stopped_events_as_by_comparing_all_pairs(spark, hot_share):
    rows, log = made_up_traffic(1500, hot_share, 3)
    expected = {}
    for event_id, ip, time, kind, size in rows:
        before = [(at, i, until) for i, source, at, until in log if ip and source == ip and time and at and at < time]
        if before and time < max(before)[2]:
            _, by, until = max(before)
            expected[event_id] = (event_id, ip, time, kind, size, int(event_id in {t[0] for t in log}), by, until)
    found = blocking.stopped_events(spark.createDataFrame(rows, EVENTS).repartition(5), spark.createDataFrame(log, LOG))
    assert sorted(map(tuple, found.collect())) == [expected[i] for i in sorted(expected)] and expected
    assert blocking.stopped_events(spark.createDataFrame(rows, EVENTS), spark.createDataFrame([], LOG)).count() == 0


@pytest.mark.parametrize("hot_share", [0.1, 0.9])
def test_blocked_seconds_count_overlaps_once(spark, hot_share):
    _, log = made_up_traffic(1500, hot_share, 5)
    expected = {}
    for ip in {t[1] for t in log} - {None}:
        total, until = timedelta(), datetime.min
        for begin, end in sorted((at, end) for _, source, at, end in log if source == ip and at):
            total, until = total + max(timedelta(), end - max(begin, until)), max(until, end)
        expected[ip] = (sum(t[1] == ip for t in log), pytest.approx(total.total_seconds()))
    found = blocking.blocked_seconds(spark.createDataFrame(log, LOG).repartition(3))
    assert {r["source_ip"]: (r["flagged_events"], r["blocked_s"]) for r in found.collect()} == expected


def test_drift_as_by_counting_below_every_value(spark):
    rng = random.Random(9)
    one = [(rng.choice([5, 70_000, rng.randrange(-300_000, 300_000)]), rng.randrange(2)) for _ in range(300)]
    other = [(rng.choice([5, rng.randrange(400_000)]), int(rng.random() < 0.9)) for _ in range(500)]
    frame = lambda rows: spark.createDataFrame(rows, "size int, flag int")
    found = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(frame(one), frame(other), ("size", "flag")).collect()}
    for k, name in enumerate(("size", "flag")):
        a, b = [r[k] for r in one], [r[k] for r in other]
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        distance = max(abs(share(a, x) - share(b, x)) for x in {*a, *b})
        outside = sum(not min(a) <= x <= max(a) for x in b) / len(b)
        assert found[name] == pytest.approx((300, 500, sum(a) / 300, sum(b) / 500, distance, outside))
    assert found["flag"][4] == pytest.approx(abs(found["flag"][2] - found["flag"][3]))
    rows = drift.feature_drift(frame(one), frame([]), ("size", "flag")).collect()
    assert [(r["training_count"], r["event_count"], r["event_mean"], r["distance"], r["outside_share"]) for r in rows] == [(300, 0, None, None, None)] * 2
    assert [tuple(r)[1:] for r in drift.feature_drift(frame([]), frame([]), ("size",)).collect()] == [(0, 0, None, None, None, None)]


def test_replay_matches_compaction_and_a_broken_one_does_not(spark):
    _, log = made_up_traffic(3000, 0.5, 7)
    rows = [(f"threat:{ip}", i, f"value {i}", at - timedelta(minutes=8), end - timedelta(minutes=8)) for i, ip, at, end in dict((t[0], t) for t in log).values() if ip and at]
    entries = spark.createDataFrame(rows, "key string, event_id long, value string, flagged_at timestamp, expires_at timestamp").repartition(4)
    span = instant("2026-11-03 08:00:00"), instant("2026-11-03 09:00:00")
    found = replay.compare(replay.replayed(entries, *span), replay.compacted(entries, *span)).collect()
    expected = {}
    for minute in range(61):
        now = START + timedelta(minutes=minute)
        for key in {r[0] for r in rows}:
            last = max(((at, i, end) for k, i, _, at, end in rows if k == key and at <= now), default=None)
            if last and now < last[2]:
                expected[now, key] = last[1]
    assert {(r["as_of"], r["key"]): r["event_id"] for r in found} == expected and all(r["matches"] for r in found)
    broken = replay.replayed(entries.where("event_id % 3 <> 0"), *span)
    differing = replay.compare(broken, replay.compacted(entries, *span)).where("NOT matches")
    assert differing.count() > 0 and differing.where("event_id IS NULL").count() == 0


def test_current_store_follows_from_the_threat_log(spark):
    folder = data_dir("sf0.001")
    found = threats.current_threat_store(spark, folder)
    log = detection.threat_log(spark, folder).join(spark.read.parquet(f"{folder}/access_messages.parquet").select("event_id", "broker_ts").distinct(), "event_id").collect()
    expected = set()
    for load_end in {r["load_end"] for r in found.select("load_end").distinct().collect()}:
        newest = {}
        for r in sorted((r for r in log if r["source_ip"] and r["flagged_at"] and r["broker_ts"] < load_end), key=lambda r: (r["flagged_at"], r["event_id"])):
            newest[r["source_ip"]] = r
        expected |= {(load_end, ip, r["event_id"], r["expires_at"]) for ip, r in newest.items() if r["expires_at"] > load_end}
    assert {(r["load_end"], r["source_ip"], r["event_id"], r["expires_at"]) for r in found.collect()} == expected and expected


def test_merging_threats_again_changes_nothing(spark, tmp_path):
    found = detection.threat_events(spark, data_dir("sf0.001"))
    state = lambda: sorted(threats.merge_threats(spark, str(tmp_path / "store"), found, "2026-11-03 08:30:00").collect())
    once = state()
    assert once and state() == once and state() == once


def test_dossier_counts_every_row_with_an_address(spark):
    folder = data_dir("odd")
    rows = threats.address_dossier(spark, folder)
    total = rows.agg(F.sum("main_events"), F.sum("alt_events"), F.sum("flagged_events"), F.max(F.col("blocked_s") - 300 * F.col("flagged_events"))).first()
    events = threats.unified_access_events(spark, folder).where("source_ip IS NOT NULL")
    assert total[:2] == (events.where("origin = 'main'").count(), events.where("origin = 'alt'").count())
    assert total[2] == detection.threat_log(spark, folder).where("source_ip IS NOT NULL").count() and total[3] <= 1e-6
