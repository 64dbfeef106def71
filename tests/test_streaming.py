"""Streaming jobs: late data, stream equals batch, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.plans import detection, events, store
from trafficlens.plans.model import saved_model
from trafficlens.schemas import STORE_WRITE_SCHEMA
from trafficlens.sources.topics import read_landed_messages, read_landed_stream
from trafficlens.streaming import detection as det
from trafficlens.streaming import jobs
from trafficlens.streaming.batches import await_all, last_emission, read_batches
from trafficlens.streaming.keyed_state import _latest_with_ttl


def _stage(table: pa.Table, folder: str, parts: int, order: str) -> list[str]:
    """Split a table into ``parts`` files in ``order``, oldest first (the file source reads by age)."""
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _messages_table(rows):
    return pa.table(
        {
            "event_id": pa.array([r[0] for r in rows], pa.int64()),
            "topic_partition": pa.array([0] * len(rows), pa.int32()),
            "topic_offset": pa.array([r[0] for r in rows], pa.int64()),
            "broker_ts": pa.array([dt.datetime(2024, 1, 1)] * len(rows), pa.timestamp("us", tz="UTC")),
            "value": pa.array([r[1] for r in rows], pa.binary()),
        }
    )


def test_late_rows_follow_the_watermark(spark, tmp_path):
    # Made-up events (seconds from base, address, size, latency), one file per micro-batch.
    base = dt.datetime(2024, 1, 1)
    batches = [
        [(0, "a", 100, 10), (4, "a", 300, 30), (5, "a", 500, 20)],
        [(40, "a", 700, 70)],
        [(1, "a", 900, 90), (41, "b", 100, 10)],
        [(2, "a", 900, 99), (32, "a", 100, 15)],
    ]
    src = tmp_path / "src"
    src.mkdir()
    eid = 0
    for i, batch in enumerate(batches):
        rows = []
        for t, ip, size, lat in batch:
            eid += 1
            ts = (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
            payload = {"timestamp": ts, "source_ip": ip, "response_size": size, "latency_ms": lat}
            rows.append((eid, json.dumps(payload).encode()))
        path = src / f"part-{i}.parquet"
        pq.write_table(_messages_table(rows), str(path))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = str(tmp_path / "out")
    q = det.start_profile(read_landed_messages(spark, str(src), 1), out, str(tmp_path / "ckpt"))
    await_all(q)
    final = last_emission(read_batches(spark, out), ["window_start", "source_ip"]).collect()
    got = {
        (int((r["window_start"] - base).total_seconds()), r["source_ip"]): (round(r["avg_response_size"], 2), r["max_latency_ms"])
        for r in final
    }
    assert got == {
        (-5, "a"): (433.33, 90),
        (0, "a"): (450.0, 90),
        (5, "a"): (500.0, 20),
        (35, "a"): (700.0, 70),
        (40, "a"): (700.0, 70),
        (35, "b"): (100.0, 10),
        (40, "b"): (100.0, 10),
        (25, "a"): (100.0, 15),
        (30, "a"): (100.0, 15),
    }


def test_stream_parse_equals_batch(spark, tmp_path):
    table = pq.read_table(f"{data_dir('odd')}/access_messages.parquet")
    _stage(table, str(tmp_path / "src"), 3, "event_id")
    got = jobs.stream_parse_events(spark, data_dir("odd"), source_path=str(tmp_path / "src"), max_files_per_trigger=1)
    batch = events.parsed_events(spark, data_dir("odd")).where(~F.col("is_corrupt")).drop("is_corrupt")
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_detection_restart_and_replay(spark, tmp_path):
    folder = data_dir("sf0.01")
    model = saved_model(spark, folder)
    table = pq.read_table(f"{folder}/access_messages.parquet")
    staged = tmp_path / "staged"
    files = _stage(table, str(staged), 4, "event_id")
    src = tmp_path / "src"
    src.mkdir()
    root = str(tmp_path / "job")
    # First run sees half of the topic.
    for f in files[:2]:
        os.link(f, src / os.path.basename(f))
    await_all(det.start_detection(read_landed_messages(spark, str(src), 1), model, det.DetectionPaths(root)))
    # The rest arrives; the job resumes from its checkpoint.
    for f in files[2:]:
        os.link(f, src / os.path.basename(f))
        os.utime(src / os.path.basename(f), (time.time(), time.time()))
    await_all(det.start_detection(read_landed_messages(spark, str(src), 1), model, det.DetectionPaths(root)))
    # A crash after the last batch's writes but before its commit replays that batch.
    commits = sorted((tmp_path / "job" / "checkpoints" / "detection" / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    crc = last.parent / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()
    await_all(det.start_detection(read_landed_messages(spark, str(src), 1), model, det.DetectionPaths(root)))
    log = read_batches(spark, f"{root}/threat_log").select(*jobs.THREAT_LOG_COLUMNS)
    expected = detection.threat_log_backfill(spark, folder)
    assert log.count() == expected.count()
    assert log.exceptAll(expected).count() == 0
    summary = read_batches(spark, f"{root}/batch_summary").collect()
    assert sum(r["messages"] for r in summary) == table.num_rows
    assert sum(r["threats"] for r in summary) == expected.count()
    assert len({r["batch_id"] for r in summary}) == len(summary)


def test_stream_store_state_equals_compaction(spark, tmp_path):
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/store_writes.parquet")
    _stage(table, str(tmp_path / "src"), 3, "write_id")
    got = jobs.stream_blocklist_state(spark, folder, source_path=str(tmp_path / "src"), max_files_per_trigger=1)
    as_of = max(table.column("written_at").to_pylist()).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    expected = store.store_state_compaction(spark, folder, as_of=as_of).where(F.col("key").startswith("threat:"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_keyed_state_change_log_matches_batch(spark, tmp_path):
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/store_writes.parquet")
    _stage(table, str(tmp_path / "src"), 4, "write_id")
    src = read_landed_stream(spark, str(tmp_path / "src"), STORE_WRITE_SCHEMA, 1)
    await_all(jobs.start_store_state(src, str(tmp_path / "out")))
    changes = read_batches(spark, str(tmp_path / "out/changes"))
    streamed = changes.select("key", "change_at", "change", F.col("seq").alias("write_id"), "expires_at")
    batch = store.blocklist_changelog(spark, folder)
    kept = ["upsert", "delete"]
    a = streamed.where(F.col("change").isin(kept))
    b = batch.where(F.col("change").isin(kept))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    # Expiries are emitted once the watermark passes them, so the stream's are a subset.
    assert streamed.where("change = 'expire'").exceptAll(batch.where("change = 'expire'")).count() == 0
    assert streamed.where("change = 'expire'").count() > 0


def test_blocklist_follows_the_threat_log(spark, tmp_path):
    folder = data_dir("sf0.01")
    model = saved_model(spark, folder)
    table = pq.read_table(f"{folder}/access_messages.parquet")
    _stage(table, str(tmp_path / "src"), 3, "event_id")
    paths = jobs.run_detection(spark, read_landed_messages(spark, str(tmp_path / "src"), 1), model, str(tmp_path / "job"))
    log = read_batches(spark, paths.threat_log).where(F.col("source_ip").isNotNull() & F.col("flagged_at").isNotNull())
    changes = read_batches(spark, paths.blocklist)
    upserts = changes.where("change = 'upsert'")
    # Every upsert is a flagged event of the log, and the last upsert per address is its newest flagged event.
    assert upserts.select(F.col("key").alias("source_ip"), F.col("seq").alias("event_id")).exceptAll(
        log.select("source_ip", "event_id")
    ).count() == 0
    order = F.struct("flagged_at", "event_id")
    newest = log.groupBy("source_ip").agg(F.max_by("event_id", order).alias("event_id"))
    last = upserts.groupBy(F.col("key").alias("source_ip")).agg(F.max_by("seq", F.struct("ts", "seq")).alias("event_id"))
    assert newest.count() == last.count()
    assert newest.exceptAll(last).count() == 0
    assert changes.where("change = 'expire'").count() > 0


def test_writes_of_any_lateness_are_applied(spark, tmp_path):
    # Made-up writes: (id, key, value, minutes from base, ttl), one file per micro-batch.
    base = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    batches = [
        [(1, "threat:a", "new", 0, 300)],
        [(2, "threat:b", "newest", 70, None)],
        [(3, "threat:b", "newest", 71, None)],
        [(4, "threat:late", "kept", 1, None), (5, "threat:a", "older than the expired one", -1, None)],
    ]
    names = ["write_id", "key", "value", "written_at", "ttl_s"]
    types = [pa.int64(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC"), pa.int32()]
    rows = [(i, k, v, base + dt.timedelta(minutes=m), ttl) for batch in batches for i, k, v, m, ttl in batch]
    table = pa.table({n: pa.array([r[c] for r in rows], t) for c, (n, t) in enumerate(zip(names, types))})
    (tmp_path / "src").mkdir()
    start = 0
    for number, batch in enumerate(batches):
        path = str(tmp_path / "src" / f"{number}.parquet")
        pq.write_table(table.slice(start, len(batch)), path)
        os.utime(path, (1_700_000_000 + number,) * 2)
        start += len(batch)
    pq.write_table(table, str(tmp_path / "store_writes.parquet"))
    live = jobs.stream_blocklist_state(spark, str(tmp_path), source_path=str(tmp_path / "src"), max_files_per_trigger=1)
    assert {(r["key"], r["write_id"]) for r in live.collect()} == {("threat:b", 3), ("threat:late", 4)}


def test_late_events_are_counted_one_by_one(spark, tmp_path):
    # Made-up events at seconds from base, one file per micro-batch; a window of an event at 0 ends at 5.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    batches = [[0, 100], [0] * 3, [0] * 10 + [84, 85, 300], [120], [285, 289, 290, None]]
    rows = [
        (i, json.dumps({"timestamp": second and (base + dt.timedelta(seconds=second)).isoformat() if second != 0 else base.isoformat(), "source_ip": "10.0.0.1"}).encode())
        for i, second in enumerate(s for batch in batches for s in batch)
    ]
    (tmp_path / "src").mkdir()
    start = 0
    for number, batch in enumerate(batches):
        path = str(tmp_path / "src" / f"{number}.parquet")
        pq.write_table(_messages_table(rows[start : start + len(batch)]), path)
        os.utime(path, (1_700_000_000 + number,) * 2)
        start += len(batch)
    counts = jobs.late_event_drops(spark, str(tmp_path), source_path=str(tmp_path / "src"), max_files_per_trigger=1)
    # The watermark is 90 from the third batch on and 290 for the fifth.
    assert sorted(tuple(r) for r in counts.collect()) == [(0, 2, 0), (1, 3, 0), (2, 13, 12), (3, 1, 0), (4, 4, 2)]


def test_a_key_without_a_newer_write_gives_no_frame():
    class State:
        exists, hasTimedOut, get = True, False, (10, 5, "value", None, False)

        def update(self, value):
            assert value == self.get

    old = pd.DataFrame({"clock": [pd.NaT], "ts": [pd.Timestamp(10, unit="us")], "seq": [5], "value": ["repeated"], "ttl_s": [None]})
    assert list(_latest_with_ttl(("threat:a",), iter([old]), State())) == []


def test_scored_batches_are_not_held_in_memory(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    model = saved_model(spark, folder)

    def persist(*_):
        raise AssertionError("a batch may be larger than the memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    paths = det.DetectionPaths(str(tmp_path / "job"))
    await_all(det.start_detection(read_landed_messages(spark, f"{folder}/access_messages.parquet"), model, paths))
    log = read_batches(spark, paths.threat_log)
    assert read_batches(spark, paths.audit).count() == log.count() > 0
    assert [r["threats"] for r in read_batches(spark, paths.summary).collect()] == [log.count()]


def test_parsed_batches_are_written_in_one_pass(spark, tmp_path, monkeypatch):
    def persist(*_):
        raise AssertionError("a batch may be larger than the memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    await_all(jobs.start_parse_events(read_landed_messages(spark, f"{data_dir('odd')}/access_messages.parquet"), str(tmp_path)))
    quarantine = read_batches(spark, f"{tmp_path}/messages/part=quarantine")
    expected = events.malformed_messages(spark, data_dir("odd"))
    assert quarantine.count() == expected.count() > 0
    assert quarantine.select(*expected.columns).exceptAll(expected).count() == 0
