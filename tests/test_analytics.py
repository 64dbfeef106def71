"""The long-running analytics job: it keeps up with messages as they land, and goes on after a stop."""

from __future__ import annotations

import threading
import time

from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.plans.model import saved_model
from trafficlens.plans.traffic import arrival_time_profile
from trafficlens.schemas import THREAT_LOG_SCHEMA
from trafficlens.sources.topics import read_landed_messages
from trafficlens.streaming import detection as det
from trafficlens.streaming import jobs
from trafficlens.streaming.batches import read_batches


def test_analytics_job_runs_until_stopped_and_resumes(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "job")
    messages, model = spark.read.parquet(data_dir("sf0.001") + "/access_messages.parquet"), saved_model(spark, data_dir("sf0.001"))
    paths = det.DetectionPaths(root)
    parts = [messages.where(F.col("event_id") % 2 == n) for n in range(2)]
    landed = 0
    seen = lambda: read_batches(spark, paths.summary, "messages bigint, threats bigint").agg(F.coalesce(F.sum("messages"), F.lit(0))).first()[0]
    for part in parts:
        part.write.mode("append").parquet(topic)
        landed += part.count()
        job = threading.Thread(target=jobs.run_analytics, args=(spark, read_landed_messages(spark, topic), model, root, {"processingTime": "1 second"}))
        job.start()
        results = (paths.blocklist, paths.profile)
        until = time.time() + 120
        while time.time() < until and (seen() < landed or any(read_batches(spark, path, "source_ip string").isEmpty() for path in results)):
            assert job.is_alive()
            time.sleep(1)
        for query in spark.streams.active:
            query.stop()
        job.join(60)
        assert seen() == landed and not job.is_alive()
    log = read_batches(spark, paths.threat_log, THREAT_LOG_SCHEMA)
    expected = det.scored_stream(messages, model).where("is_threat = 1")
    assert sorted(r[0] for r in log.select("event_id").collect()) == sorted(r[0] for r in expected.select("event_id").collect())


def test_arrival_profile_counts_every_message_in_two_windows(spark):
    messages = spark.read.parquet(data_dir("sf0.001") + "/access_messages.parquet")
    rows = arrival_time_profile(spark, data_dir("sf0.001")).collect()
    starts = {t for r in messages.select(F.floor(F.unix_seconds("broker_ts") / 5)).distinct().collect() for t in (5 * r[0], 5 * r[0] - 5)}
    assert {int(r["window_start"].timestamp()) for r in rows} == starts
    assert len({(r["window_start"], r["source_ip"]) for r in rows}) == len(rows)
