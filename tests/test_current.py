"""Tables that are replaced while others read them, and the threat log's retention."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from trafficlens.plans import detection, store
from trafficlens.plans.common import dataset_path, instant
from trafficlens.plans.model import saved_model
from trafficlens.schemas import MESSAGE_SCHEMA
from trafficlens.sources.current import current_version, read_current, replace_current
from trafficlens.sources.topics import read_landed_messages, read_text_messages
from trafficlens.streaming import detection as det
from trafficlens.streaming import jobs, retention
from trafficlens.streaming.batches import await_all

AS_OF = "2026-11-03 08:40:00"


def test_replaced_table_keeps_readers_and_survives_failures(spark, tmp_path):
    root, schema = str(tmp_path / "table"), "id bigint"
    assert read_current(spark, root, schema).count() == 0 and current_version(spark, root) is None
    first = replace_current(spark.range(3), root)
    second = replace_current(first.union(spark.range(10, 12)), root, mark=7)
    assert (first.count(), second.count(), current_version(spark, root)) == (3, 5, (1, 7))
    with pytest.raises(Exception):
        replace_current(spark.range(4).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), root)
    assert read_current(spark, root, schema).count() == 5
    for n in range(12):
        replace_current(spark.range(n), root)
    assert read_current(spark, root, schema).count() == 11 and len(list((tmp_path / "table").glob("slot-*"))) == 2


def test_reruns_replace_the_stored_results(spark):
    folder = data_dir("sf0.001")
    for job, name in ((detection.threat_log_backfill, "threat_log"), (store.store_state_compaction, "store_state")):
        counts = {job(spark, folder).count() for _ in range(3)}
        root = dataset_path(spark, folder, name)
        assert len(counts) == 1 and spark.read.parquet(f"{root}/slot-{current_version(spark, root)[0] % 2}").count() in counts


def test_threat_log_is_scored_again_only_for_new_messages(spark, tmp_path):
    messages = spark.read.parquet(data_dir("sf0.001") + "/access_messages.parquet")
    saved_model(spark, data_dir("sf0.001"))
    folder, half = str(tmp_path), messages.where("event_id % 2 = 0")
    spark.read.parquet(data_dir("sf0.001") + "/training_rows.parquet").write.parquet(f"{folder}/training_rows.parquet")
    half.write.parquet(f"{folder}/access_messages.parquet")
    before, root = detection.threat_log(spark, folder).count(), dataset_path(spark, folder, "threat_log")
    detection.blocklist_from_events(spark, folder).count()
    assert current_version(spark, root)[0] == 0
    messages.where("event_id % 2 = 1").write.mode("append").parquet(f"{folder}/access_messages.parquet")
    assert detection.threat_log(spark, folder).count() > before and current_version(spark, root)[0] == 1


def test_retention_between_two_runs_of_the_stream(spark, tmp_path):
    source, root = str(tmp_path / "topic"), str(tmp_path / "job")
    messages, model = spark.read.parquet(data_dir("sf0.001") + "/access_messages.parquet"), saved_model(spark, data_dir("sf0.001"))
    middle = messages.approxQuantile("topic_offset", [0.5], 0)[0]
    paths = det.DetectionPaths(root)

    def land_and_run(part):
        part.repartition(3).write.mode("append").parquet(source)
        await_all(det.start_detection(read_landed_messages(spark, source, max_files_per_trigger=1), model, paths))

    ids = lambda log: sorted(r["event_id"] for r in log.select("event_id").collect())
    land_and_run(messages.where(F.col("topic_offset") <= middle))
    whole = retention.stored_threats(spark, paths)
    live = ids(whole.where(F.col("expires_at") > instant(AS_OF)))
    assert 0 < len(live) < whole.count()
    assert ids(retention.keep_live_threats(spark, paths, AS_OF)) == live == ids(retention.keep_live_threats(spark, paths, AS_OF))
    assert not list((tmp_path / "job/threat_log").glob("*/batch_id=*"))
    land_and_run(messages.where(F.col("topic_offset") > middle))
    everything = det.scored_stream(messages, model).where("is_threat = 1")
    new = ids(everything.join(messages.where(F.col("topic_offset") > middle).select("event_id").distinct(), "event_id", "left_semi"))
    assert new and ids(retention.stored_threats(spark, paths)) == sorted(live + new)
    assert retention.keep_live_threats(spark, paths, "2027-01-01 00:00:00").count() == 0


@pytest.mark.parametrize("job", [
    jobs.stream_parse_events, jobs.stream_alt_normalise, jobs.stream_event_publish, jobs.stream_ingest_rate, jobs.stream_attack_hits,
    jobs.traffic_profile_stream, jobs.processing_time_profile_stream, jobs.late_event_drops, jobs.analytics_entry,
])
def test_streams_without_messages_end_with_an_empty_result(spark, tmp_path, job):
    (tmp_path / "topic").mkdir()
    assert job(spark, data_dir("sf0.001"), source_path=str(tmp_path / "topic")).count() == 0


def test_a_repeated_batch_leaves_one_copy_of_its_text_messages(spark, tmp_path):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(data_dir("odd") + "/access_messages.parquet")
    messages.write.parquet(str(tmp_path / "topic"))
    published = detection.event_publish(spark, data_dir("odd"), str(tmp_path / "batch")).collect()
    for _ in range(2):
        await_all(jobs.start_event_publish(read_landed_messages(spark, str(tmp_path / "topic")), str(tmp_path / "out")))
        commits = tmp_path / "out/checkpoint/commits"
        commits.rename(tmp_path / f"commits{_}")  # the batch was written, but the query doesn't know
    lines = read_text_messages(spark, str(tmp_path / "out/messages/*"))
    assert sorted((int(r["key"]), r["value"]) for r in lines.collect()) == sorted(map(tuple, published)) and published
