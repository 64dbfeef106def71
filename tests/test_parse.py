"""Parsing of landed access messages against a plain-Python statement of the rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from plain_parse import FIELDS, parse_instant, parse_payload
from pyspark.sql import functions as F

from trafficlens.functions.timefmt import parse_iso_instant
from trafficlens.operators import events as ev
from trafficlens.plans import events as plan_events
from trafficlens.sources import tables


def _expected(folder: str):
    t = pq.read_table(f"{data_dir(folder)}/access_messages.parquet", columns=["event_id", "value"]).to_pylist()
    out = []
    for r in t:
        fields, corrupt = parse_payload(r["value"])
        out.append((r["event_id"], *[fields[f] for f in FIELDS], parse_instant(fields["timestamp"]), corrupt))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_rules(spark, folder):
    got = plan_events.parsed_events(spark, data_dir(folder))
    cols = ["event_id", *FIELDS, "event_time", "is_corrupt"]
    actual = sorted((tuple(r[c] for c in cols) for r in got.select(*cols).collect()), key=repr)
    expected = sorted(_expected(folder), key=repr)
    assert len(actual) == len(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not mismatches[:5]


def test_golden_payloads(spark):
    # Made-up payloads covering each parsing rule.
    payloads = [
        b'{"source_ip":"a","response_status":200,"x":1}',
        b'{"source_ip":"a","response_status":"401","latency_ms":5}',
        b'{"source_ip":"a","response_size":3000000000}',
        b'{"source_ip":"a","response_size":1.5}',
        b'{"source_ip":"a","status_code":401,"attack_type":2}',
        b"{}",
        b'{"Source_IP":"a"}',
        b"not json",
        b'{"source_ip":"a", "resp',
        b'[{"source_ip":"a"}]',
        b"",
        None,
        b'{"source_ip":"\xff\xfe10.0.0.1"}',
    ]
    rows = [(i, 0, i, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "event_id long, topic_partition int, topic_offset long, broker_ts timestamp, value binary")
    got = {r["event_id"]: r for r in ev.parse_events(df).collect()}
    assert got[0]["source_ip"] == "a" and got[0]["response_status"] == 200 and not got[0]["is_corrupt"]
    assert got[1]["latency_ms"] == 5 and got[1]["response_status"] is None and got[1]["is_corrupt"]
    assert got[2]["source_ip"] == "a" and got[2]["response_size"] is None and got[2]["is_corrupt"]
    assert got[3]["is_corrupt"]
    assert got[4]["attack_type"] == "2" and not got[4]["is_corrupt"]
    for i in (5, 6):
        assert got[i]["source_ip"] is None and not got[i]["is_corrupt"]
    for i in (7, 8, 9):
        assert got[i]["source_ip"] is None and got[i]["is_corrupt"]
    for i in (10, 11):
        assert got[i]["source_ip"] is None and not got[i]["is_corrupt"]
    assert got[12]["source_ip"] == "��10.0.0.1" and not got[12]["is_corrupt"]


def test_event_time_forms(spark):
    texts = [
        "2026-11-03T08:00:03.569973+00:00",
        "2026-11-03T08:00:19.900Z",
        "2026-11-03T09:18:17.307361+01:00",
        "2026-11-03T08:00:16+00:00",
        "03/11/2026 08:00:00",
        "2026-11-03 08:00:00",
        "2026-11-03",
        None,
    ]
    from pyspark.sql import functions as F

    from trafficlens.functions.timefmt import canonical_instant, parse_iso_instant

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_iso_instant(F.col("t")).alias("e")).withColumn("c", canonical_instant(F.col("e"))).collect()
    for text, row in zip(texts, got):
        assert row["e"] == parse_instant(text)
    assert got[2]["c"] == "2026-11-03T08:18:17.307361+00:00"
    assert got[3]["c"] == "2026-11-03T08:00:16.000000+00:00"


def test_quarantine_reasons(spark):
    q = plan_events.malformed_messages(spark, data_dir("sf0.01"))
    reasons = {r["reason"] for r in q.collect()}
    assert reasons <= {"not_json", "bad_type"}
    parsed = plan_events.parsed_events(spark, data_dir("sf0.01"))
    assert q.count() == parsed.where("is_corrupt").count()


def test_lag_is_floored(spark):
    from pyspark.sql import functions as F

    msgs = tables.access_messages(spark, data_dir("sf0.01"))
    out = ev.event_time_normalised(ev.parse_events(msgs, fields=("timestamp",))).join(
        msgs.select("event_id", "broker_ts"), "event_id"
    )
    bad = out.where(
        F.col("lag_ms").isNotNull()
        & ~(
            (F.col("lag_ms") * 1000 <= F.unix_micros("broker_ts") - F.unix_micros("event_time"))
            & ((F.col("lag_ms") + 1) * 1000 > F.unix_micros("broker_ts") - F.unix_micros("event_time"))
        )
    )
    assert bad.count() == 0


# Made-up payloads that hold more than one JSON value, or numbers where text belongs.
WHOLE_OBJECTS = [
    ('{"source_ip":"a"},"k":1', None, True),
    ('5,"v":{"source_ip":"b"}', None, True),
    ('{"source_ip":"a"},{"source_ip":"b"}', None, True),
    ('{"source_ip":"a"}],"v":[{"source_ip":"b"}', None, True),
    ('[{"source_ip":"a"}]', None, True),
    ('{"source_ip":"a"},"end":1}', None, True),
    (' {"x":{"y":1}, "source_ip":"}, a"}\n', "}, a", False),
    ('{"source_ip":1.50}', "1.50", False),
    ('{"source_ip":1e5}', "1e5", False),
    ('{"source_ip":"1.50"}', "1.50", False),
    ("{}", None, False),
]


def test_only_one_whole_object_is_a_clean_event(spark):
    rows = [(i, bytearray(text.encode())) for i, (text, _, _) in enumerate(WHOLE_OBJECTS)]
    parsed = ev.parse_events(spark.createDataFrame(rows, "event_id long, value binary"), fields=("source_ip",), meta=("event_id",))
    found = sorted(parsed.select("event_id", "source_ip", "is_corrupt").collect())
    assert [tuple(r)[1:] for r in found] == [(ip, corrupt) for _, ip, corrupt in WHOLE_OBJECTS]


def test_a_time_with_a_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2026-11-03T08:00:00Z\n",), ("2026-11-03T08:00:00Z",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_instant(F.col("t"))).collect()] == [True, False]
