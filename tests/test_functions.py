"""Column functions: flags, fixed-point text, classes and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from trafficlens.functions.formatting import fixed, or_none, percent
from trafficlens.functions.rules import alt_attack_label, attack_class, error_flag, request_label, threat_flag
from trafficlens.operators.reports import audit_line


def test_flags(spark):
    df = spark.createDataFrame([(399, 0.5), (400, 0.500001), (404, None), (None, 0.9)], "status int, score double")
    got = df.select(error_flag(F.col("status")).alias("e"), threat_flag(F.col("score")).alias("t")).collect()
    assert [(r["e"], r["t"]) for r in got] == [(0, 0), (1, 1), (1, 0), (0, 1)]


def test_fixed_point_text(spark):
    df = spark.createDataFrame([(0.8125,), (1.0,), (0.0,), (None,), (0.915,), (1234.5,)], "x double")
    got = df.select(percent(F.col("x"), 1).alias("p"), fixed(F.col("x"), 2).alias("f"), or_none(fixed(F.col("x"), 2)).alias("n")).collect()
    assert [r["p"] for r in got] == ["81.3%", "100.0%", "0.0%", None, "91.5%", "123450.0%"]
    assert [r["f"] for r in got] == ["0.81", "1.00", "0.00", None, "0.92", "1234.50"]
    assert got[3]["n"] == "None"


def test_classes_and_labels(spark):
    df = spark.createDataFrame(
        [("Brute Force", 2, "POST", "/login"), ("ddos", 1, None, "/"), (None, 4, None, None), ("SQLi", None, "GET", None)],
        "t string, code int, m string, p string",
    )
    got = df.select(
        attack_class(F.col("t")).alias("c"), alt_attack_label(F.col("code")).alias("l"), request_label(F.col("m"), F.col("p")).alias("r")
    ).collect()
    assert [r["c"] for r in got] == ["brute", "normal", "normal", "sqli"]
    assert [r["l"] for r in got] == ["Brute Force", "DDoS", None, None]
    assert [r["r"] for r in got] == ["POST /login", "/", "", "GET"]


def test_audit_line_with_missing_parts(spark):
    # A made-up stored record with no address and no score.
    df = spark.createDataFrame([(None, "DDoS", None), ("10.0.0.1", None, 0.915)], "ip string, t string, s double")
    got = [r["l"] for r in df.select(audit_line(F.col("ip"), F.col("t"), F.col("s")).alias("l")).collect()]
    assert got == ["  [BLOCKED] IP: None | Type: DDoS | Score: None", "  [BLOCKED] IP: 10.0.0.1 | Type: None | Score: 0.92"]
