"""Rule-based attack labels and the second feed's layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.patterns import contains_any
from trafficlens.functions.payload import CORRUPT_FIELD, corrupt_reason, parsed_fields
from trafficlens.functions.rules import ATTACK_RULE_LABELS, NORMAL, alt_attack_label, rule_label
from trafficlens.functions.timefmt import bucket_start, parse_iso_instant
from trafficlens.schemas import alt_payload_schema


def load_patterns(signatures: DataFrame) -> list[str]:
    """The distinct non-empty injection patterns: a list that people keep, which doesn't grow with the traffic."""
    rows = signatures.where(F.col("pattern") != "").select("pattern").distinct().collect()
    return sorted(r["pattern"] for r in rows)


def with_rule_label(events: DataFrame, signatures: DataFrame) -> DataFrame:
    """Adds ``rule_label``: SQLi, Brute Force, DDoS or Normal, first matching rule wins.

    SQLi holds for a 'sqlmap' agent or a path containing any signature pattern
    (literal, case-sensitive); Brute Force for a POST to '/login' with 401;
    DDoS for a GET of '/'. Tests are exact and a null field fails its test.
    """
    sqli = contains_any(F.col("url_path"), load_patterns(signatures))
    return events.withColumn(
        "rule_label",
        rule_label(F.col("http_method"), F.col("url_path"), F.col("response_status"), F.col("user_agent"), sqli),
    )


def with_min_hits(labelled: DataFrame, min_hits: int = 20, bucket_seconds: int = 60) -> DataFrame:
    """Adds bucket_start, hits and attack_label: an attack label holds only with repetition.

    hits counts rows of the same address, rule label and time bucket. Counts
    are aggregated map-side and joined back, so a flooding address is never a
    single sort partition (adaptive skew-join splitting handles the join).
    Only attack rows are joined; the others, most of the traffic, pass through
    without a shuffle. ``labelled`` is read three times, so hand over a stored
    table.
    """
    keyed = labelled.withColumn("bucket_start", bucket_start(F.col("event_time"), bucket_seconds))
    is_attack = F.coalesce(F.col("rule_label").isin(*ATTACK_RULE_LABELS), F.lit(False))
    is_hit = is_attack & F.col("source_ip").isNotNull() & F.col("event_time").isNotNull()
    keys = ["source_ip", "rule_label", "bucket_start"]
    hits = keyed.where(is_hit)
    counted = hits.join(hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits")), keys)
    repeated = F.when(F.col("hits") >= min_hits, F.col("rule_label")).otherwise(F.lit(NORMAL))
    others = keyed.where(~is_hit).withColumn("hits", F.lit(None).cast("bigint"))
    return counted.withColumn("attack_label", repeated).unionByName(others.withColumn("attack_label", F.lit(NORMAL)))


def label_agreement(pairs: DataFrame) -> DataFrame:
    """Counts and shares per (sender_label, rule_label); shares of one sender label sum to 1."""
    counts = pairs.groupBy("sender_label", "rule_label").agg(F.count(F.lit(1)).alias("events"))
    # The aggregated table has one row per label pair, so this window is small.
    total = F.sum("events").over(Window.partitionBy("sender_label"))
    return counts.select("sender_label", "rule_label", "events", (F.col("events") / total).alias("share"))


def parse_alt(messages: DataFrame, keep_body: bool = False) -> DataFrame:
    """The second feed's bodies in the access-event layout.

    Renames method, path, status_code and response_size_bytes; decodes the
    attack code (0 Normal, 1 DDoS, 2 Brute Force, 3 SQLi; others null). A code
    or number sent as text, a fraction or a number beyond 32 bits marks the row
    corrupt. latency_ms and destination_ip are always null.
    """
    keep = ["msg_id", *(["body"] if keep_body else [])]
    parsed = messages.select(*keep, parsed_fields(F.col("body"), alt_payload_schema()))
    cols = [
        *keep,
        F.col("event_id").alias("src_event_id"),
        "timestamp",
        "source_ip",
        F.lit(None).cast("string").alias("destination_ip"),
        F.col("method").alias("http_method"),
        F.col("path").alias("url_path"),
        "user_agent",
        F.col("status_code").alias("response_status"),
        F.col("response_size_bytes").alias("response_size"),
        F.lit(None).cast("int").alias("latency_ms"),
        alt_attack_label(F.col("attack_type")).alias("attack_type"),
        "is_attack",
        parse_iso_instant(F.col("timestamp")).alias("event_time"),
        F.col(CORRUPT_FIELD).isNotNull().alias("is_corrupt"),
    ]
    return parsed.select(*cols)


def alt_malformed(parsed_with_body: DataFrame) -> DataFrame:
    """Quarantine rows of the second feed: msg_id, body and the reason."""
    return parsed_with_body.where("is_corrupt").select("msg_id", "body", corrupt_reason(F.col("body")).alias("reason"))
