"""Views over live threat records: the dashboard feed, audit lines and store checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.formatting import fixed, or_none, percent
from trafficlens.functions.payload import CORRUPT_FIELD, parsed_fields
from trafficlens.functions.rules import attack_class, request_label
from trafficlens.functions.timefmt import parse_iso_instant, time_of_day
from trafficlens.operators.sequence import global_rank
from trafficlens.schemas import EVENT_INT_FIELDS, RECORD_FIELDS, record_payload_schema

# A field whose value is the bare token NaN.
NAN_TOKEN_REGEX = r":\s*-?NaN\s*[,}]"


def threat_feed(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """The newest-first feed of live records (key plus decoded record fields).

    rank follows event_time newest first, nulls last, then key; time_of_day
    is shown in ``time_zone``.
    """
    feed = records.select(
        "key",
        parse_iso_instant(F.col("timestamp")).alias("event_time"),
        "source_ip",
        "attack_type",
        attack_class(F.col("attack_type")).alias("attack_class"),
        request_label(F.col("http_method"), F.col("url_path")).alias("request"),
        percent(F.col("ml_score"), 1).alias("confidence"),
    ).withColumn("time_of_day", time_of_day(F.col("event_time"), time_zone))
    ranked = global_rank(feed, [F.col("event_time").desc_nulls_last(), F.col("key").asc()])
    return ranked.select(
        "rank", "key", "event_time", "time_of_day", "source_ip", "attack_type", "attack_class", "request", "confidence"
    )


def audit_line(source_ip, attack_type, ml_score):
    """'  [BLOCKED] IP: <ip> | Type: <type> | Score: <score, two decimals>', 'None' for null parts."""
    return F.concat(
        F.lit("  [BLOCKED] IP: "),
        or_none(source_ip),
        F.lit(" | Type: "),
        or_none(attack_type),
        F.lit(" | Score: "),
        or_none(fixed(ml_score, 2)),
    )


def store_value_problems(writes: DataFrame) -> DataFrame:
    """Threat-store values that readers cannot decode fully, with the first problem found.

    not_json: not a JSON object; nan: a field holds NaN; float_int: an integer
    field written with a fraction part; missing_field: any record field absent;
    null_ip: source_ip null.
    """
    base = ["write_id", "key", "written_at", "value"]
    typed_schema = record_payload_schema()
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
    # The value read twice, each parse once per row: typed, and with every
    # field as text (which keeps each number as written).
    typed = writes.select(*base, parsed_fields(F.col("value"), typed_schema)).select(
        *base, *[F.col(f).alias(f"t_{f}") for f in RECORD_FIELDS]
    )
    both = typed.select(*typed.columns, parsed_fields(F.col("value"), text_schema)).select(
        *typed.columns, *[F.col(f).alias(f"s_{f}") for f in (*RECORD_FIELDS, CORRUPT_FIELD)]
    )
    # Field names as written; a map parse accepts NaN, which strict JSON readers reject.
    checked = both.withColumn(
        "_keys", F.map_keys(F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType())))
    )
    # A bare NaN token as any field's value (a quoted "NaN" is text, not NaN).
    bare = F.regexp_replace(F.regexp_replace("value", r"(?s)\\.", ""), '"[^"]*"', '""')
    has_nan = bare.rlike(NAN_TOKEN_REGEX)
    float_int = F.lit(False)
    for f in EVENT_INT_FIELDS:
        text = F.col(f"s_{f}")
        number = F.col(f"t_{f}")
        float_int = float_int | F.coalesce(number.isNotNull() & ~F.isnan(number) & text.rlike("[.eE]"), F.lit(False))
    missing = F.size(F.array_except(F.array(*[F.lit(f) for f in RECORD_FIELDS]), F.col("_keys"))) > 0
    problem = (
        F.when(F.col(f"s_{CORRUPT_FIELD}").isNotNull() | F.col("_keys").isNull(), F.lit("not_json"))
        .when(has_nan, F.lit("nan"))
        .when(float_int, F.lit("float_int"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("s_source_ip").isNull(), F.lit("null_ip"))
    )
    return checked.select("write_id", "key", "written_at", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
