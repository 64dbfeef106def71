"""Queries over the expiring threat store, read from its write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import DEFAULT_AS_OF, DEFAULT_LOG_END, DEFAULT_LOG_START
from trafficlens.operators import reports
from trafficlens.operators import store as st
from trafficlens.operators.ranges import smallest_ranges
from trafficlens.plans.common import attach_one_row, dataset_path, instant, prepare, version_path
from trafficlens.schemas import RECORD_FIELDS
from trafficlens.sources import tables
from trafficlens.sources.current import replace_current
from trafficlens.sources.sinks import replace_and_read

# DuckDB SQL statements of the store queries over the ``store_writes`` table, used
# as independent checks. The time is the default as_of, 2026-11-03 09:10:00 UTC.
_AS_OF_SQL = "TIMESTAMPTZ '2026-11-03 09:10:00+00'"

# Each key's latest write at or before the time, and whether it is live.
_STATE_SQL = f"""
latest AS (
  SELECT key, value, write_id, written_at, ttl_s,
         written_at + ttl_s * INTERVAL 1 SECOND AS expires_at,
         row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
  FROM store_writes
  WHERE written_at <= {_AS_OF_SQL}
), live AS (
  SELECT key, value, write_id, written_at, expires_at FROM latest
  WHERE rn = 1 AND value IS NOT NULL AND (ttl_s IS NULL OR {_AS_OF_SQL} < expires_at)
)"""

# The thirteen record fields of a stored JSON value (alias j: the value when it is a JSON object).
_TEXT_FIELD_SQL = (
    "CASE json_type(j, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{f}') WHEN 'NULL' THEN NULL "
    "ELSE json_extract(j, '$.{f}')::VARCHAR END AS {f}"
)
_INT_FIELD_SQL = (
    "CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{f}')::VARCHAR AS INTEGER) "
    "WHEN json_type(j, '$.{f}') = 'DOUBLE' AND isfinite(json_extract(j, '$.{f}')::DOUBLE) "
    "AND json_extract(j, '$.{f}')::DOUBLE = floor(json_extract(j, '$.{f}')::DOUBLE) "
    "AND abs(json_extract(j, '$.{f}')::DOUBLE) <= 2147483647 THEN json_extract(j, '$.{f}')::DOUBLE::INTEGER END AS {f}"
)
_SCORE_FIELD_SQL = (
    "CASE WHEN json_type(j, '$.ml_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND NOT isnan(json_extract(j, '$.ml_score')::DOUBLE) THEN json_extract(j, '$.ml_score')::DOUBLE END AS ml_score"
)
_RECORD_SQL = ",\n       ".join(
    _SCORE_FIELD_SQL
    if f == "ml_score"
    else (_INT_FIELD_SQL if f in ("response_status", "response_size", "latency_ms", "is_error", "is_threat") else _TEXT_FIELD_SQL).format(f=f)
    for f in RECORD_FIELDS
)


def _decoded_sql(source: str, columns: str) -> str:
    """Rows of ``source`` with the record fields of ``value`` (invalid JSON and non-objects give nulls)."""
    return f"""
valid AS (SELECT {columns}, CASE WHEN json_valid(value) THEN value END AS j0 FROM {source}),
objects AS (SELECT {columns}, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM valid),
decoded AS (SELECT {columns}, {_RECORD_SQL} FROM objects)"""


# SQL: the number of live threat keys at the time and the dashboard status.
ACTIVE_THREAT_COUNT_SQL = f"""
WITH {_STATE_SQL}
SELECT timezone('UTC', {_AS_OF_SQL}) AS as_of,
       count(*)::BIGINT AS active_count,
       CASE WHEN count(*) > 0 THEN 'red' ELSE 'green' END AS status
FROM live WHERE starts_with(key, 'threat:')
"""

# SQL: every key's live state at the time, deletes applied, any prefix.
STORE_STATE_COMPACTION_SQL = f"""
WITH {_STATE_SQL}
SELECT key, value, write_id, timezone('UTC', written_at) AS written_at, timezone('UTC', expires_at) AS expires_at
FROM live
"""

# SQL: each live threat key with the address written in its record.
BLOCKED_IPS_API_SQL = f"""
WITH {_STATE_SQL}, {_decoded_sql("(SELECT * FROM live WHERE starts_with(key, 'threat:'))", "key, value")}
SELECT key, source_ip FROM decoded
"""

# SQL: every live threat record with its fields and the count.
ACTIVE_THREATS_API_SQL = f"""
WITH {_STATE_SQL}, {_decoded_sql("(SELECT * FROM live WHERE starts_with(key, 'threat:'))", "key, value, written_at, expires_at")}
SELECT key, {", ".join(RECORD_FIELDS)},
       timezone('UTC', written_at) AS written_at, timezone('UTC', expires_at) AS expires_at,
       (count(*) OVER ())::BIGINT AS active_count
FROM decoded
"""

# SQL: the newest threat record per address written up to the time, and whether its key is live.
LATEST_THREAT_PER_IP_SQL = f"""
WITH {_STATE_SQL},
{_decoded_sql("(SELECT * FROM store_writes WHERE starts_with(key, 'threat:') AND value IS NOT NULL AND written_at <= " + _AS_OF_SQL + ")", "key, value, write_id, written_at")},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_ip ORDER BY written_at DESC, write_id DESC) AS rn
  FROM decoded WHERE source_ip IS NOT NULL
)
SELECT r.source_ip, r.key, r.write_id, timezone('UTC', r.written_at) AS written_at, r.attack_type, r.ml_score,
       (l.key IS NOT NULL) AS live
FROM ranked r LEFT JOIN (SELECT key FROM live WHERE starts_with(key, 'threat:')) l ON r.key = l.key
WHERE r.rn = 1
"""

# SQL: one audit line per stored threat write, with the score at two decimals.
BLOCK_AUDIT_LINES_SQL = f"""
WITH {_decoded_sql("(SELECT * FROM store_writes WHERE starts_with(key, 'threat:') AND value IS NOT NULL)", "write_id, written_at, value")}
SELECT write_id, timezone('UTC', written_at) AS written_at, source_ip, attack_type, ml_score,
       '  [BLOCKED] IP: ' || coalesce(source_ip, 'None') || ' | Type: ' || coalesce(attack_type, 'None')
       || ' | Score: ' || coalesce(printf('%.2f', round(ml_score, 2)), 'None') AS line
FROM decoded
"""

# SQL: live threat keys and distinct addresses at every minute of the log.
ACTIVE_COUNT_TIMELINE_SQL = f"""
WITH minutes AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-03 08:00:00+00', TIMESTAMPTZ '2026-11-03 10:00:00+00', INTERVAL 1 MINUTE)) AS m
), threat AS (
  SELECT * FROM store_writes WHERE starts_with(key, 'threat:')
), latest AS (
  SELECT m.m, t.key, t.value, t.written_at, t.ttl_s,
         row_number() OVER (PARTITION BY m.m, t.key ORDER BY t.written_at DESC, t.write_id DESC) AS rn
  FROM minutes m JOIN threat t ON t.written_at <= m.m
), live AS (
  SELECT m, key, value FROM latest
  WHERE rn = 1 AND value IS NOT NULL AND (ttl_s IS NULL OR m < written_at + ttl_s * INTERVAL 1 SECOND)
), {_decoded_sql("live", "m, key, value")}
SELECT timezone('UTC', mm.m) AS as_of, count(d.key)::BIGINT AS active_count, count(DISTINCT d.source_ip)::BIGINT AS distinct_ips
FROM minutes mm LEFT JOIN decoded d ON d.m = mm.m
GROUP BY mm.m
"""

# SQL: the change log of the threat keys (upserts, deletes that find the key live, expiries).
BLOCKLIST_CHANGELOG_SQL = """
WITH horizon AS (SELECT max(written_at) AS h FROM store_writes),
w AS (
  SELECT key, value, write_id, written_at,
         written_at + ttl_s * INTERVAL 1 SECOND AS expires_at,
         lag(value IS NULL) OVER k AS prev_is_delete,
         lag(written_at + ttl_s * INTERVAL 1 SECOND) OVER k AS prev_expires_at,
         lag(write_id) OVER k AS prev_id,
         lead(written_at) OVER k AS next_written_at,
         lead(write_id) OVER k AS next_id
  FROM store_writes WHERE starts_with(key, 'threat:')
  WINDOW k AS (PARTITION BY key ORDER BY written_at, write_id)
)
SELECT key, timezone('UTC', written_at) AS change_at, 'upsert' AS change, write_id, timezone('UTC', expires_at) AS expires_at
FROM w WHERE value IS NOT NULL
UNION ALL
SELECT key, timezone('UTC', written_at), 'delete', write_id, NULL
FROM w WHERE value IS NULL AND prev_id IS NOT NULL AND NOT prev_is_delete
  AND (prev_expires_at IS NULL OR written_at < prev_expires_at)
UNION ALL
SELECT key, timezone('UTC', expires_at), 'expire', NULL, timezone('UTC', expires_at)
FROM w, horizon WHERE value IS NOT NULL AND expires_at IS NOT NULL AND expires_at <= horizon.h
  AND (next_id IS NULL OR next_written_at >= expires_at)
"""

# SQL: the periods a threat key stays live, refreshes before expiry merged.
BLOCK_EPISODES_SQL = """
WITH w AS (
  SELECT key, value, write_id, written_at,
         written_at + ttl_s * INTERVAL 1 SECOND AS expires_at,
         lag(value IS NULL) OVER k AS prev_is_delete,
         lag(written_at + ttl_s * INTERVAL 1 SECOND) OVER k AS prev_expires_at,
         lag(write_id) OVER k AS prev_id,
         lead(value IS NULL) OVER k AS next_is_delete,
         lead(written_at) OVER k AS next_written_at,
         lead(write_id) OVER k AS next_id
  FROM store_writes WHERE starts_with(key, 'threat:')
  WINDOW k AS (PARTITION BY key ORDER BY written_at, write_id)
), puts AS (
  SELECT *,
         CASE WHEN prev_id IS NOT NULL AND NOT prev_is_delete
                   AND (prev_expires_at IS NULL OR written_at <= prev_expires_at) THEN 0 ELSE 1 END AS starts,
         CASE WHEN next_id IS NOT NULL AND next_is_delete
                   AND (expires_at IS NULL OR next_written_at < expires_at) THEN next_written_at
              ELSE expires_at END AS ends
  FROM w WHERE value IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY written_at, write_id ROWS UNBOUNDED PRECEDING) AS episode
  FROM puts
)
SELECT key, timezone('UTC', min(written_at)) AS started_at,
       timezone('UTC', (array_agg(ends ORDER BY written_at DESC, write_id DESC))[1]) AS ended_at,
       count(*)::BIGINT AS writes, arg_max(write_id, (written_at, write_id)) AS last_write_id
FROM numbered GROUP BY key, episode
"""

# SQL: threat-store values that readers cannot decode fully, with the first problem found.
STORE_BAD_VALUES_SQL = """
WITH t AS (
  SELECT write_id, key, written_at, value, CASE WHEN json_valid(value) THEN value END AS j0
  FROM store_writes WHERE starts_with(key, 'threat:') AND value IS NOT NULL
), o AS (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM t
), checked AS (
  SELECT write_id, key, written_at,
    CASE
      WHEN j IS NULL THEN 'not_json'
      WHEN regexp_matches(regexp_replace(regexp_replace(value, '\\\\.', '', 'gs'), '"[^"]*"', '""', 'g'), ':\\s*-?NaN\\s*[,}]') THEN 'nan'
      WHEN list_bool_or([json_type(j, '$.' || f) = 'DOUBLE' FOR f IN ['response_status', 'response_size', 'latency_ms']])
        THEN 'float_int'
      WHEN NOT list_has_all(json_keys(j), ['timestamp', 'source_ip', 'destination_ip', 'http_method', 'url_path',
        'user_agent', 'response_status', 'response_size', 'latency_ms', 'attack_type', 'is_error', 'is_threat', 'ml_score'])
        THEN 'missing_field'
      WHEN json_type(j, '$.source_ip') = 'NULL' THEN 'null_ip'
    END AS problem
  FROM o
)
SELECT write_id, key, timezone('UTC', written_at) AS written_at, problem FROM checked WHERE problem IS NOT NULL
"""

RECORD_OUTPUT = tuple(RECORD_FIELDS)


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.store_writes(spark, data_dir)


def store_state_compaction(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_path: str | None = None
) -> DataFrame:
    """The store's state at ``as_of``: one row per live key (any prefix), written in place
    of the previous state, or of what is at ``out_path``."""
    state = st.live_state(_writes(spark, data_dir), instant(as_of))
    return replace_and_read(state, out_path) if out_path else replace_current(state, dataset_path(spark, data_dir, "store_state"))


def _live_threats(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    writes = st.threat_writes(_writes(spark, data_dir))
    return st.live_state(writes, instant(as_of))


def active_threats_api(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every live threat record at ``as_of`` with the record fields and their count."""
    live = _live_threats(spark, data_dir, as_of)
    counted = attach_one_row(live, live.agg(F.count(F.lit(1)).alias("active_count")))
    return st.with_record_fields(counted).select("key", *RECORD_OUTPUT, "written_at", "expires_at", "active_count")


def active_threat_count(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row: the number of live threat keys at ``as_of`` and 'red' or 'green'."""
    live = _live_threats(spark, data_dir, as_of)
    n = F.count(F.lit(1))
    return live.agg(
        instant(as_of).alias("as_of"),
        n.alias("active_count"),
        F.when(n > 0, F.lit("red")).otherwise(F.lit("green")).alias("status"),
    )


def blocked_ips_api(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per live threat key with the address written in its record."""
    live = _live_threats(spark, data_dir, as_of)
    return st.with_record_source_ip(live.select("key", "value")).select("key", "source_ip")


def active_count_timeline(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_LOG_START, end: str = DEFAULT_LOG_END
) -> DataFrame:
    """Live threat keys and distinct addresses at every whole minute from ``start`` to ``end``.

    Each non-null write is the key's live state on one interval; an interval
    is expanded to the grid minutes it covers (a bounded number per write),
    and minutes are then counted with partial aggregation.
    """
    writes = st.threat_writes(_writes(spark, data_dir))
    intervals = st.with_record_source_ip(st.live_intervals(writes))
    t0, t1 = instant(start), instant(end)
    minute = F.expr("INTERVAL 1 MINUTE")
    first = F.greatest(t0, _ceil_minute(F.col("live_from")))
    last_excl = F.least(t1 + minute, F.coalesce(F.col("live_until"), t1 + minute))
    covered = intervals.where(first < last_excl).select(
        "key",
        "source_ip",
        F.explode(F.sequence(first, last_excl - F.expr("INTERVAL 1 MICROSECOND"), minute)).alias("as_of"),
    )
    counts = covered.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("active_count"), F.count_distinct("source_ip").alias("distinct_ips")
    )
    grid = spark.range(1).select(F.explode(F.sequence(t0, t1, minute)).alias("as_of"))
    return grid.join(counts, "as_of", "left").select(
        "as_of",
        F.coalesce(F.col("active_count"), F.lit(0)).cast("bigint").alias("active_count"),
        F.coalesce(F.col("distinct_ips"), F.lit(0)).cast("bigint").alias("distinct_ips"),
    )


def _ceil_minute(ts):
    floor = F.date_trunc("minute", ts)
    return F.when(floor == ts, ts).otherwise(floor + F.expr("INTERVAL 1 MINUTE"))


def latest_threat_per_ip(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per address, the newest threat record written up to ``as_of``, and whether its key is live."""
    t = instant(as_of)
    writes = st.threat_writes(_writes(spark, data_dir))
    recs = st.with_record_fields(
        writes.where(F.col("value").isNotNull() & (F.col("written_at") <= t)).select(
            "key", "write_id", "written_at", "value"
        )
    ).where(F.col("source_ip").isNotNull())
    order = F.struct("written_at", "write_id")
    latest = recs.groupBy("source_ip").agg(
        F.max_by(F.struct("key", "write_id", "written_at", "attack_type", "ml_score"), order).alias("_r")
    )
    live_keys = st.live_state(writes, t).select("key", F.lit(True).alias("_live"))
    out = latest.select("source_ip", "_r.*").join(live_keys, "key", "left")
    return out.select(
        "source_ip", "key", "write_id", "written_at", "attack_type", "ml_score",
        F.coalesce(F.col("_live"), F.lit(False)).alias("live"),
    )


def block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period a threat key stays live, refreshes before expiry merged."""
    return st.episodes(st.threat_writes(_writes(spark, data_dir)))


def blocklist_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert, delete and expire rows of the threat keys, as keyed state with a TTL emits them."""
    writes = _writes(spark, data_dir)
    horizon = writes.agg(F.max("written_at").alias("h"))
    threat = st.threat_writes(writes)
    h = F.col("h")
    return st.changelog(attach_one_row(threat, horizon), h).select(
        "key", "change_at", "change", "write_id", "expires_at"
    )


def block_audit_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One audit line per stored threat write; the lines are appended to a text audit sink."""
    writes = st.threat_writes(_writes(spark, data_dir)).where(F.col("value").isNotNull())
    recs = st.with_record_fields(writes.select("write_id", "written_at", "value"))
    lines = recs.select(
        "write_id",
        "written_at",
        "source_ip",
        "attack_type",
        "ml_score",
        reports.audit_line(F.col("source_ip"), F.col("attack_type"), F.col("ml_score")).alias("line"),
    )
    lines = replace_and_read(lines, version_path(spark, data_dir, "audit_lines"))  # decoded once, for the sink and the result
    path = out_path or dataset_path(spark, data_dir, "audit_log")
    lines.select("line").write.mode("append").text(path)
    return lines


def store_bad_values(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Threat-store values readers cannot decode fully, written to a quarantine table."""
    writes = st.threat_writes(_writes(spark, data_dir)).where(F.col("value").isNotNull())
    path = out_path or version_path(spark, data_dir, "store_bad_values")
    return replace_and_read(reports.store_value_problems(writes), path)


def threat_feed_view(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, time_zone: str = "UTC"
) -> DataFrame:
    """The dashboard's newest-first table of live threats (times of day in ``time_zone``)."""
    live = st.with_record_fields(_live_threats(spark, data_dir, as_of))
    return reports.threat_feed(live, time_zone)



def firewall_ranges(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The blocked addresses as the fewest network ranges, since firewalls hold a limited number of rules."""
    return smallest_ranges(blocked_ips_api(spark, data_dir, as_of).select("source_ip"))
