"""The expiring key-value store, as a write log.

Each write is (write_id, key, value, written_at, ttl_s): a null value deletes
the key, and a value lives until written_at + ttl_s (forever without a ttl).
At a time ``as_of`` a key's state is its latest write at or before ``as_of``
by (written_at, write_id); the key is live when that write is not a delete and
has not expired (``as_of < written_at + ttl_s``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.payload import CORRUPT_FIELD, parsed_fields
from trafficlens.functions.rules import is_threat_key
from trafficlens.functions.timefmt import add_seconds
from trafficlens.operators.sequence import keyed_neighbours, keyed_running_sum
from trafficlens.schemas import RECORD_FIELDS, RECORD_INT_FIELDS, record_payload_schema

INT32_MAX = 2_147_483_647


def expiry(written_at: Column, ttl_s: Column) -> Column:
    """written_at + ttl_s seconds; null without a ttl."""
    return add_seconds(written_at, ttl_s)


def threat_writes(writes: DataFrame) -> DataFrame:
    """Writes to keys starting with exactly 'threat:'."""
    return writes.where(is_threat_key(F.col("key")))


def state_at(writes: DataFrame, as_of: Column) -> DataFrame:
    """Each key's latest write at or before ``as_of``, live or not.

    Columns: key, value, write_id, written_at, ttl_s, expires_at, live.
    One aggregation with partial (map-side) combining, so a hot key costs no
    more than a cold one before the shuffle.
    """
    latest = (
        writes.where(F.col("written_at") <= as_of)
        .groupBy("key")
        .agg(
            F.max_by(
                F.struct("write_id", "written_at", "value", "ttl_s"),
                F.struct("written_at", "write_id"),
            ).alias("_w")
        )
    )
    exp = expiry(F.col("_w.written_at"), F.col("_w.ttl_s"))
    return latest.select(
        "key",
        F.col("_w.value").alias("value"),
        F.col("_w.write_id").alias("write_id"),
        F.col("_w.written_at").alias("written_at"),
        F.col("_w.ttl_s").alias("ttl_s"),
        exp.alias("expires_at"),
        (F.col("_w.value").isNotNull() & (exp.isNull() | (as_of < exp))).alias("live"),
    )


def live_state(writes: DataFrame, as_of: Column) -> DataFrame:
    """The live keys at ``as_of``: key, value, write_id, written_at, expires_at."""
    return state_at(writes, as_of).where("live").select("key", "value", "write_id", "written_at", "expires_at")


def with_record_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds the thirteen record fields decoded from the stored JSON in ``value_col``.

    Fields are taken by exact name. Numbers with a zero fraction count as
    integers; other fractions, NaN, numbers beyond 32 bits and missing fields
    give null; text is kept as written. A value that is not a JSON object
    gives all-null fields. Each value is parsed once (inside a generator).
    """
    clash = set(df.columns) & (set(RECORD_FIELDS) | {CORRUPT_FIELD})
    if clash:
        raise ValueError(f"columns would be overwritten by record fields: {sorted(clash)}")
    raw = df.select(*df.columns, parsed_fields(F.col(value_col), record_payload_schema()))

    def as_int(name: str) -> Column:
        d = F.col(name)
        ok = ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) <= INT32_MAX)
        return F.when(ok, d.cast("int")).alias(name)

    fields = []
    for name in RECORD_FIELDS:
        if name in RECORD_INT_FIELDS:
            fields.append(as_int(name))
        elif name == "ml_score":
            fields.append(F.when(~F.isnan(F.col(name)), F.col(name)).alias(name))
        else:
            fields.append(F.col(name))
    return raw.select(*df.columns, *fields)


def with_record_source_ip(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds only ``source_ip`` of the stored record (null if missing or not a JSON object)."""
    schema = T.StructType([T.StructField("source_ip", T.StringType())])
    return df.select(*df.columns, parsed_fields(F.col(value_col), schema)).drop(CORRUPT_FIELD)


def with_neighbours(writes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Adds each write's previous and next write of the same key, in (written_at, write_id) order.

    Columns added: is_delete, expires_at, has_prev, prev_is_delete,
    prev_expires_at, has_next, next_written_at, next_is_delete. Ordering runs
    per (key, time bucket), so a key with a large share of all writes is
    still spread over many tasks.
    """
    base = writes.withColumn("is_delete", F.col("value").isNull()).withColumn(
        "expires_at", expiry(F.col("written_at"), F.col("ttl_s"))
    )
    n = keyed_neighbours(
        base, "key", "written_at", "write_id", ["written_at", "is_delete", "expires_at"], bucket_seconds
    )
    return n.drop("prev_written_at", "next_expires_at")


def live_intervals(writes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per non-null write, the interval [live_from, live_until) in which it is the key's live state.

    ``live_until`` is null when the write never stops being live.
    """
    n = with_neighbours(writes, bucket_seconds).where(~F.col("is_delete"))
    until = F.least(F.col("next_written_at"), F.col("expires_at"))  # least() skips nulls
    return n.select(
        "key",
        "value",
        "write_id",
        F.col("written_at").alias("live_from"),
        until.alias("live_until"),
    ).where(F.col("live_until").isNull() | (F.col("live_until") > F.col("live_from")))


def episodes(writes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Maximal periods during which a key stays live, merging refreshes before expiry.

    A non-null write continues the current episode when it comes at or before
    the current expiry (set by the previous write; a delete leaves none),
    otherwise it starts a new one. An episode ends at its last write's expiry,
    or at a delete that finds the key live.
    """
    n = with_neighbours(writes, bucket_seconds)
    continues = (
        F.col("has_prev")
        & ~F.col("prev_is_delete")
        & (F.col("prev_expires_at").isNull() | (F.col("written_at") <= F.col("prev_expires_at")))
    )
    puts = n.where(~F.col("is_delete")).withColumn("_starts", F.when(continues, 0).otherwise(1))
    puts = keyed_running_sum(puts, "key", "written_at", "write_id", "_starts", "_episode", bucket_seconds)
    ends_by_delete = (
        F.col("has_next")
        & F.col("next_is_delete")
        & (F.col("expires_at").isNull() | (F.col("next_written_at") < F.col("expires_at")))
    )
    end = F.when(ends_by_delete, F.col("next_written_at")).otherwise(F.col("expires_at"))
    puts = puts.withColumn("_end", end)
    order = F.struct("written_at", "write_id")
    return puts.groupBy("key", "_episode").agg(
        F.min("written_at").alias("started_at"),
        F.max_by(F.struct(F.col("_end").alias("e")), order).getField("e").alias("ended_at"),
        F.count(F.lit(1)).alias("writes"),
        F.max_by("write_id", order).alias("last_write_id"),
    ).drop("_episode")


def changelog(writes: DataFrame, horizon: Column, bucket_seconds: int = 60) -> DataFrame:
    """Upsert, delete and expire rows of keyed state with a TTL.

    An 'upsert' per non-null write; a 'delete' per null write that finds the
    key live; an 'expire' at the expiry of an upsert that no later write of the
    key precedes (a write exactly at the expiry comes after it), up to
    ``horizon``.
    """
    n = with_neighbours(writes, bucket_seconds)
    upserts = n.where(~F.col("is_delete")).select(
        "key",
        F.col("written_at").alias("change_at"),
        F.lit("upsert").alias("change"),
        "write_id",
        "expires_at",
    )
    finds_live = (
        F.col("has_prev")
        & ~F.col("prev_is_delete")
        & (F.col("prev_expires_at").isNull() | (F.col("written_at") < F.col("prev_expires_at")))
    )
    deletes = n.where(F.col("is_delete") & finds_live).select(
        "key",
        F.col("written_at").alias("change_at"),
        F.lit("delete").alias("change"),
        "write_id",
        F.lit(None).cast("timestamp").alias("expires_at"),
    )
    expires = n.where(
        ~F.col("is_delete")
        & F.col("expires_at").isNotNull()
        & (F.col("expires_at") <= horizon)
        & (~F.col("has_next") | (F.col("next_written_at") >= F.col("expires_at")))
    ).select(
        "key",
        F.col("expires_at").alias("change_at"),
        F.lit("expire").alias("change"),
        F.lit(None).cast("bigint").alias("write_id"),
        "expires_at",
    )
    return upserts.unionByName(deletes).unionByName(expires)
