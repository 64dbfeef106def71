"""Event-time parsing and fixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional fraction, ending in 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with a zone designator to a UTC instant; anything else gives null."""
    return F.when(text.rlike(ISO_INSTANT_REGEX), F.try_to_timestamp(text))


def canonical_instant(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def floor_millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded toward minus infinity."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(1000)).cast("bigint")


def add_seconds(ts: Column, seconds) -> Column:
    """``ts`` plus a number of seconds (a column or a constant); null stays null."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("bigint") * micros)


def time_of_day(ts: Column, time_zone: str = "UTC") -> Column:
    """``HH:mm:ss`` of ``ts`` in ``time_zone`` (UTC by default; the session zone must be UTC)."""
    local = ts if time_zone == "UTC" else F.from_utc_timestamp(ts, time_zone)
    return F.date_format(local, "HH:mm:ss")
