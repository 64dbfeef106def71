"""Latest value per key with a time-to-live, as streaming keyed state.

Input rows are writes ``(key, ts, seq, value, ttl_s)``: a null value deletes
the key. A write replaces the state only when its ``(ts, seq)`` is greater
than the state's, so rows arriving out of order change nothing, and no write
is too late to be applied. What remains of an expired or deleted key is the
time and number of its last write, so state grows with the number of keys. The operator
emits a change log: an 'upsert' per applied write, a 'delete' when a delete
finds the key live, and an 'expire' once the event-time watermark passes an
upsert's expiry (``ts + ttl_s``) with no newer write before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The state function runs in Python workers; shipping this module's code with
# the function lets it run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGE_SCHEMA = (
    "key string, change_at timestamp, change string, seq bigint, value string, ts timestamp, expires_at timestamp"
)
STATE_SCHEMA = "ts_us long, seq long, value string, expires_us long, tombstone boolean"

_US = 1_000_000


_COLUMNS = ["key", "change_at", "change", "seq", "value", "ts", "expires_at"]


def _time(us: int | None) -> pd.Timestamp | None:
    return None if us is None else pd.Timestamp(us, unit="us")


def _frame(changes: list[tuple]) -> pd.DataFrame:
    """Changes as a frame; ids stay exact 64-bit integers (no float detour for nulls)."""
    rows = [(key, _time(at), change, seq, value, _time(ts), _time(expires)) for key, at, change, seq, value, ts, expires in changes]
    return pd.DataFrame(rows, columns=_COLUMNS, dtype=object)


def _wake_at_expiry(state: GroupState, expires_us: int | None) -> None:
    """Set the timer to the first whole millisecond at or after the expiry, or to the next batch if that has passed.

    Every call for a key clears its timer, so each one ends with this.
    """
    if expires_us is not None:
        state.setTimeoutTimestamp(max(-(-expires_us // 1000), state.getCurrentWatermarkMs() + 1))


def _writes(batches: Iterator[pd.DataFrame]) -> list[tuple]:
    """The writes among a key's rows as ``(ts, seq, value, ttl_s)``, oldest first; a null value or lifetime is None."""
    writes = []
    for batch in batches:
        is_write = np.isnat(batch["clock"].to_numpy("datetime64[us]"))
        times = batch["ts"].to_numpy("datetime64[us]")[is_write].astype("int64").tolist()
        seqs = batch["seq"].to_numpy()[is_write].tolist()
        values = [value if isinstance(value, str) else None for value in batch["value"].to_numpy()[is_write]]
        ttls = [None if ttl is None or ttl != ttl else int(ttl) for ttl in batch["ttl_s"].to_numpy()[is_write].tolist()]
        writes.extend(zip(times, seqs, values, ttls))
    writes.sort(key=lambda write: write[:2])
    return writes


def _latest_with_ttl(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one key's writes to its state. Most keys have few, so rows are handled as plain values, not as frames."""
    k = key[0]
    if state.hasTimedOut:
        ts, seq, _, expires, tombstone = state.get
        state.update((ts, seq, None, None, True))
        if not tombstone and expires is not None:
            yield _frame([(k, expires, "expire", None, None, None, expires)])
        return

    current = state.get if state.exists else None
    changes = []
    for ts, seq, value, ttl in _writes(batches):
        # A repeat of the same (ts, seq) is not newer than its first copy.
        if current is not None and (ts, seq) <= (current[0], current[1]):
            continue
        live = current is not None and not current[4]
        if live and current[3] is not None and current[3] <= ts:
            changes.append((k, current[3], "expire", None, None, None, current[3]))
            live = False
        expires = None if value is None or ttl is None else ts + ttl * _US
        if value is not None:
            changes.append((k, ts, "upsert", seq, value, ts, expires))
        elif live:
            changes.append((k, ts, "delete", seq, None, ts, None))
        current = (ts, seq, value, expires, value is None)
    if current is not None:
        state.update(current)
        _wake_at_expiry(state, current[3])
    if changes:
        yield _frame(changes)


def latest_with_ttl(writes: DataFrame, watermark_delay: str) -> DataFrame:
    """The change log of keyed TTL state over a stream of ``key, ts, seq, value, ttl_s`` rows.

    An 'expire' row appears once the newest write is ``watermark_delay`` past the expiry. Spark drops rows whose
    marked time is late, so each write goes without one, beside an empty row that only moves the clock.
    """
    write = F.struct(F.lit(None).cast("timestamp").alias("clock"), "ts", "seq", "value", "ttl_s")
    tick = F.struct(F.col("ts").alias("clock"), "ts", "seq", F.lit(None).cast("string").alias("value"), "ttl_s")
    return (
        writes.select("key", F.explode(F.array(write, tick)).alias("row"))
        .select("key", "row.*")
        .withWatermark("clock", watermark_delay)
        .groupBy("key")
        .applyInPandasWithState(
            _latest_with_ttl,
            CHANGE_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
