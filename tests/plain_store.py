"""A plain-Python statement of the threat-store rules, for brute-force comparison."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq

RECORD_TEXT = ("timestamp", "source_ip", "destination_ip", "http_method", "url_path", "user_agent", "attack_type")
RECORD_INTS = ("response_status", "response_size", "latency_ms", "is_error", "is_threat")
RECORD_FIELDS = (
    "timestamp",
    "source_ip",
    "destination_ip",
    "http_method",
    "url_path",
    "user_agent",
    "response_status",
    "response_size",
    "latency_ms",
    "attack_type",
    "is_error",
    "is_threat",
    "ml_score",
)


def load_writes(folder: str):
    rows = pq.read_table(f"{folder}/store_writes.parquet").to_pylist()
    for r in rows:
        r["written_at"] = r["written_at"].replace(tzinfo=None)
    return rows


def expires(w):
    return None if w["ttl_s"] is None else w["written_at"] + dt.timedelta(seconds=w["ttl_s"])


def state_at(writes, as_of):
    """key -> latest write at or before as_of."""
    best = {}
    for w in writes:
        if w["written_at"] <= as_of:
            k = w["key"]
            if k not in best or (w["written_at"], w["write_id"]) > (best[k]["written_at"], best[k]["write_id"]):
                best[k] = w
    return best


def is_live(w, as_of):
    e = expires(w)
    return w["value"] is not None and (e is None or as_of < e)


def live_threats(writes, as_of):
    return {k: w for k, w in state_at(writes, as_of).items() if k.startswith("threat:") and is_live(w, as_of)}


def decode(value):
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return dict.fromkeys(RECORD_FIELDS)
    out = {}
    for f in RECORD_TEXT:
        v = obj.get(f)
        out[f] = v if (v is None or isinstance(v, str)) else json.dumps(v)
    for f in RECORD_INTS:
        v = obj.get(f)
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            out[f] = None
        elif isinstance(v, float) and (math.isnan(v) or not v.is_integer()):
            out[f] = None
        elif abs(v) > 2**31 - 1:
            out[f] = None
        else:
            out[f] = int(v)
    v = obj.get("ml_score")
    out["ml_score"] = (
        float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(float(v)) else None
    )
    return out


def threat_writes_by_key(writes):
    by_key = {}
    for w in writes:
        if w["key"].startswith("threat:"):
            by_key.setdefault(w["key"], []).append(w)
    for ws in by_key.values():
        ws.sort(key=lambda w: (w["written_at"], w["write_id"]))
    return by_key


def episodes(writes):
    out = []
    for key, ws in threat_writes_by_key(writes).items():
        cur = None  # [start, expiry, writes, last_id]
        live_until = "dead"
        for w in ws:
            if w["value"] is None:
                if cur is not None and (live_until is None or w["written_at"] < live_until):
                    out.append((key, cur[0], w["written_at"], cur[2], cur[3]))
                    cur = None
                elif cur is not None:
                    out.append((key, cur[0], live_until, cur[2], cur[3]))
                    cur = None
                live_until = "dead"
                continue
            continues = cur is not None and live_until != "dead" and (live_until is None or w["written_at"] <= live_until)
            if not continues:
                if cur is not None:
                    out.append((key, cur[0], live_until, cur[2], cur[3]))
                cur = [w["written_at"], None, 0, None]
            cur[2] += 1
            cur[3] = w["write_id"]
            live_until = expires(w)
        if cur is not None:
            out.append((key, cur[0], live_until, cur[2], cur[3]))
    return out


def changelog(writes):
    horizon = max(w["written_at"] for w in writes)
    out = []
    for key, ws in threat_writes_by_key(writes).items():
        prev = None
        for i, w in enumerate(ws):
            nxt = ws[i + 1] if i + 1 < len(ws) else None
            if w["value"] is None:
                if prev is not None and prev["value"] is not None:
                    e = expires(prev)
                    if e is None or w["written_at"] < e:
                        out.append((key, w["written_at"], "delete", w["write_id"], None))
            else:
                e = expires(w)
                out.append((key, w["written_at"], "upsert", w["write_id"], e))
                if e is not None and e <= horizon and (nxt is None or nxt["written_at"] >= e):
                    out.append((key, e, "expire", None, e))
            prev = w
    return out
