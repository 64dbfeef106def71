"""A plain-Python statement of the access-event parsing rules, for brute-force comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TEXT = ("timestamp", "source_ip", "destination_ip", "http_method", "url_path", "user_agent", "attack_type")
INTS = ("response_status", "response_size", "latency_ms")
FIELDS = (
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
)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def parse_instant(text):
    """ISO-8601 with a zone designator to a naive UTC datetime (microseconds, truncated)."""
    if not isinstance(text, str) or not ISO.match(text):
        return None
    base, frac, zone = text[:19], "", text[19:]
    if zone.startswith("."):
        m = re.match(r"\.(\d+)(.*)", zone)
        frac, zone = m.group(1), m.group(2)
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micros = int((frac + "000000")[:6]) if frac else 0
    t = t.replace(microsecond=micros)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        h, m = int(zone[1:3]), int(zone[4:6])
        t = t - sign * dt.timedelta(hours=h, minutes=m)
    return t


def parse_payload(raw: bytes | None):
    """(fields dict, is_corrupt) following the event parsing rules."""
    empty = dict.fromkeys(FIELDS)
    if raw is None:
        return empty, False
    text = raw.decode("utf-8", errors="replace")
    if text.strip() == "":
        return empty, False
    try:
        obj = json.loads(text)
    except ValueError:
        return empty, True
    if not isinstance(obj, dict):
        return empty, True
    out, corrupt = {}, False
    for f in TEXT:
        v = obj.get(f)
        if v is None or isinstance(v, str):
            out[f] = v
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    for f in INTS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            out[f] = v
        else:
            out[f] = None
            corrupt = True
    return out, corrupt


def is_object(text: str | None) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def finite(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))
