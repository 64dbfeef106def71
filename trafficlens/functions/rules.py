"""Flags, store keys and the fixed attack rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of blocklist keys in the key-value store.
THREAT_KEY_PREFIX = "threat:"

# The sender's attack classes and the dashboard's badge class for each.
ATTACK_CLASSES = {"SQLi": "sqli", "DDoS": "ddos", "Brute Force": "brute"}

# Integer attack codes of the second feed: 0 Normal, 1 DDoS, 2 Brute Force, 3 SQLi.
ALT_ATTACK_CODES = {0: "Normal", 1: "DDoS", 2: "Brute Force", 3: "SQLi"}

# Rule labels.
SQLI, BRUTE_FORCE, DDOS, NORMAL = "SQLi", "Brute Force", "DDoS", "Normal"
ATTACK_RULE_LABELS = (SQLI, BRUTE_FORCE, DDOS)

# User agent prefix of the sqlmap scanner.
SQLMAP_AGENT_PREFIX = "sqlmap"


def error_flag(status: Column) -> Column:
    """1 when the HTTP status is 400 or more, else 0 (a null status gives 0)."""
    return F.when(status >= 400, F.lit(1)).otherwise(F.lit(0))


def threat_flag(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, else 0 (null gives 0)."""
    return F.when(score > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def threat_key(source_ip: Column) -> Column:
    """Store key of a blocklist entry."""
    return F.concat(F.lit(THREAT_KEY_PREFIX), source_ip)


def is_threat_key(key: Column) -> Column:
    """Keys that start with exactly 'threat:' (case and spaces count)."""
    return key.startswith(THREAT_KEY_PREFIX)


def _lookup(col: Column, mapping: dict) -> Column:
    """CASE col WHEN k THEN v ... END (no match gives null)."""
    items = list(mapping.items())
    expr = F.when(col == items[0][0], F.lit(items[0][1]))
    for k, v in items[1:]:
        expr = expr.when(col == k, F.lit(v))
    return expr


def attack_class(attack_type: Column) -> Column:
    """Badge class of an attack type; anything unknown, null included, is 'normal'."""
    return F.coalesce(_lookup(attack_type, ATTACK_CLASSES), F.lit("normal"))


def alt_attack_label(code: Column) -> Column:
    """The second feed's integer attack code as a label; other codes give null."""
    return _lookup(code, ALT_ATTACK_CODES)


def request_label(method: Column, path: Column) -> Column:
    """Method, a space and path, leaving out null parts."""
    return F.concat_ws(" ", method, path)


def rule_label(method: Column, path: Column, status: Column, agent: Column, sqli_match: Column) -> Column:
    """The first attack rule that holds; exact, case-sensitive, nulls fail.

    ``sqli_match`` is a boolean column: the path contains a listed injection pattern.
    """
    is_sqli = F.coalesce(agent.startswith(SQLMAP_AGENT_PREFIX), F.lit(False)) | F.coalesce(sqli_match, F.lit(False))
    is_brute = F.coalesce((method == "POST") & (path == "/login") & (status == 401), F.lit(False))
    is_flood = F.coalesce((method == "GET") & (path == "/"), F.lit(False))
    return (
        F.when(is_sqli, F.lit(SQLI))
        .when(is_brute, F.lit(BRUTE_FORCE))
        .when(is_flood, F.lit(DDOS))
        .otherwise(F.lit(NORMAL))
    )
