"""A model that tells the kinds of attack apart: floods, SQL injection, brute force and normal traffic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.patterns import contains_any
from trafficlens.functions.rules import BRUTE_FORCE, DDOS, NORMAL, SQLI, SQLMAP_AGENT_PREFIX, error_flag
from trafficlens.operators.forest import Forest, forest_classes, grow_forest
from trafficlens.operators.labels import load_patterns

# The classes in the order of their numbers in the model.
CLASSES = (NORMAL, DDOS, BRUTE_FORCE, SQLI)

# What one event shows by itself.
EVENT_SIGNS = (
    "is_get", "is_post", "is_root", "is_login", "is_unauthorized", "is_error", "is_browser", "is_sqlmap",
    "has_pattern", "path_symbols", "path_length", "response_size", "latency_ms",
)

# What the event's address sent before it.
HISTORY_SIGNS = ("recent_events", "recent_root_gets", "recent_failed_logins")


def with_event_signs(events: DataFrame, signatures: DataFrame) -> DataFrame:
    """Adds the numbers that describe one event. A missing size or latency counts as -1, any other missing field as no sign."""
    method, path, agent = F.upper("http_method"), F.col("url_path"), F.col("user_agent")
    signs = {
        "is_get": method == "GET",
        "is_post": method == "POST",
        "is_root": F.substring_index(path, "?", 1) == "/",
        "is_login": F.substring_index(path, "?", 1).endswith("/login"),
        "is_unauthorized": F.col("response_status") == 401,
        "is_error": error_flag(F.col("response_status")),
        "is_browser": agent.startswith("Mozilla/"),
        "is_sqlmap": agent.startswith(SQLMAP_AGENT_PREFIX),
        "has_pattern": contains_any(path, load_patterns(signatures)),
        "path_symbols": F.length(F.regexp_replace(path, "[A-Za-z0-9/_.?&=]", "")),
        "path_length": F.length(path),
    }
    signs = {name: F.coalesce(sign.cast("int"), F.lit(0)) for name, sign in signs.items()}
    return events.withColumns(signs | {name: F.coalesce(name, F.lit(-1)) for name in ("response_size", "latency_ms")})


def with_history(events: DataFrame, slice_seconds: int = 30, slices: int = 10) -> DataFrame:
    """Adds how much each event's address sent in the ``slices`` time slices before the event's own.

    Only whole slices count, so nothing that came after an event bears on it. Events are counted per address and slice
    before anything is shuffled, and each count is then added to the slices that follow: a flood from one address is a
    few rows by then. Events without an address or a time have no history.
    """
    events = events.withColumn("slice", F.floor(F.unix_micros("event_time") / (slice_seconds * 1_000_000)))
    counts = events.where("source_ip IS NOT NULL AND slice IS NOT NULL").groupBy("source_ip", "slice").agg(
        F.count("*").alias("recent_events"),
        F.sum(F.col("is_get") * F.col("is_root")).alias("recent_root_gets"),
        F.sum(F.col("is_post") * F.col("is_login") * F.col("is_unauthorized")).alias("recent_failed_logins"),
    )
    later = counts.withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, F.col("slice") + slices)))
    history = later.groupBy("source_ip", "slice").agg(*[F.sum(name).alias(name) for name in HISTORY_SIGNS])
    return events.join(history, ["source_ip", "slice"], "left").drop("slice").fillna(0, list(HISTORY_SIGNS))


def fit_attack_types(train: DataFrame, id_col: str = "event_id", num_trees: int = 60, max_depth: int = 10, seed: int = 42) -> Forest:
    """A forest over both kinds of signs, fitted on ``train`` with its ``attack_type``.

    The same events give the same forest whatever their addresses and however they were read.
    """
    number = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("attack_type")) - 1
    return grow_forest(
        train, [*EVENT_SIGNS, *HISTORY_SIGNS], number, F.col(id_col), len(CLASSES), num_trees=num_trees, max_depth=max_depth, max_bins=64, seed=seed
    )


def predict_attack_types(model: Forest, events: DataFrame) -> DataFrame:
    """Adds ``predicted_label``, one of the four classes."""

    @F.pandas_udf("int")
    def number(*signs: pd.Series) -> pd.Series:
        return pd.Series(forest_classes(model, np.stack(signs)))

    return events.withColumn("predicted_label", F.element_at(F.array(*map(F.lit, CLASSES)), number(*EVENT_SIGNS, *HISTORY_SIGNS) + 1))
