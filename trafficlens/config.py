"""Session settings and the shared work folder.

Jobs that persist intermediate results (models, threat logs, checkpoints,
quarantine tables) write below one shared folder: the one the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local temporary
folder, so a lost executor never loses a result that a later stage needs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Default point in time for the "what is blocked now" questions over the log.
DEFAULT_AS_OF = "2026-11-03 09:10:00"
# First and last whole minute of the access log period, for minute histories.
DEFAULT_LOG_START = "2026-11-03 08:00:00"
DEFAULT_LOG_END = "2026-11-03 10:00:00"

# Lifetime of a blocklist entry, in seconds.
THREAT_TTL_SECONDS = 300


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC instants; formatting and bucketing assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: results must never land on a local
    disk that an executor loss could take away. A local-mode session (one
    machine, as in tests) without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running trafficlens jobs"
            )
        root = tempfile.mkdtemp(prefix="trafficlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<spark.checkpoint.dir>/trafficlens``."""
    return "/".join([checkpoint_root(spark), "trafficlens", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never reused path for one run of a job (checkpoints, scratch tables)."""
    return work_path(spark, "runs", *parts, uuid.uuid4().hex)


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table ``name`` below ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")
