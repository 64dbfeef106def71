"""Helpers shared by the job modules."""

from __future__ import annotations

import hashlib
import os
import uuid

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.config import ensure_utc, table_path, work_path
from trafficlens.sources.current import current_version, read_current


def instant(value: str) -> Column:
    """A UTC timestamp literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.to_timestamp(F.lit(value))


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep per-dataset results apart."""
    path = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    leaf = os.path.basename(path.rstrip("/")) or "data"
    return f"{leaf}-{digest}"


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """``<checkpoint dir>/trafficlens/<dataset tag>/<parts>``."""
    return work_path(spark, dataset_tag(data_dir), *parts)


def version_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run's result, so that it never replaces a table that is still being read."""
    return dataset_path(spark, data_dir, name, uuid.uuid4().hex)


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    ensure_utc(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def landed_bytes(spark: SparkSession, data_dir: str, *names: str) -> int:
    """The size of the landed tables' files, which grows with every message."""
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name)) for name in names]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return sum(path.getFileSystem(conf).getContentSummary(path).getLength() for path in paths)


def up_to_date(spark: SparkSession, data_dir: str, name: str, source: str, schema: T.StructType, build: Callable[[], DataFrame]) -> DataFrame:
    """The data folder's stored table ``name``, which ``build`` writes first if the landed ``source`` has changed since.

    Jobs mark the versions of such a table with the source's ``landed_bytes``.
    """
    root = dataset_path(spark, data_dir, name)
    version = current_version(spark, root)
    if version is None or version[1] != landed_bytes(spark, data_dir, source):
        build()
    return read_current(spark, root, schema)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row table to every row of ``df`` (broadcast, no shuffle of ``df``)."""
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one").drop("_one")
