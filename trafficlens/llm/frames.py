"""Helpers shared by the operators: stored intermediate tables, words, and running sums over hot groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.config import run_path
from trafficlens.sources.tables import read_table

#: A word is a run of characters other than space, tab and the line breaks.
WORD = r"[^\x20\x09-\x0D]+"

#: Where ``stored`` wrote the tables that it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a landed table, so that the scan reads no others."""
    return read_table(spark, data_dir, table).select(*columns)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when the query ends, in place of when its plan is forgotten."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    The lineage ends at the written files, so an executor lost later costs no earlier stage, and the shuffles behind
    them are deleted at once.
    """
    path = run_path(df.sparkSession, "llm")
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread_key(*columns: Column) -> Column:
    """A fixed pseudo-random number from 0 up to 2**31, the same in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 31))


def with_running_sum(df: DataFrame, group: str, bucket: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of ``group`` that stand before this one.

    ``bucket`` cuts each group along the order into parts of bounded size; only their totals are summed
    across parts, so a group that holds most rows is still spread over many tasks. ``group`` isn't null.
    """
    cut = df.withColumn("_part", bucket).withColumn("_amount", amount)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy(group, "_part").agg(F.sum("_amount").alias("_total"))
    parts = parts.select(group, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("_amount").over(within), F.lit(0))
    return cut.join(parts, [group, "_part"]).withColumn(name, F.col("_base") + own).drop("_part", "_amount", "_base")
