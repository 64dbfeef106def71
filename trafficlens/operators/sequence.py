"""Ordered operations that Spark has no single distributed primitive for.

``global_rank`` numbers rows 1..n in a total order without moving all rows
into one task: rows are range-partitioned and sorted, each row gets its
position inside its partition, and a table of per-partition counts (one row
per partition) supplies the offsets.

``running_total`` is a prefix sum over a dense integer index, computed per
block of the index plus a prefix over block totals, so no task holds more than
one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.config import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` (INT, 1..n) following ``order``; ties get distinct ranks."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_id", F.monotonically_increasing_id())
    )
    # Positions must not change between the count and the numbering below,
    # so the ordered rows are materialised once in the shared checkpoint folder.
    checkpoint_root(spark)
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_rank_id"), _POSITION_BITS)
    pos = F.col("_rank_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ordered.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = counts.select(
        "_rank_part",
        F.coalesce(
            F.sum("_rank_n").over(Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rank_offset"),
    )
    numbered = ordered.withColumn("_rank_part", part).join(F.broadcast(offsets), "_rank_part")
    return numbered.withColumn(rank_col, (F.col("_rank_offset") + pos + 1).cast("int")).drop(
        "_rank_part", "_rank_offset", "_rank_id"
    )


def running_total(df: DataFrame, index_col: str, value_col: str, total_col: str, block: int = 4096) -> DataFrame:
    """Adds ``total_col``: the sum of ``value_col`` over rows with index <= this row's.

    ``index_col`` must be a dense integer index (one row per value).
    """
    blk = F.floor(F.col(index_col) / block)
    with_block = df.withColumn("_blk", blk)
    inner = Window.partitionBy("_blk").orderBy(index_col).rowsBetween(Window.unboundedPreceding, 0)
    with_inner = with_block.withColumn("_inner", F.sum(value_col).over(inner))
    block_sums = with_block.groupBy("_blk").agg(F.sum(value_col).alias("_blk_sum"))
    block_offsets = block_sums.select(
        "_blk",
        F.coalesce(
            F.sum("_blk_sum").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_blk_offset"),
    )
    return (
        with_inner.join(block_offsets, "_blk")
        .withColumn(total_col, (F.col("_blk_offset") + F.col("_inner")).cast("bigint"))
        .drop("_blk", "_inner", "_blk_offset")
    )


def _bucketed(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn("_bkt", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))


def keyed_neighbours(
    df: DataFrame, key: str, ts: str, seq: str, cols: list[str], bucket_seconds: int = 60
) -> DataFrame:
    """Adds each row's previous and next row of the same key in (ts, seq) order.

    For every name in ``cols`` the columns ``prev_<name>`` and ``next_<name>``
    are added, plus ``has_prev`` and ``has_next``. Rows are ordered within
    (key, time bucket) windows; the neighbours across bucket edges come from a
    summary with one row per (key, bucket), so a key holding a large share of
    all rows is still spread over many tasks.
    """
    order = [F.col(ts), F.col(seq)]
    b = _bucketed(df, ts, bucket_seconds)
    inner = Window.partitionBy(key, "_bkt").orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    b = b.withColumn("_prev", F.lag(row).over(inner)).withColumn("_next", F.lead(row).over(inner))
    rank_key = F.struct(ts, seq)
    summary = df.transform(lambda d: _bucketed(d, ts, bucket_seconds)).groupBy(key, "_bkt").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), rank_key).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in cols]), rank_key).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_bkt")
    edges = summary.select(
        key,
        "_bkt",
        F.lag("_last").over(across).alias("_edge_prev"),
        F.lead("_first").over(across).alias("_edge_next"),
    )
    joined = b.join(edges, [key, "_bkt"])
    prev = F.coalesce(F.col("_prev"), F.col("_edge_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_edge_next"))
    out = joined.withColumn("_p", prev).withColumn("_n", nxt)
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.col(f"_p.{c}")).withColumn(f"next_{c}", F.col(f"_n.{c}"))
    return out.withColumn("has_prev", F.col("_p").isNotNull()).withColumn("has_next", F.col("_n").isNotNull()).drop(
        "_prev", "_next", "_edge_prev", "_edge_next", "_p", "_n", "_bkt"
    )


def keyed_running_sum(
    df: DataFrame, key: str, ts: str, seq: str, value_col: str, out_col: str, bucket_seconds: int = 60
) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over the key's rows up to this one in (ts, seq) order.

    Sums run within (key, time bucket) windows plus an offset from a
    per-(key, bucket) summary, so no task holds all rows of one key.
    """
    b = _bucketed(df, ts, bucket_seconds)
    inner = Window.partitionBy(key, "_bkt").orderBy(ts, seq).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_inner", F.sum(value_col).over(inner))
    totals = b.groupBy(key, "_bkt").agg(F.sum(value_col).alias("_bkt_total"))
    across = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bkt", F.coalesce(F.sum("_bkt_total").over(across), F.lit(0)).alias("_offset"))
    return (
        b.join(offsets, [key, "_bkt"])
        .withColumn(out_col, F.col("_offset") + F.col("_inner"))
        .drop("_inner", "_offset", "_bkt")
    )
