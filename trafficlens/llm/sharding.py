"""Cut a table into shards of near-equal bytes with a k-d tree over metadata.

A cell that has to give several shards is cut at the weighted median of its widest dimension. Medians come
from histograms of at most ``BINS`` bins a cell, refined where the median lies, so only sums leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024
#: How far from its exact place a cut may lie, in parts of a shard, to keep equal rows together.
SLACK = 0.05


def _cuts(rows: DataFrame, cells: dict[int, tuple[str, float]], keys: list[str], target: float) -> dict[int, Column]:
    """For each cell a condition that is true for rows left of its cut.

    ``cells`` has the cell's first dimension and the bytes wanted on the left. Where one value holds too much to
    stay whole, the cut goes on among its rows by the next key; the last key tells all rows apart.
    """
    open_cells = {cell: {"order": [first, *(k for k in keys if k != first)], "left": left, "same": F.lit(True), "cut": F.lit(False), "range": None} for cell, (first, left) in cells.items()}
    done: dict[int, Column] = {}
    while open_cells:
        by_cell = lambda make: F.coalesce(*(F.when((F.col("cell") == c) & s["same"], make(s)) for c, s in open_cells.items()))
        fresh = rows.withColumn("value", by_cell(lambda s: F.col(s["order"][0]))).where("value IS NOT NULL")
        if any(s["range"] is None for s in open_cells.values()):
            found = {r["cell"]: (r["low"], r["high"]) for r in fresh.groupBy("cell").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()}
            for cell, state in open_cells.items():
                state["range"] = state["range"] or found[cell]
        low, high = by_cell(lambda s: F.lit(s["range"][0])), by_cell(lambda s: F.lit(s["range"][1]))
        width = by_cell(lambda s: F.lit((s["range"][1] - s["range"][0]) // BINS + 1))
        bins = fresh.where((F.col("value") >= low) & (F.col("value") <= high)).groupBy("cell", F.floor((F.col("value") - low) / width).cast("long").alias("bin")).agg(F.sum("size").alias("size"))
        found = {cell: [] for cell in open_cells}
        for r in bins.collect():  # at most BINS rows a cell
            found[r["cell"]].append((r["bin"], r["size"]))
        for cell, state in list(open_cells.items()):
            start, end = state["range"]
            step = (end - start) // BINS + 1
            for number, size in sorted(found[cell]):
                if size > state["left"]:
                    break
                state["left"] -= size
            else:
                number, size = number + 1, 0
            value, at = F.col(state["order"][0]), start + number * step
            if size and step > 1:
                state["range"] = (at, min(end, at + step - 1))
                continue
            nearest = min(state["left"], size - state["left"])
            if size == 0 or nearest <= SLACK * target or len(state["order"]) == 1:
                whole = size > 0 and state["left"] > size / 2
                done[cell] = state["cut"] | (state["same"] & (value < at + whole))
                del open_cells[cell]
            else:
                state["cut"] = state["cut"] | (state["same"] & (value < at))
                state["same"] = state["same"] & (value == at)
                state["order"], state["range"] = state["order"][1:], None
    return done


def kd_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 up to ``shards``) so that the shards' sums of ``size`` are near equal.

    ``dimensions`` and ``ties`` name non-null long columns. Rows that are equal in all dimensions and in the first
    tie stay together unless that moved a cut by more than ``SLACK`` of a shard; the last tie must be unique.
    ``rows`` is read several times and should be a stored table. An empty table gives an empty one; with fewer
    rows than shards, some shards stay empty.
    """
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.withColumn("shard", F.lit(0))
    spread = lambda d: F.stddev_pop(d)
    over_all = rows.agg(*(spread(d).alias(d) for d in dimensions)).first()
    split = {0: shards}  # first shard of a cell: number of its shards
    rows = rows.withColumn("cell", F.lit(0))
    while any(n > 1 for n in split.values()):
        large = [c for c, n in split.items() if n > 1]
        widths = rows.where(F.col("cell").isin(large)).groupBy("cell").agg(F.sum("size").alias("size"), *(spread(d).alias(d) for d in dimensions)).collect()
        widest = {r["cell"]: max(dimensions, key=lambda d: r[d] / over_all[d] if over_all[d] else 0.0) for r in widths}
        cuts = _cuts(rows, {r["cell"]: (widest[r["cell"]], r["size"] * (split[r["cell"]] // 2) / split[r["cell"]]) for r in widths}, [*dimensions, *ties], total / shards)
        moved = F.col("cell")
        for cell, left in cuts.items():
            moved = F.when((F.col("cell") == cell) & ~left, F.lit(cell + split[cell] // 2)).otherwise(moved)
        rows = rows.withColumn("cell", moved)
        for cell in large:
            half = split[cell] // 2
            split |= {cell: half, cell + half: split[cell] - half}
    return rows.withColumnRenamed("cell", "shard")
