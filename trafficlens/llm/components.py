"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.frames import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node among them and itself."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if large:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = pairs.join(roots, "a")
    if large:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(roots.select("a", F.col("root").alias("b")))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: node, component; only nodes that have an edge to another.

    ``edges`` has long columns a and b, neither null. Large and small stars alternate until nothing changes, so
    the rounds grow with the logarithm of the graph's size, and a node with many neighbours costs no more than
    their number.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
