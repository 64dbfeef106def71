"""Cluster vectors around centroids, exactly and repeatably, in integers.

Each vector keeps its dot product with every centroid. When a centroid moves, only its changed components are
multiplied and added, and the nearest centroid follows from the products. Everything is whole numbers, so the same
vectors give the same clusters however they are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.frames import discard, stored

#: Components are stored as whole multiples of 1 / SCALE.
SCALE = 1024
#: Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 27

STATE = "vec_id long, vector array<int>, dots array<long>, square long, cluster int"


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and vector, in whole steps of 1 / SCALE, of every usable row."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LARGEST)
    rows = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", usable))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), steps.cast("array<int>").alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), values.shape[1]).cast(pa.list_(kind))


def moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The state once the centroids have moved: products updated by the components that changed, nearest ones anew."""
    change = after - before
    changed = [(c, np.flatnonzero(change[c])) for c in range(len(change)) if change[c].any()]
    squares = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = matrix(batch["vector"], after.shape[1]), matrix(batch["dots"], len(after))
            for c, places in changed:
                dots[:, c] += vectors[:, places] @ change[c, places]
            nearest = np.argmin(squares - 2 * dots, axis=1)  # the first of equally near ones
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], lists(dots, pa.int64()), batch["square"], pa.array(nearest, pa.int32())], ["vec_id", "vector", "dots", "square", "cluster"])

    return state.mapInArrow(run, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; an empty cluster keeps its centroid. Sums of clusters reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            rows = np.hstack([matrix(batch["vector"], centroids.shape[1]), np.ones((batch.num_rows, 1), np.int64)])
            np.add.at(sums, batch["cluster"].to_numpy(), rows)
        places = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (*places, sums)], ["cluster", "place", "amount"])

    parts = state.select("vector", "cluster").mapInArrow(run, "cluster long, place long, amount long")
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("amount").alias("amount")).collect():
        totals[row["cluster"], row["place"]] = row["amount"]
    filled = totals[:, -1:] > 0
    return np.where(filled, totals[:, :-1] // np.maximum(totals[:, -1:], 1), centroids)


def pick(cluster: Column, values: list) -> Column:
    """The cluster's entry of a short list."""
    return F.element_at(F.array(*map(F.lit, values)), cluster + 1)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of moving these to their means.

    ``vectors`` has vec_id and embedding; other columns are ignored. A row counts if its embedding has ``dimensions``
    components, all of them finite numbers below 131,072 (else a distance may exceed 64 bits), and is left out
    otherwise. The centroids start as the vectors whose ``<seed>:<vec_id>`` have the smallest SHA-256, in that order;
    with fewer vectors than ``clusters`` there are as many as vectors. The nearest centroid has the smallest squared
    distance, of several the first.

    Returns vec_id, cluster, distance (squared, in steps of 1 / SCALE), cluster_inertia and inertia (distances summed
    over the cluster and over all), and centroid_sha256 of the centroid's components joined by commas. Repeated rows
    stay; an empty table gives an empty one.
    """
    rows = stored(whole_vectors(vectors, dimensions))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r["vector"] for r in rows.orderBy(order, "vector").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], columns)

    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    nothing = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    first = rows.select("vec_id", "vector", nothing.alias("dots"), square.alias("square"), F.lit(0).alias("cluster"))
    state = stored(moved(first, np.zeros_like(centroids), centroids))
    discard(rows)
    for _ in range(rounds):
        after = means(state, centroids)
        if (after == centroids).all():
            break  # nothing moves any more
        before, state = state, stored(moved(state, centroids, after))
        discard(before)
        centroids = after

    squares = [int(n) for n in (centroids * centroids).sum(axis=1)]
    distance = F.col("square") - 2 * F.element_at("dots", F.col("cluster") + 1) + pick(F.col("cluster"), squares)
    placed = state.select("vec_id", "cluster", distance.alias("distance"))
    inertia = {r["cluster"]: r["n"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return placed.withColumns({
        "cluster_inertia": pick(F.col("cluster"), [inertia.get(c, 0) for c in range(len(centroids))]).cast("long"),
        "inertia": F.lit(sum(inertia.values())).cast("long"),
        "centroid_sha256": pick(F.col("cluster"), digests),
    })
