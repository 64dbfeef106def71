"""A random forest for many events: tasks count blocks of rows at a time, and Spark adds up the counts of each tree.

All trees grow by one level per pass. What a row counts for depends on its id alone and all sums are of whole numbers, so
the same rows give the same forest however they are laid out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Frames of rows (10,000 each, as Spark cuts them) that are counted together.
FRAMES_PER_BLOCK = 16

# How often a row is drawn for a tree, by 16 random bits: Poisson with mean 1, as if rows were drawn with replacement.
DRAWS = np.searchsorted(np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


class Forest(NamedTuple):
    """Trees of one depth. At level k a row stands at one of 2**k places and goes on to place 2p, or 2p + 1 if its sign is above the cut.

    A place where a tree ends early has an infinite cut, so that its rows keep left.
    """

    signs: list[np.ndarray]  # per level: the number of the sign asked for, by tree and place
    cuts: list[np.ndarray]  # per level, by tree and place
    shares: np.ndarray  # each class's share of the training rows, by tree and place below the last level


def bin_edges(rows: DataFrame, signs: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Per sign, the cuts to choose from: between all values if they are few, else such that bins hold about equally many rows.

    Values are told apart to 0.7 percent, so however many rows there are, no more than some thousand counts come back.
    """
    scaled = [F.round(F.log2(F.greatest(F.col(name), F.lit(-1)) + 2), 2).alias(name) for name in signs]
    counts = rows.select(scaled).unpivot([], list(signs), "sign", "value").groupBy("sign", "value").count().toPandas().sort_values("value")
    edges = []
    for name in signs:
        found = counts[counts["sign"] == name]
        values, below = np.exp2(found["value"].to_numpy()) - 2, found["count"].cumsum().to_numpy()
        middles = (values[1:] + values[:-1]) / 2
        if len(values) > max_bins:
            chosen = np.unique(np.searchsorted(below, below[-1] * np.arange(1, max_bins) / max_bins))
            middles = middles[chosen[chosen < len(middles)]]
        edges.append(middles)
    return edges


def draws(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is drawn for the tree."""
    mixed = (ids ^ np.uint64((seed << 32) + tree + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return DRAWS[mixed >> np.uint64(48)]


def places(signs: list[np.ndarray], cuts: list[np.ndarray], tree: int, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the rows stand in the tree below the given levels. ``values`` has one line per sign."""
    place, flat = np.zeros(len(rows), np.intp), values.ravel()
    for sign, cut in zip(signs, cuts):
        asked = flat.take((sign[tree] * values.shape[1]).take(place) + rows)
        place = 2 * place + (asked > cut[tree].take(place))
    return place


def best_cuts(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For counts by place, candidate sign, bin and class: the candidate and bin whose cut leaves the purest sides (Gini),
    whether that is purer than no cut, and the classes' counts on both sides."""
    left = counts.cumsum(axis=2)
    total = left[:, :1, -1:]
    purity = lambda side: (side**2).sum(axis=-1) / np.maximum(side.sum(axis=-1), 1)
    gain = (purity(left) + purity(total - left) - purity(total)).reshape(len(counts), -1)
    best = gain.argmax(axis=1)
    candidate, cut = np.divmod(best, counts.shape[2])
    place = np.arange(len(counts))
    below = left[place, candidate, cut]
    return candidate, cut, gain[place, best] > 1e-9 * total.sum(axis=(1, 2, 3)), below, total[:, 0, 0] - below


def grow_forest(
    rows: DataFrame, signs: Sequence[str], class_number: Column, row_id: Column, classes: int,
    num_trees: int, max_depth: int, max_bins: int, seed: int,
) -> Forest:
    """Fit the trees on all rows; each place of a tree chooses among the square root of the number of signs, at random.

    Signs are whole numbers, never null. ``max_bins`` is at most 256.
    """
    context = rows.sparkSession.sparkContext
    edges = bin_edges(rows, signs, max_bins)
    if not any(map(len, edges)) and rows.isEmpty():
        raise ValueError("There are no rows to learn from")

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(frames, FRAMES_PER_BLOCK):
            block = pd.concat(some)
            bins = np.stack([np.searchsorted(edge, block[name]).astype(np.uint8) for name, edge in zip(signs, edges)])
            yield pd.DataFrame({"ids": [block["id"].to_numpy().tobytes()], "classes": [block["class"].to_numpy(np.uint8).tobytes()], "bins": [bins.tobytes()]})

    spread = rows.select(F.xxhash64(row_id).alias("id"), class_number.alias("class"), *signs).repartition(2 * context.defaultParallelism, "id")
    packed = spread.mapInPandas(blocks, "ids binary, classes binary, bins binary").persist(StorageLevel.MEMORY_AND_DISK)
    tried = int(np.ceil(np.sqrt(len(signs))))
    asked, cuts = [], []
    is_open = np.ones((num_trees, 1), bool)
    shares = np.zeros((num_trees, 1, classes))
    for level in range(max_depth):
        # Open places are numbered within their tree, so that only they take up room in the counts.
        number = np.where(is_open, is_open.cumsum(axis=1) - 1, -1)
        candidates = np.random.default_rng([seed, level]).random((*is_open.shape, len(signs))).argsort(axis=-1)[..., :tried]
        known = context.broadcast((asked, cuts, number, [candidates[tree][is_open[tree]] for tree in range(num_trees)]))

        def count(blocks: Iterator) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
            asked, cuts, number, candidates = known.value
            sums = [np.zeros((tried, len(c) * max_bins * classes), np.uint32) for c in candidates]
            for block in blocks:
                ids, label = np.frombuffer(block.ids, np.uint64), np.frombuffer(block.classes, np.uint8)
                bins = np.frombuffer(block.bins, np.uint8).reshape(len(signs), -1)
                for tree in range(num_trees):
                    if not len(candidates[tree]):
                        continue
                    drawn = draws(ids, tree, seed)
                    rows = np.flatnonzero(drawn)
                    place = number[tree].take(places(asked, cuts, tree, bins, rows))
                    rows, place = rows[place >= 0], place[place >= 0]
                    weight, cell = drawn[rows].astype(float), place * (max_bins * classes) + label[rows]
                    for k in range(tried):
                        value = bins.ravel().take((candidates[tree][:, k] * len(ids)).take(place) + rows)
                        sums[tree][k] += np.bincount(cell + value.astype(np.intp) * classes, weight, sums[tree].shape[1]).astype(np.uint32)
            for tree, found in enumerate(sums):
                cells = np.flatnonzero(found)
                yield tree, (cells.astype(np.int32), found.ravel()[cells])

        def choose(counts: Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
            candidates, sums = known.value[3], {}
            for tree, (cells, found) in counts:
                if len(candidates[tree]):
                    sums.setdefault(tree, np.zeros(tried * len(candidates[tree]) * max_bins * classes))[cells] += found
            for tree, total in sums.items():
                yield tree, best_cuts(total.reshape(tried, -1, max_bins, classes).swapaxes(0, 1))

        chosen = packed.rdd.mapPartitions(count).partitionBy(min(num_trees, context.defaultParallelism)).mapPartitions(choose).collect()
        sign, cut = np.zeros(is_open.shape, np.intp), np.full(is_open.shape, max_bins)
        # Where a tree ends, its rows keep left.
        below = np.stack([shares, np.zeros_like(shares)], axis=2)
        for tree, (candidate, edge, purer, left, right) in chosen:
            place = np.flatnonzero(is_open[tree])
            below[tree, place, 0] = left + right
            place, candidate = place[purer], candidate[purer]
            sign[tree, place], cut[tree, place] = candidates[tree, place, candidate], edge[purer]
            below[tree, place] = np.stack([left[purer], right[purer]], axis=1)
        asked.append(sign)
        cuts.append(cut)
        shares = below.reshape(num_trees, -1, classes)
        # A place with rows of one class only needs no further cut, nor does one that had no good cut.
        is_open = np.repeat(cut < max_bins, 2, axis=1) & (np.count_nonzero(shares, axis=-1) > 1)
        known.unpersist()
        if not is_open.any():
            break
    packed.unpersist()
    limits = [np.append(edge, np.full(max_bins + 1 - len(edge), np.inf)) for edge in edges]
    return Forest(asked, [np.stack(limits)[sign, cut] for sign, cut in zip(asked, cuts)], shares / np.maximum(shares.sum(axis=-1, keepdims=True), 1))


def forest_classes(forest: Forest, values: np.ndarray) -> np.ndarray:
    """The class with the largest share over all trees, per row; ``values`` has one line per sign."""
    rows, total = np.arange(values.shape[1]), 0
    for tree, shares in enumerate(forest.shares):
        total = total + shares[places(forest.signs, forest.cuts, tree, values, rows)]
    return total.argmax(axis=1)


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Write the forest to ``path`` as a table with one row per tree and level; the last level holds the shares."""
    rows = [
        (tree, level, sign[tree].tolist(), cut[tree].tolist())
        for level, (sign, cut) in enumerate(zip(forest.signs, forest.cuts)) for tree in range(len(sign))
    ]
    rows += [(tree, len(forest.signs), None, shares.ravel().tolist()) for tree, shares in enumerate(forest.shares)]
    spark.createDataFrame(rows, "tree int, level int, signs array<int>, numbers array<double>").coalesce(1).write.parquet(path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    levels: dict[int, list] = {}
    for row in spark.read.parquet(path).orderBy("level", "tree").collect():
        levels.setdefault(row["level"], []).append(row)
    *cuts, shares = [np.array([row["numbers"] for row in rows]) for _, rows in sorted(levels.items())]
    signs = [np.array([row["signs"] for row in levels[level]], np.intp) for level in range(len(cuts))]
    return Forest(signs, cuts, shares.reshape(len(shares), 2 ** len(cuts), -1))
