"""Join documents whose sets of word shingles have a Jaccard similarity of at least a threshold, exactly.

Two such sets share a shingle among the first few of each, if all are ordered alike (rarest first). An index lists
these few with their position. Relations between sets then save most of the work: each list's most central set, where
the shingle stands earliest, is compared with the others first, and its answers are those of all sets similar to it,
which form its component. Only entries outside of it are still compared with the list, and only with those blocks of
it that their size and position don't rule out; the other blocks are skipped unread.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.bytehash import shingle_sets, text_slices
from trafficlens.llm.components import components
from trafficlens.llm.frames import discard, stored

SHINGLE = 5
#: The threshold, in hundredths.
SIMILAR = 75
#: Common shingles are marked in this many cells, by the first bits of their hashes. A rare one may share a cell.
CELL_BITS = 22
#: At most so many shingles are marked, the most frequent ones; none that fewer than ``COMMON`` documents have.
MARKED = 1 << 19
COMMON = 16
#: Shingles that a task counts together before it passes the counts on.
COUNTED = 1 << 22
#: Sizes of the sets in one block of an index list differ by less than this factor.
BLOCK_RATIO = 1.15


def _sets(batch: pa.RecordBatch, column: str = "text") -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(batch[column]):
        yield from shingle_sets(data, offsets, SHINGLE)


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_counts(documents: DataFrame) -> DataFrame:
    """The common shingles of all documents: cell and level, the binary logarithm of how many documents have one.

    Shingles are told apart by 32 bits of their hashes. A task counts many documents before it sends anything, and
    sends a count as powers of two, so that each shingle takes two bytes and a very common one hardly more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            for bit in range(int(counts.max()).bit_length()):
                chosen = keys[counts >> bit & 1 == 1]
                groups, starts = np.unique(chosen >> 16, return_index=True)
                ends = pa.py_buffer(np.append(starts, len(chosen)).astype(np.int32) * 2)
                keys_in_groups = pa.Array.from_buffers(pa.binary(), len(groups), [None, ends, pa.py_buffer(chosen.astype(np.uint16))])
                weights = pa.array(np.full(len(groups), 1 << bit, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int64)), weights, keys_in_groups], ["group", "weight", "keys"])

        for batch in batches:
            for shingles in _sets(batch):
                held.append((shingles >> np.uint64(32)).astype(np.uint32))
                size += len(shingles)
                if size >= COUNTED:
                    yield from packed()
                    held, size = [], 0
        if size:
            yield from packed()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of the group that may go on

        def common(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            often = counts >= COMMON
            return pa.RecordBatch.from_arrays([pa.array(keys[often] >> (32 - CELL_BITS)), pa.array(np.log2(counts[often]).astype(np.int32))], ["cell", "level"])

        for batch in batches:
            if batch.num_rows:
                lengths = np.array([len(k.as_buffer()) // 2 for k in batch["keys"]])
                groups = batch["group"].to_numpy()
                found = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.uint16) + (np.repeat(groups, lengths) << 16)
                keys, index = np.unique(np.concatenate([keys, found]), return_inverse=True)
                counts = np.bincount(index, np.concatenate([counts, np.repeat(batch["weight"].to_numpy(), lengths)])).astype(np.int64)
                done = keys >> 16 < groups[-1]
                yield common(keys[done], counts[done])
                keys, counts = keys[~done], counts[~done]
        yield common(keys, counts)

    counted = documents.select("text").mapInArrow(count, "group long, weight long, keys binary")
    return counted.repartition("group").sortWithinPartitions("group").mapInArrow(total, "cell long, level int")


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """For each cell the level of its most common shingle, or 0 if it has none among the ``MARKED`` most common ones."""
    counts = stored(shingle_counts(documents))
    levels, marked, lowest = np.zeros(1 << CELL_BITS, np.uint8), 0, 64
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):  # one row for each power of two
        marked += row["count"]
        if marked > MARKED:
            break
        lowest = row["level"]
    found = counts.where(F.col("level") >= lowest).groupBy("cell").agg(F.max("level").alias("level")).toArrow()
    levels[found["cell"].to_numpy()] = found["level"].to_numpy()
    discard(counts)
    return levels


def describe(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    """For each document: the size of its set, a digest of it, the shingles to index, and a bitmap of the set.

    A bit of the map is set if an odd number of shingles falls on it, so two maps differ in no more bits than
    their sets in shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, firsts, maps = [], [], [], []
            for shingles in _sets(batch):
                size = len(shingles)
                order = np.lexsort((shingles, levels[_cell(shingles)]))
                firsts.append(shingles[order[: size - -(-SIMILAR * size // 100) + 1]].view(np.int64))
                width = 1 << max(6, (4 * size - 1).bit_length())
                maps.append(np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes())
                sizes.append(size)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *firsts]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(maps, pa.binary())], ["doc_id", "n_shingles", "digest", "firsts", "bitmap"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, firsts array<long>, bitmap binary")


def shared_entries(sets: DataFrame) -> DataFrame:
    """The index's entries whose shingle several sets have, each with its list's centre (c_ columns).

    Lists stream through in order; only the current centre is held, however long a list is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, its centre, and whether it was sent
        for batch in batches:
            rows = np.stack([batch[k].to_numpy() for k in ("shingle", "place", "size", "doc_id")], axis=1)
            if not len(rows):
                continue
            begins = np.append(True, rows[1:, 0] != rows[:-1, 0])
            goes_on = held is not None and held[0][0] == rows[0, 0]
            centres = rows[np.maximum.accumulate(np.where(begins, np.arange(len(rows)), 0))]
            send = ~begins | np.append(~begins[1:], False)
            if goes_on:
                first = int(np.argmax(begins[1:])) + 1 if begins[1:].any() else len(rows)
                centres[:first] = held[1]
                send[0] = True
                if not held[2]:
                    rows, centres, send = np.vstack([held[0], rows]), np.vstack([held[1], centres]), np.append(True, send)
            out = np.hstack([rows, centres[:, 1:]])[send]
            held = rows[-1], centres[-1], bool(send[-1])
            yield pa.RecordBatch.from_arrays([pa.array(out[:, k]) for k in range(7)], ["shingle", "place", "size", "doc_id", "c_place", "c_size", "c_id"])

    entries = sets.select("doc_id", F.col("n_shingles").alias("size"), F.posexplode("firsts").alias("place", "shingle"))
    entries = entries.select("shingle", F.col("place").cast("long").alias("place"), "size", "doc_id").repartition("shingle")
    return entries.sortWithinPartitions("shingle", "place", "size", "doc_id").mapInArrow(run, "shingle long, place long, size long, doc_id long, c_place long, c_size long, c_id long")


def can_overlap(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two sets may be similar whose first common shingle stands at these places."""
    near = (100 * F.least(size, other_size)) >= SIMILAR * F.greatest(size, other_size)
    return near & ((100 + SIMILAR) * F.least(size - place, other_size - other_place) >= SIMILAR * (size + other_size))


def block(size: Column) -> Column:
    """The block of an index list that holds sets of this size."""
    return F.floor(F.log(size.cast("double")) / math.log(BLOCK_RATIO)).cast("int")


def fitting_blocks(size: Column, place: Column) -> Column:
    """The blocks that may hold a set similar to one of this size whose first common shingle stands at this place.

    The later it stands, the less the sets can have in common, so the fewer of the larger sets come into question.
    """
    least = F.ceil(size * SIMILAR / 100)
    most = F.floor((100 * size - (100 + SIMILAR) * place) / SIMILAR)
    return F.when(most >= least, F.sequence(block(least), block(most)))


def similar_pairs(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar: bitmaps rule out most others, the whole texts decide."""

    def differ_little(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for i, (one, two, most) in enumerate(zip(batch["map_a"], batch["map_b"], batch["most"].to_numpy())):
                one, two = np.frombuffer(one.as_py(), np.uint8), np.frombuffer(two.as_py(), np.uint8)
                small = min(len(one), len(two))  # a longer map folds into a shorter one
                folded = np.bitwise_xor.reduce(np.concatenate([one.reshape(-1, small), two.reshape(-1, small)]), axis=0)
                keep[i] = np.bitwise_count(folded).sum() <= most
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                keep = []
                for one, two in zip(_sets(rows, "text_a"), _sets(rows, "text_b")):
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    keep.append(100 * common >= SIMILAR * (len(one) + len(two) - common))
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda table, name, *columns: table.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    maps = pairs.join(side(sets, "a", "bitmap", "n_shingles"), "a").join(side(sets, "b", "bitmap", "n_shingles"), "b")
    most = F.floor((100 - SIMILAR) * (F.col("n_shingles_a") + F.col("n_shingles_b")) / (100 + SIMILAR))
    close = stored(maps.select("a", "b", F.col("bitmap_a").alias("map_a"), F.col("bitmap_b").alias("map_b"), most.alias("most")).mapInArrow(differ_little, "a long, b long"))
    return close.join(side(documents, "a", "text"), "a").join(side(documents, "b", "text"), "b").select("a", "b", "text_a", "text_b").mapInArrow(overlap, "a long, b long")


def similarity_classes(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every document.

    Takes doc_id (unique, not null) and text; other columns are ignored. Words are compared with A-Z in lower
    case; a text with fewer than five words is one shingle. A null text, or one without words, has no shingles and
    is its own component. Equal sets are compared once. An empty table gives an empty one.
    """
    documents = documents.select("doc_id", "text")
    described = stored(describe(documents, shingle_levels(documents)))
    classes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = stored(described.where("n_shingles > 0").select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id").distinct())
    sets = described.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    entries = stored(shared_entries(sets))

    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    fits = can_overlap(F.col("size"), F.col("place"), F.col("c_size"), F.col("c_place"))
    with_centres = entries.where("doc_id <> c_id").where(fits).select(*pair("doc_id", "c_id")).distinct()
    links = stored(similar_pairs(with_centres, described, documents))

    groups = components(links)
    group = lambda name: F.coalesce(F.col(f"{name}.component"), F.col("e.c_id" if name == "c" else "e.doc_id"))
    grouped = entries.alias("e").join(groups.alias("d"), F.col("e.doc_id") == F.col("d.node"), "left").join(groups.alias("c"), F.col("e.c_id") == F.col("c.node"), "left")
    grouped = stored(grouped.select("shingle", "place", "size", "doc_id", group("d").alias("group"), (group("d") != group("c")).alias("outside")))
    x = grouped.where("outside").withColumn("block", F.explode(fitting_blocks(F.col("size"), F.col("place")))).alias("x")
    y = grouped.withColumn("block", block(F.col("size"))).alias("y")
    fits = can_overlap(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"))
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.block") == F.col("y.block")) & (F.col("x.group") != F.col("y.group")) & fits)
    more = stored(similar_pairs(rest.select(*pair("x.doc_id", "y.doc_id")).distinct(), described, documents))

    groups = components(links.unionByName(more))
    found = described.select("doc_id", "n_shingles").join(classes, "doc_id", "left").join(groups, F.col("class_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
