"""Context-triggered piecewise hashes of documents, and their likeness by edit distance.

A chunk ends where the hash of the last seven bytes has its low bits zero, so an edit changes only the chunks
that it touches. Each chunk gives one character of the signature. The number of bits, the level, is the lowest that
gives a text no more chunks than a signature has characters. The hash also takes in how often the seven bytes
stood in the text before: each level then has about half the chunks of the one below, also where words or lines
repeat. A second signature for the next level lets texts of up to twice the length be compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.bytehash import BASE, mix, prefix_sums, range_hashes, text_slices

WINDOW = 7
#: Characters of a signature at most.
PIECES = 64
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: Ids are cut at quantiles into at most this many ranges of about equally many documents; their largest ids are broadcast.
RANGES = 1 << 16


def numbered(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hash each value anew with the number of equal ones before it that have the same owner; owners ascend.

    Values count as equal if their upper halves are.
    """
    half = np.uint64(32)
    keys = np.sort((hashes >> half << half) | np.arange(len(hashes), dtype=np.uint64))
    places = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    values, of = keys >> half, owners[places]
    begins = np.append(True, (values[1:] != values[:-1]) | (of[1:] != of[:-1]))[: len(keys)]
    order = np.arange(len(keys))
    before = np.empty(len(keys), np.uint64)
    before[places] = order - np.maximum.accumulate(np.where(begins, order, 0))
    return mix(hashes + before * np.uint64(BASE))


def fingerprints(texts: pa.Array) -> list[str]:
    """``level:signature:signature of the next level`` for each text; a null text counts as empty."""
    out: list[str] = []
    for _, data, offsets in text_slices(texts):
        sums, sizes = prefix_sums(data), np.diff(offsets)
        owners = np.repeat(np.arange(len(sizes)), sizes)[WINDOW - 1 :]
        cuts = np.arange(WINDOW, WINDOW + len(owners))
        inside = (cuts - offsets[owners] >= WINDOW) & (cuts < offsets[owners + 1])
        cuts, owners = cuts[inside], owners[inside]
        hashes = numbered(range_hashes(sums, cuts - WINDOW, cuts), owners)
        zeros = np.bitwise_count(~hashes & (hashes - np.uint64(1))).astype(np.int64)  # low bits that are zero
        counts = np.bincount(owners * 65 + zeros, minlength=len(sizes) * 65).reshape(-1, 65)
        chunks = 1 + np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        levels = np.argmax(chunks <= PIECES, axis=1)
        signatures = []
        for step in (0, 1):
            ends = cuts[zeros >= levels[owners] + step]
            # A text's chunks start at its offset and its cuts, and end at its cuts and its end.
            full = np.flatnonzero(sizes)
            starts = np.sort(np.concatenate([offsets[full], ends]))
            stops = np.sort(np.concatenate([offsets[full + 1], ends]))
            letters = LETTERS[(range_hashes(sums, starts, stops) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
            bounds = np.searchsorted(starts, offsets)
            signatures.append([letters[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
        out += [f"{level}:{one}:{two}" for level, one, two in zip(levels, *signatures)]
    return out


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 less the edit distance as a part of the longer signature; 0 if no level is common to both."""
    a, b = np.zeros((len(left), PIECES), np.uint8), np.zeros((len(left), PIECES), np.uint8)
    na, nb = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    for i, (x, y) in enumerate(zip(left, right)):
        (kx, *sx), (ky, *sy) = x.split(":"), y.split(":")
        level = max(int(kx), int(ky))
        if level - min(int(kx), int(ky)) < 2:
            one, two = sx[level - int(kx)].encode(), sy[level - int(ky)].encode()
            a[i, : len(one)], b[i, : len(two)] = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
            na[i], nb[i] = len(one), len(two)
        else:
            na[i] = -1
    steps = np.arange(PIECES + 1, dtype=np.int16)
    row = np.repeat(steps[None], len(left), 0)
    distance = row[np.arange(len(left)), nb].copy()
    for i in range(PIECES):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (a[:, i : i + 1] != b))
        row = np.minimum.accumulate(new - steps, axis=1) + steps  # insertions run along the row
        distance = np.where(na == i + 1, row[np.arange(len(left)), nb], distance)
    return np.where(na < 0, 0.0, 1 - distance / np.maximum(1, np.maximum(na, nb)))


def with_next(documents: DataFrame) -> DataFrame:
    """Lay documents out so that each is followed by the one with the next smaller id, the last by the first.

    Takes doc_id (unique; rows without it are left out) and text. Adds ``range`` and ``guest``: partitions are sorted by range, guests last, and
    id; a guest only follows the last document of a range and has its own row elsewhere. Texts are shuffled once.
    """
    documents = documents.where("doc_id IS NOT NULL")
    ranges = min(RANGES - 1, documents.count() // 1000 + 1)
    bounds = documents.approxQuantile("doc_id", [(k + 1) / (ranges + 1) for k in range(ranges)], 0.5 / ranges)
    ranged = Bucketizer(splits=[-math.inf, *sorted(set(bounds) or {0.0}), math.inf], inputCol="doc_id", outputCol="range")
    documents = ranged.transform(documents.select("doc_id", "text")).withColumn("range", F.col("range").cast("long"))
    tops = documents.groupBy("range").agg(F.max("doc_id").alias("top"))
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    tops = tops.select(F.col("top").alias("doc_id"), above.alias("host"))
    own, visit = F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    placed = documents.join(F.broadcast(tops), "doc_id", "left")  # at most RANGES rows
    placed = placed.select("doc_id", "text", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, visit))).alias("at"))
    placed = placed.select("doc_id", "text", "at.range", "at.guest").repartition("range")
    return placed.sortWithinPartitions("range", "guest", F.desc("doc_id"))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with it and with the next document.

    The edited copy has its last third (by code points) replaced by as many from the start of the next smaller
    id's text, or all of it. Takes doc_id and text; null counts as empty. An empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000).select(["doc_id", "text", "guest"])
                held = pa.concat_tables([held, pa.Table.from_batches([rows])]) if held is not None else pa.Table.from_batches([rows])
                if held.num_rows > 1:
                    yield compare(held.combine_chunks())
                    held = held.slice(held.num_rows - 1)

    def compare(rows: pa.Table) -> pa.RecordBatch:
        """All rows but guests and the last, which has no next one yet."""
        texts = [x or "" for x in rows["text"].to_pylist()]
        prints = fingerprints(pa.array(texts, pa.large_string()))
        at = np.flatnonzero(~rows["guest"].to_numpy()[:-1])
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in at]
        edited_prints = fingerprints(pa.array(edited, pa.large_string()))
        own = [prints[i] for i in at]
        return pa.RecordBatch.from_pydict({
            "doc_id": rows["doc_id"].to_numpy()[at], "n_chars": pa.array([len(texts[i]) for i in at], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array(own, pa.string()), "edited_fingerprint": pa.array(edited_prints, pa.string()),
            "near_edited": likeness(own, edited_prints), "near_next": likeness(own, [prints[i + 1] for i in at]),
        })

    return with_next(documents).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
