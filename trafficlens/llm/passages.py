"""Remove passages that an earlier document already has, found by prefix-free parsing.

A rolling hash's smallest windows are triggers that cut every text into phrases. Sorting the phrases of all texts
by trigger and content gives the dictionary in order, equal phrases side by side with their documents. A phrase
that an earlier document has too is repeated as a whole. Only where phrases share a trigger but differ, which
happens at the ends of repeated passages, the strings that start in them are sorted as well. A phrase reaches over
the next ones as far as its last string does, so no string's place in the order depends on the following phrases.
The order is that of 64-bit hashes, since only equal strings have to meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.bytehash import prefix_sums, range_hashes, text_slices
from trafficlens.llm.frames import stored

#: A passage is repeated if this many bytes in a row are.
LENGTH = 50
#: Bytes of a trigger: the rolling hash's window.
TRIGGER = 22


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parse a slice of texts into phrases: each phrase's first and last string start, trigger hash and own hash.

    The trigger of the ``LENGTH`` bytes that start at a place is the window with the smallest rolling hash among
    them; starts in a row with the same trigger make a phrase. Its hash covers all bytes of its strings, so equal
    strings stand in phrases with the same trigger, wherever the texts around them differ.
    """
    sums = prefix_sums(data)
    windows = np.arange(len(data) - TRIGGER + 1) if len(data) >= LENGTH else np.zeros(0, np.int64)
    # The place in the low half breaks ties and tells where the smallest is.
    rolled = (range_hashes(sums, windows, windows + TRIGGER) & np.uint64(0xFFFFFFFF00000000)) | windows.astype(np.uint64)
    span, reach = 1, LENGTH - TRIGGER + 1
    while 2 * span <= reach:
        rolled, span = np.minimum(rolled[:-span], rolled[span:]), 2 * span
    if len(rolled) and span < reach:
        rolled = np.minimum(rolled[: len(rolled) - (reach - span)], rolled[reach - span :])
    places = (rolled & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)  # strings mustn't reach over a text's end
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[: len(places)] > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside & (np.append(True, places[1:] != places[:-1]) | edge[: len(places)] | ~np.append(False, inside[:-1]))
    ends = inside & (np.append(begins[1:], True) | ~np.append(inside[1:], False))
    firsts, lasts = np.flatnonzero(begins), np.flatnonzero(ends)
    at = places[firsts]
    return firsts, lasts, range_hashes(sums, at, at + TRIGGER), range_hashes(sums, firsts, lasts + LENGTH)


# A run of string starts in a text is one number: the first start times RUN, twice their count, and 1 if all are repeated.
RUN = 128


def parse(documents: DataFrame) -> DataFrame:
    """The phrases of all texts: trigger and phrase hash, doc_id and run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                starts, lasts, triggers, hashes = phrases(data, offsets)
                row = np.searchsorted(offsets, starts, "right") - 1
                runs = (starts - offsets[row]) * RUN + 2 * (lasts - starts + 1)
                yield pa.RecordBatch.from_arrays([pa.array(triggers.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(ids[first + row]), pa.array(runs)], ["trigger", "phrase", "doc_id", "run"])

    return documents.select("doc_id", "text").mapInArrow(run, "trigger long, phrase long, doc_id long, run long")


def repeated_phrases(parsed: DataFrame) -> DataFrame:
    """doc_id and run of each phrase that an earlier document has, and of those left to be looked into.

    The latter have a trigger that other phrases have too. Rows stream through in order; only a phrase's
    occurrences in its first document are held until its trigger's next phrase is seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, np.zeros((0, 4), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.vstack([held, np.stack([batch[k].to_numpy() for k in ("trigger", "phrase", "doc_id", "run")], axis=1)])
            new_trigger = np.append(last is None or last[0] != rows[0, 0], rows[1:, 0] != rows[:-1, 0])
            new_phrase = new_trigger | np.append(last is None or last[1] != rows[0, 1], rows[1:, 1] != rows[:-1, 1])
            begin = np.maximum.accumulate(np.where(new_phrase, np.arange(len(rows)), -1))
            earliest = np.where(begin < 0, last[2] if last is not None else 0, rows[begin, 2])
            group = np.cumsum(new_trigger) - new_trigger[0]
            several = np.bincount(group, weights=new_phrase) > 1
            several[0] |= not new_trigger[0]
            repeated = rows[:, 2] > earliest
            undecided = (group == group[-1]) & ~several[-1] & ~repeated
            out = repeated | several[group]
            yield pa.RecordBatch.from_arrays([pa.array(rows[out, 2]), pa.array(rows[out, 3] + repeated[out])], ["doc_id", "run"])
            last, held = (None, rows[undecided]) if not several[-1] else ((*rows[-1, :2], earliest[-1]), held[:0])

    ordered = parsed.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc_id")
    return ordered.mapInArrow(run, "doc_id long, run long")


def repeated_strings(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Of the strings that start in ``runs``, those that also start in an earlier document's: doc_id and run."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch["doc_id"].to_numpy(), batch["runs"]
            for first, data, offsets in text_slices(batch["text"]):
                own = lists.slice(first, len(offsets) - 1)
                codes = own.flatten().to_numpy()
                row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                counts = codes % RUN // 2
                row = np.repeat(row, counts)
                places = np.repeat(codes // RUN - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                there = places + LENGTH <= np.diff(offsets)[row]  # not so only if two texts have one id
                row, places = row[there], places[there]
                starts = offsets[row] + places
                strings = range_hashes(prefix_sums(data), starts, starts + LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(ids[first + row]), pa.array(places * RUN + 3)], ["string", "doc_id", "run"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = earliest = None
        for batch in batches:
            if batch.num_rows:
                strings, ids = batch["string"].to_numpy(), batch["doc_id"].to_numpy()
                begin = np.maximum.accumulate(np.where(np.append(strings[0] != string, strings[1:] != strings[:-1]), np.arange(len(ids)), -1))
                first = np.where(begin < 0, earliest if earliest is not None else 0, ids[begin])
                yield batch.select(["doc_id", "run"]).filter(pa.array(ids > first))
                string, earliest = strings[-1], first[-1]

    by_document = runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    strings = documents.select("doc_id", "text").join(by_document, "doc_id").mapInArrow(hashes, "string long, doc_id long, run long")
    return strings.repartition("string").sortWithinPartitions("string", "doc_id").mapInArrow(later, "doc_id long, run long")


def repeats(documents: DataFrame) -> DataFrame:
    """For each document with repeats the runs of starts of ``LENGTH``-byte strings that an earlier one also has."""
    documents = documents.where("doc_id IS NOT NULL")  # without an id there is no earlier or later
    found = stored(repeated_phrases(parse(documents)))
    strings = stored(repeated_strings(documents, found.where(F.col("run") % 2 == 0)))
    return found.where(F.col("run") % 2 == 1).unionByName(strings).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def removed(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of a text's bytes the runs' strings cover."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.minimum(size, runs // RUN), 1)
    np.add.at(change, np.minimum(size, runs // RUN + runs % RUN // 2 - 1 + LENGTH), -1)
    return np.cumsum(change[:-1]) > 0


def with_repeats(documents: DataFrame, make: Callable[[bytes, np.ndarray], tuple], columns: str, keep: list[str]) -> DataFrame:
    """Call ``make`` with each text's bytes and the mask of those to remove; its values become ``columns``."""
    names = [c.split()[0] for c in columns.split(", ")]
    rows = documents.join(repeats(documents).withColumnRenamed("runs", "_runs"), "doc_id", "left")
    rows = rows.select(*(F.col(k) for k in keep), F.col("text").alias("_text"), "_runs")
    schema = rows.select(*keep).schema
    for column in columns.split(", "):
        schema = schema.add(*column.split())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, runs in zip(batch["_text"], batch["_runs"]):
                data = (text.as_py() or "").encode()
                mask = removed(len(data), runs.values.to_numpy()) if runs.is_valid else np.zeros(len(data), bool)
                made.append(make(data, mask))
            kinds = [{"long": pa.int64(), "string": pa.string()}[c.split()[1]] for c in columns.split(", ")]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keep), *(pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds))], [*keep, *names])

    return rows.mapInArrow(run, schema)


def removal_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes, for every document.

    Takes doc_id (unique, not null) and text; a null text counts as empty. A byte goes if any ``LENGTH`` bytes in a row that hold
    it also stand in the text of a document with a smaller id; texts shorter than that stay whole.
    """

    def report(data: bytes, mask: np.ndarray) -> tuple:
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + bool(len(mask) and mask[0])
        kept = np.frombuffer(data, np.uint8)[~mask].tobytes()
        return len(data), int(mask.sum()), spans, hashlib.sha256(kept).hexdigest()

    return with_repeats(documents, report, "n_bytes long, n_removed long, n_spans long, kept_sha256 string", ["doc_id"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with all columns and repeated passages cut from ``text``; a character cut in half goes as a whole.

    A null text stays null.
    """

    def cut(data: bytes, mask: np.ndarray) -> tuple:
        return (np.frombuffer(data, np.uint8)[~mask].tobytes().decode(errors="ignore"),)

    others = [c for c in documents.columns if c != "text"]
    known = documents.withColumn("_null", F.col("text").isNull())
    cut_texts = with_repeats(known, cut, "text string", [*others, "_null"])
    return cut_texts.withColumn("text", F.when(~F.col("_null"), F.col("text"))).select(*documents.columns)
