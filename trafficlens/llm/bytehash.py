"""64-bit hashes of byte ranges and words, computed for whole Arrow batches with numpy.

A prefix sum of ``code(byte) * BASE**position`` gives the hash of any range in three operations, so
windows, phrases and words of a text cost no Python loop. All functions are deterministic: every
executor gets the same hash for the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed together in slices of about this many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

#: A random 64-bit code for every byte, so that similar bytes don't give similar hashes.
CODES = np.random.Generator(np.random.PCG64(20_231)).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power 0, 1, ..., modulo 2**64; at least ``size`` of them."""
    return _powers(base, 1 << max(SLICE_BYTES + 1, size).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of the coded bytes, one more than there are bytes; input of ``range_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers(BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per byte range ``[start, end)``: equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: the first row, the bytes, and each row's offsets in them.

    A null text counts as an empty one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes other than white space), and where each row's words begin."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[1:-1])) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    if len(data) and not gap[0]:
        starts = np.concatenate([[0], starts])
    ends = np.flatnonzero(~gap[:-1] & (gap[1:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``size``-word shingles, A-Z in lower case.

    A row with fewer words has one shingle, the whole sequence; a row without words has none.
    """
    data = LOWER[data]
    starts, ends, rows = word_ranges(data, offsets)
    words = range_hashes(prefix_sums(data), starts, ends)
    steps = powers(BASE, size)
    shingles = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        shingles += words[k : k + len(shingles)] * steps[k]
    shingles = mix(shingles)
    for first, last in zip(rows[:-1], rows[1:]):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        elif last > first:
            own = words[first:last] * steps[: last - first]
            yield mix(np.array([own.sum(dtype=np.uint64) + np.uint64(last - first)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
