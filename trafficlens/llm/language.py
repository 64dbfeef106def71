"""Language identification with a small convolutional network over bytes, trained in numpy.

Filters of several widths slide over fixed-length windows of a text; each filter's largest response in a window
goes into a softmax over the languages. A text's prediction is the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.bytehash import LOWER, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CODE = 8
#: Windows for training: about so many for each language, however many texts there are.
SAMPLE = 1500
EPOCHS, BATCH, RATE = 12, 64, 3e-3
#: Windows that go through the network together; bounds a task's memory.
TOGETHER = 512


def training_windows(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` labelled texts a language, each as one window at a fixed pseudo-random place: text and lang.

    Null texts and labels are left out.
    """
    documents = documents.where("text IS NOT NULL AND lang IS NOT NULL AND length(text) > 0")
    counts = documents.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    chosen = documents.withColumn("draw", draw).join(F.broadcast(counts), "lang").where(F.col("draw") * F.col("count") < sample)  # a row for each language
    start = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.greatest(F.lit(1), F.length("text") - WINDOW)) + 1
    return chosen.select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).orderBy("lang", "text")


def to_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's bytes into windows padded with zeros; also returns each window's text."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    owners = np.repeat(np.arange(len(counts)), counts)
    firsts = np.cumsum(counts) - counts
    starts = offsets[owners] + (np.arange(len(owners)) - firsts[owners]) * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return np.where(at < offsets[owners + 1][:, None], LOWER[padded[np.minimum(at, len(data))]], 0), owners


class Network:
    """Weights: a code for each byte, one filter bank over the widest filter's bytes, and the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        width, count = max(WIDTHS), FILTERS * len(WIDTHS)
        self.languages = languages
        self.mask = np.concatenate([np.repeat(np.arange(width) < w, CODE)[:, None] * np.ones(FILTERS) for w in WIDTHS], axis=1).astype(np.float32)
        self.weights = [
            random.normal(0, 0.5, (256, CODE)).astype(np.float32),
            (random.normal(0, 0.3, (width * CODE, count)) * self.mask).astype(np.float32),
            np.zeros(count, np.float32), random.normal(0, 0.1, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        codes = self.weights[0][windows].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(codes, max(WIDTHS) * CODE, axis=1)[:, ::CODE]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """The languages' probabilities for each window."""
        _, bank, shift, last, base = self.weights
        out = np.empty((len(windows), len(base)), np.float32)
        for start in range(0, len(windows), TOGETHER):
            patches = self._patches(windows[start : start + TOGETHER])
            pooled = np.maximum((patches.reshape(-1, bank.shape[0]) @ bank).reshape(*patches.shape[:2], -1).max(axis=1) + shift, 0)
            out[start : start + TOGETHER] = pooled @ last + base
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, targets: np.ndarray, seed: int = 0) -> None:
        """Minimise the cross-entropy with Adam."""
        random = np.random.default_rng(seed)
        means, squares, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(EPOCHS):
            order = random.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                step += 1
                for k, gradient in enumerate(self._gradients(windows[order[start : start + BATCH]], targets[order[start : start + BATCH]])):
                    means[k] += 0.1 * (gradient - means[k])
                    squares[k] += 0.001 * (gradient**2 - squares[k])
                    self.weights[k] -= RATE * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-7)

    def _gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        codes, bank, shift, last, base = self.weights
        patches = self._patches(windows)
        response = (patches.reshape(-1, bank.shape[0]) @ bank).reshape(*patches.shape[:2], -1)
        best = response.argmax(axis=1)
        rows = np.arange(len(windows))[:, None]
        pooled = np.maximum(response[rows, best, np.arange(len(shift))] + shift, 0)
        scores = pooled @ last + base
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(targets)), targets] -= 1
        wrong /= len(targets)
        back = (wrong @ last.T) * (pooled > 0)
        taken = patches[rows, best]  # the patch behind each filter's largest response
        to_codes = np.zeros_like(codes)
        inputs = back[:, :, None] * bank.T[None]
        for k in range(max(WIDTHS)):
            np.add.at(to_codes, windows[rows, best + k], inputs[:, :, k * CODE : (k + 1) * CODE])
        return [to_codes, np.einsum("wfp,wf->pf", taken, back) * self.mask, back.sum(0), pooled.T @ wrong, wrong.sum(0)]


def train(samples: DataFrame) -> Network:
    """Fit a network to a bounded table of lang and text, as ``training_windows`` makes it."""
    rows = samples.select("lang", "text").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    network = Network(languages)
    if len(languages) > 1:
        cut = []
        for first, data, offsets in text_slices(rows["text"].combine_chunks()):
            windows, owners = to_windows(data, offsets)
            cut.append((windows, owners + first))
        names = np.searchsorted(languages, rows["lang"].to_pylist())
        network.train(np.concatenate([w for w, _ in cut]), names[np.concatenate([o for _, o in cut])])
    return network


def identify(documents: DataFrame, network: Network, keep: dict[str, Column] | None = None) -> DataFrame:
    """The language of every whole text: doc_id, ``keep``'s columns, lang_pred and score (0 to 1).

    A null text, one without letters, and every text if nothing was learned, gives ``und`` with score 0.
    """
    keep = keep or {}
    kept = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in text_slices(batch["text"]):
                windows, owners = to_windows(data, offsets)
                chances = np.zeros((len(offsets) - 1, len(network.languages)))
                for start in range(0, len(windows), TOGETHER):
                    np.add.at(chances, owners[start : start + TOGETHER], network.predict(windows[start : start + TOGETHER]))
                chances /= chances.sum(axis=1, keepdims=True)
                names += [network.languages[k] for k in chances.argmax(axis=1)]
                scores += chances.max(axis=1).tolist()
            known = batch["known"].to_pylist()
            columns = [pa.array([n if k else "und" for n, k in zip(names, known)], pa.string()), pa.array([s if k else 0.0 for s, k in zip(scores, known)], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(batch[k] for k in kept), *columns], ["doc_id", *kept, "lang_pred", "score"])

    known = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)) & F.lit(bool(network.languages))
    rows = documents.select("doc_id", "text", known.alias("known"), *(c.alias(k) for k, c in keep.items()))
    schema = rows.drop("text", "known").schema.add("lang_pred", "string").add("score", "double")
    if not network.languages:
        return rows.select("doc_id", *keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, schema)
