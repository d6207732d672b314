"""Learned text quality: random-indexing word vectors and a small neural network.

Every word bin has a sparse random index vector. A bin's word vector is the sum of the
index vectors found in its place and beside it, over all documents. A document is the
mean of its word vectors; a two-layer network turns that into a probability, and a
temperature fitted on rows left out of training calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.kernels import SYMBOL, Chunk, chunks, mix, prefix_sums, span_hash
from linewise.llm.store import stored
from linewise.llm.tallies import tally

BINS = 1 << 14
SIZE = 64
ENTRIES = 4
#: Letters (any byte of a non-ASCII character counts as one), digits, signs, separators.
KIND = np.full(256, 2, np.uint8)
KIND[48:58] = 1
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
KIND[[9, 10, 11, 12, 13, 32]] = 3


def word_bins(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Bin and text of each run of letters, digits or signs; bin 0 marks a run like the one before it."""
    if not len(chunk.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = KIND[chunk.data]
    edge = np.zeros(len(kind) + 1, bool)
    edge[chunk.starts] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    cuts = np.flatnonzero(edge)
    first, stop = cuts[:-1], cuts[1:]
    words = kind[first] != 3
    first, stop = first[words], stop[words]
    found = span_hash(prefix_sums(SYMBOL[chunk.data]), first, stop)
    text = np.searchsorted(chunk.starts, first, side="right") - 1
    bins = (found % np.uint64(BINS - 1)).astype(np.int64) + 1
    letters = kind[first] == 0
    last = np.flatnonzero(letters)
    repeated = last[1:][(found[last[1:]] == found[last[:-1]]) & (text[last[1:]] == text[last[:-1]])]
    bins[repeated] = 0
    return bins, text


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each bin's index vector."""
    drawn = mix(np.arange(BINS * ENTRIES, dtype=np.uint64) + np.uint64(1)).reshape(BINS, ENTRIES)
    return (drawn % np.uint64(SIZE)).astype(np.int64), np.where(drawn >> np.uint64(63), 1, -1)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vector of each bin, from all rows of ``texts(text)``."""
    places, signs = index_vectors()

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunks(batch.column(0)):
            bins, text = word_bins(chunk)
            if not len(bins):
                continue
            beside = text[1:] == text[:-1]
            here = np.concatenate([bins, bins[1:][beside], bins[:-1][beside]])
            seen = np.concatenate([bins, bins[:-1][beside], bins[1:][beside]])
            for k in range(ENTRIES):
                table += np.bincount(here * SIZE + places[seen, k], signs[seen, k], len(table)).astype(np.int64)

    table = tally(texts, add, BINS * SIZE).reshape(BINS, SIZE).astype(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, vector)``: the mean word vector of each row; zeros for texts without words.

    A column ``row`` of the documents is kept.
    """
    names = [name for name in ("doc_id", "row") if name in documents.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(len(names))):
                bins, text = word_bins(chunk)
                bounds = np.searchsorted(text, np.arange(len(chunk.starts)))
                pooled = np.zeros((len(chunk.starts) - 1, SIZE), np.float32)
                for i, (at, to) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    if to > at:
                        pooled[i] = vectors[bins[at:to]].mean(axis=0)
                ends = np.arange(0, pooled.size + 1, SIZE, dtype=np.int32)
                kept = [column.slice(chunk.first, len(pooled)) for column in batch.columns[:len(names)]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.ListArray.from_arrays(ends, pooled.ravel())], [*names, "vector"])

    return documents.select(*[F.col(name).cast("bigint") for name in names], "text").mapInArrow(
        run, "".join(f"{name} BIGINT, " for name in names) + "vector ARRAY<FLOAT>")


class Network:
    """Two layers with a tanh between them, and a temperature on the output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 600, rate: float = 0.02):
        rng = np.random.default_rng(7)
        self.centre, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, 0.1, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, 0.1, hidden), np.zeros(1)]
        self.temperature = 1.0
        left_out = np.arange(len(y)) % 5 == 0
        z, t = (x[~left_out] - self.centre) / self.spread, y[~left_out]
        balance = np.where(t == 1, 0.5 / max(t.mean(), 1e-6), 0.5 / max(1 - t.mean(), 1e-6))
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            a, b, c, d = self.weights
            inner = np.tanh(z @ a + b)
            wrong = balance * (1 / (1 + np.exp(-(inner @ c + d))) - t) / max(len(t), 1)
            back = np.outer(wrong, c) * (1 - inner ** 2)
            slopes = [z.T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ wrong + 1e-4 * c, wrong.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                m, v = moments[k]
                m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
                moments[k] = m, v
                self.weights[k] = self.weights[k] - rate * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        raw, t = self.margin(x[left_out]), y[left_out]
        if len(t):
            tried = np.geomspace(0.25, 8, 41)
            loss = [np.mean(np.logaddexp(0, np.where(t == 1, -raw, raw) / k)) for k in tried]
            self.temperature = float(tried[int(np.argmin(loss))])

    def margin(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.centre) / self.spread @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x) / self.temperature))


def score_quality(documents: DataFrame, labelled: DataFrame, threshold: float = 0.7,
                  most_labelled: int = 20_000) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

    ``labelled(doc_id, label)`` marks good texts 1 and bad ones 0; the network learns from
    at most ``most_labelled`` of them, picked by hash, and their texts. ``score`` is the
    probability of label 1, ``predicted`` is 1 from ``threshold`` on. Null and empty texts
    are scored as texts without words. Without labels of both kinds every score is their
    mean, or 1 if there are none. A column ``row`` of the documents is kept after ``doc_id``.
    """
    pooled = stored(pooled_vectors(documents, word_vectors(documents.select("text"))), "pooled")
    sample = labelled.where("label IS NOT NULL").join(pooled, "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_labelled).select("label", "vector").toArrow()
    y = sample.column("label").to_numpy().astype(float)
    network = None
    if len(set(y)) == 2:
        network = Network(np.stack(sample.column("vector").to_numpy()).astype(float), y)
    constant = float(y.mean()) if len(y) else 1.0
    names = pooled.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(len(names)).flatten().to_numpy().reshape(-1, SIZE)
            score = network.probability(x) if network else np.full(len(x), constant)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                [*names, "score", "predicted"])

    return pooled.mapInArrow(
        run, "".join(f"{name} BIGINT, " for name in names) + "score DOUBLE, predicted INT")
