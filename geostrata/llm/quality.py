"""Text quality by a factorisation machine.

Features of a text are its hashed words (by frequency, scaled to length one), bins of
figures on its structure, and bins of numeric metadata. Every pair of features interacts
through the inner product of two short vectors; the sum over all pairs is half of the
squared sum less the sum of squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import with_columns
from geostrata.llm.words import ALPHANUMERIC, find_words

WORD_BITS = 16
BINS = 64
RANK = 8
SAMPLE = 12_000
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": [32, 9, 13], "line": [10],
            "other": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], "high": range(128, 256)}


def _structure(texts: pa.Array, words, distinct: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Figures of each text, scaled to bins 0 to BINS - 1."""
    _, offsets, _ = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets - offsets[0]
    of = {}
    for name, own in _CLASSES.items():
        table = np.zeros(256, bool)
        table[list(own)] = True
        of[name] = np.diff(np.concatenate([[0], np.cumsum(table[words.data])])[offsets])
    size, n = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    same = np.zeros(len(words.row), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    letters = of["upper"] + of["lower"] + of["high"]
    figures = [
        np.log2(size) * 3, np.log2(n) * 3,
        of["upper"] / np.maximum(letters, 1) * BINS, of["digit"] / size * 2 * BINS, of["other"] / size * 2 * BINS,
        of["high"] / size * BINS, of["space"] / size * 2 * BINS, np.log2(1 + of["line"]) * 4, of["line"] / n * BINS,
        letters / n * 4, distinct / n * BINS, most / n * BINS, np.bincount(words.row[same], minlength=len(texts)) / n * BINS]
    return np.clip(np.stack(figures, axis=1), 0, BINS - 1).astype(np.int64)


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of every feature of the texts, by row."""
    words = find_words(texts, ALPHANUMERIC)
    key, count = np.unique((words.row.astype(np.int64) << WORD_BITS) | (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                           return_counts=True)
    row, index = key >> WORD_BITS, key & ((1 << WORD_BITS) - 1)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, row, count)
    length = np.sqrt(np.bincount(row, weights=count.astype(float) ** 2, minlength=len(texts)))
    bins = _structure(texts, words, np.bincount(row, minlength=len(texts)), most)
    for column in metadata:
        number = np.nan_to_num(pc.cast(column, pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False), nan=-1)
        scaled = np.where(number < 0, 0, 1 + np.log2(1 + np.clip(number, 0, 1e15)))
        bins = np.column_stack([bins, np.clip(scaled, 0, BINS - 1).astype(np.int64)])
    places = (1 << WORD_BITS) + BINS * np.arange(bins.shape[1]) + bins
    rows = np.concatenate([row, np.repeat(np.arange(len(texts)), bins.shape[1])])
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate([index, places.ravel()])[order],
            np.concatenate([count / length[row], np.ones(places.size)])[order].astype(np.float32))


@dataclass
class Machine:
    """``bias`` + sum of w x + sum over pairs of <v, v'> x x'."""

    bias: float
    w: np.ndarray
    v: np.ndarray

    def parts(self, row: np.ndarray, index: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's sum, each feature's v x, and the rows' sums of these; every row has features."""
        first = np.flatnonzero(np.diff(row, prepend=-1))
        vx = self.v[index] * value[:, None]
        total = np.add.reduceat(vx, first)
        pairs = (total**2 - np.add.reduceat(vx**2, first)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.w[index] * value, first) + pairs, vx, total

    def score(self, row: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(row, index, value)[0].astype(float), -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, epochs: int = 8, batch: int = 128,
        rate: float = 0.05, decay: float = 1e-5, seed: int = 7) -> Machine:
    """Logistic loss by AdaGrad over ``texts``, the indices and values of each."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                      random.normal(0, 0.02, (size, RANK)).astype(np.float32))
    seen_w, seen_v = np.full(size, 1e-6, np.float32), np.full((size, RANK), 1e-6, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for some in (order[i:i + batch] for i in range(0, len(order), batch)):
            row = np.repeat(np.arange(len(some)), [len(texts[i][0]) for i in some])
            index, value = (np.concatenate([texts[i][k] for i in some]) for k in (0, 1))
            raw, vx, total = machine.parts(row, index, value)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]) / len(some)).astype(np.float32)
            slope = error[row] * value
            own, at = np.unique(index, return_inverse=True)
            dw = np.bincount(at, weights=slope, minlength=len(own)) + decay * machine.w[own]
            dv = np.stack([np.bincount(at, weights=slope * (total[row, k] - vx[:, k]), minlength=len(own)) for k in range(RANK)],
                          axis=1) + decay * machine.v[own]
            seen_w[own] += dw**2
            seen_v[own] += dv**2
            machine.w[own] -= rate * dw / np.sqrt(seen_w[own])
            machine.v[own] -= rate * dv / np.sqrt(seen_v[own])
            machine.bias -= rate * float(error.sum())
    return machine


def train(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", metadata: tuple[str, ...] = (),
          sample: int = SAMPLE) -> Machine:
    """Fits on at most ``sample`` labelled documents, chosen by the hash of their key.

    ``labels`` has ``key`` and ``label`` (0 or 1; null labels are left out). Without any
    labelled document every score is 0.5.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("__label"))
              .orderBy(F.xxhash64(key), key).limit(sample))  # so small that every task can hold it

    def compute():
        def each(texts: pa.Array, rows: pa.RecordBatch):
            row, index, value = features(texts, [rows.column(m) for m in metadata])
            cut = np.searchsorted(row, np.arange(1, len(texts)))
            return [np.split(index, cut), np.split(value, cut)]
        return each

    rows = with_columns(docs.select(key, text, *metadata).join(F.broadcast(chosen), key), text,
                        "index array<int>, value array<float>", compute, keep_text=False).select("__label", "index", "value")
    found = rows.toArrow()
    size = (1 << WORD_BITS) + BINS * (len(_CLASSES) + 6 + len(metadata))
    given = found.column("__label").to_numpy()
    texts = [(np.array(i.values), np.array(v.values)) for i, v in zip(found.column("index"), found.column("value"))]
    return fit(texts, given.astype(np.float32), size)


def score_quality(docs: DataFrame, machine: Machine, text: str = "text", metadata: tuple[str, ...] = (),
                  keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the text has label 1. Null counts as the empty text.

    Equal rows have equal scores. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def compute():
        return lambda texts, rows: [shared.value.score(*features(texts, [rows.column(m) for m in metadata]))]

    return with_columns(docs, text, "score double", compute, keep_text)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part kept from learning, by its key's CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part
