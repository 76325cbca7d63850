"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, computed without multiplying vectors
(the method of the Four Russians). Eight dimensions form a group. For each anchor and group
a table holds the sums of all 256 subsets of the anchor's eight components. A candidate is
kept as bit-planes: for each binary digit and group, one byte says which components have
that digit. The byte is the place of their sum in the table, and shifting and adding the
sums of all digits gives the score.

Anchors are taken in blocks against all candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostrata.llm.columns import written
from geostrata.session import scratch_dir

BLOCK = 32_768  # anchors that are sent to all tasks at once, about
_ANCHORS, _ROWS = 256, 2048  # scored at a time, so that tables and scores stay in the processor's cache
_PAIRS = 1 << 30  # a task


def bit_planes(values: np.ndarray, digits: int) -> np.ndarray:
    """Bytes by row, digit and group of eight columns; the last digit is the sign's."""
    planes = (values[:, None, :] >> np.arange(digits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def whole_numbers(planes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """By group and subset, the sums for all anchors."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(parts), 256, len(anchors)), kind)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + parts[:, k, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products by row of ``planes`` and anchor."""
    total, found = np.zeros((len(planes), sums.shape[2]), sums.dtype), np.empty((len(planes), sums.shape[2]), sums.dtype)
    for digit in range(planes.shape[1] - 1, -1, -1):
        total <<= 1
        for table, subset in zip(sums, planes[:, digit].T):
            total += np.take(table, subset, axis=0, out=found, mode="clip")
        if digit == planes.shape[1] - 1:
            np.negative(total, out=total)
    return total


def _packed(rows: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """Usable rows with their planes, the number of digits, and a bound for the size of any score."""
    usable = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    most = usable.agg(F.max(F.size("vector")).alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("x")).first()
    width, largest = -(-max(most.n or 1, 1) // 8) * 8, int(scale * (most.x or 0)) + 1
    if 4 * width * largest ** 2 >= 1 << 63:
        raise ValueError("the vectors' components are too large for exact scores")
    digits = largest.bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            size = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            values = np.zeros((len(size), width), np.int64)
            values[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = np.floor(scale * lists.flatten().to_numpy())
            planes = [p.tobytes() for p in bit_planes(values, digits)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(planes, pa.binary()), batch.column(3)],
                                             ["key", "label", "planes", "anchor"])

    table = usable.select("key", "label", "vector", "anchor").mapInArrow(pack, "key long, label long, planes binary, anchor boolean")
    return written(table, "bit-planes"), digits, 4 * width * largest ** 2


def _planes(column: pa.Array | list, digits: int) -> np.ndarray:
    data = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(data), np.uint8).reshape(len(data), digits, -1)


def _best(candidates: DataFrame, anchors: list, digits: int, bound: int, low: np.ndarray, high: np.ndarray, same: bool, n: int) -> DataFrame:
    """The ``n`` best candidates of each anchor in each of its ranges of scores: ``anchor``, ``range``, ``key``, ``score``, ``rank``.

    ``low`` and ``high`` have a row per range and a column per anchor. Candidates have the
    anchor's label if ``same`` is true, else another one.
    """
    kind = np.int32 if bound < 1 << 31 else np.int64
    keys, labels = (np.array([a[c] for a in anchors], np.int64) for c in ("key", "label"))
    shared = candidates.sparkSession.sparkContext.broadcast((keys, labels, whole_numbers(_planes([a["planes"] for a in anchors], digits)),
                                                             low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, vectors, low, high = shared.value
        high, least = high.astype(kind), low.astype(kind)  # what a candidate must reach to be among the best so far
        best = np.empty((4, 0), np.int64)  # range and anchor in one, score, key; sorted
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(a, _ROWS)
                key, label, planes = rows.column("key").to_numpy(), rows.column("label").to_numpy(), _planes(rows.column("planes"), digits)
                found = [best]
                for b in range(0, len(keys), _ANCHORS):
                    own = slice(b, b + _ANCHORS)
                    score = scores(subset_sums(vectors[own], kind), planes)
                    fits = (label[:, None] == labels[own]) == same
                    fits &= key[:, None] != keys[own]
                    for r in range(len(low)):
                        i, j = np.nonzero(fits & (score >= least[r, own]) & (score <= high[r, own]))
                        found.append(np.stack([np.full(len(i), r), b + j, score[i, j], key[i]]))
                if sum(f.shape[1] for f in found[1:]):
                    best = np.concatenate(found, axis=1)
                    best = best[:, np.lexsort((best[3], -best[2], best[1], best[0]))]
                    place = best[0] * len(keys) + best[1]
                    first = np.searchsorted(place, place)
                    rank = np.arange(len(place)) - first
                    full = rank == n - 1
                    least[best[0, full], best[1, full]] = best[2, full]
                    best = best[:, rank < n]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[best[1]], best[0], best[3], best[2])], ["anchor", "range", "key", "score"])

    tasks = max(candidates.sparkSession.sparkContext.defaultParallelism, candidates.count() * len(anchors) // _PAIRS)
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "key")  # at most n rows from each task
    return (candidates.repartition(tasks).mapInArrow(run, "anchor long, range long, key long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n))


def mine(rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
         positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within ``percent`` of the positive's score.

    Components are multiplied by ``scale`` and rounded down. Positives are the anchor's
    nearest rows of its own label. Higher scores come first, equal ones by the smaller key.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null key, label, vector or
    component, or one that is not finite, take no part. Shorter vectors count as filled up
    with zeros. Rows with the anchor's key are never its partners; one of them is the
    anchor. Other rows that repeat a key stand for themselves.
    """
    plain = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    packed, digits, bound = _packed(plain, scale)
    chosen = packed.where("anchor").groupBy("key").agg(F.min(F.struct("label", "planes")).alias("v")).select("key", "v.*")
    candidates = packed.drop("anchor")
    out = scratch_dir(rows.sparkSession, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    blocks = -(-chosen.count() // BLOCK)
    for block in range(blocks):
        anchors = chosen.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect()
        if not anchors:
            continue
        open_ended = np.full((1, len(anchors)), bound)
        near = _best(candidates, anchors, digits, bound, -open_ended, open_ended, True, positives).collect()
        at = {a.key: i for i, a in enumerate(anchors)}
        low, high = np.ones((positives, len(anchors)), np.int64), np.zeros((positives, len(anchors)), np.int64)
        for r in near:
            place = r["rank"] - 1, at[r.anchor]
            low[place], high[place] = -(-percent[0] * r.score // 100), percent[1] * r.score // 100
        found = _best(candidates, anchors, digits, bound, low, high, False, negatives)
        pairs = rows.sparkSession.createDataFrame([(r.anchor, r["rank"] - 1, r.key, r.score) for r in near],
                                                  "anchor long, range long, positive_id long, positive_score long")
        found.join(F.broadcast(pairs), ["anchor", "range"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{out}/block={block}")
    if not blocks:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.sparkSession.read.schema(schema).parquet(f"{out}/block=*")
