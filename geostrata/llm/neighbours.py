"""Approximate nearest neighbours: a graph built by NN-descent, and greedy search in it.

Nearness is the inner product. Every vector starts with its nearest in a few slices along
random directions. Then neighbours of neighbours meet: the vectors that a node lists and
the nearest that list it come together, all pairs of them are compared, and every vector
keeps the nearest it has met. This goes on until the lists hardly change. A search starts at a node's own list, follows links in both
directions, and in each round opens the nearest nodes that it has not opened yet, until
none is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostrata.llm.columns import written

DEGREE = 32
SLICE = 8192
_PAIRS = "id long, near long, score float"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors of one length, packed as bytes, as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _packed(vectors: DataFrame, most: float) -> DataFrame:
    """Half-precision copies for the way through the graph, scaled to at most one; order stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [(np.array(v, float) / most).astype(np.float16).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], ["id", "short"])

    return vectors.mapInArrow(run, "id long, short binary")


def _pairs(ids: np.ndarray, near: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near), pa.array(score.astype(np.float32))], ["id", "near", "score"])


def _nearest_in_slice(degree: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in batch.column("line").unique():  # a vector occurs once along each direction
                own = batch.filter(pc.equal(batch.column("line"), line))
                ids, x = own.column("id").to_numpy(), _matrix(own.column("short"), np.float16).astype(np.float32)
                k = min(degree, len(ids) - 1)
                for a in range(0, len(ids) if k > 0 else 0, 512):
                    score = x[a:a + 512] @ x.T
                    score[ids[a:a + 512, None] == ids] = -np.inf
                    best = np.argpartition(-score, k - 1, axis=1)[:, :k]
                    yield _pairs(np.repeat(ids[a:a + 512], k), ids[best].ravel(), np.take_along_axis(score, best, 1).ravel())
    return run


def _by_key(key: str, handle: Callable[[pa.Table, np.ndarray], pa.RecordBatch]):
    """Hands over rows sorted by ``key`` in tables of whole groups, with the places where these begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
            value = rows[key].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
            if len(starts) > 1:
                yield handle(rows.slice(0, starts[-1]), starts[:-1])
            rest = rows.slice(starts[-1])
        if rest:
            yield handle(rest, np.zeros(1, np.int64))
    return run


def _meet(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    """Pairs in each node's list that have not met there and are nearer than the farthest neighbour of their first."""
    ids, least, fresh = rows["id"].to_numpy(), rows["least"].to_numpy(), rows["fresh"].to_numpy()
    x = _matrix(rows["short"], np.float16).astype(np.float32)
    size = np.diff(np.append(starts, len(ids)))
    found = []
    for n in np.unique(size):
        at = starts[size == n][:, None] + np.arange(n)
        for some in np.array_split(at, -(-len(at) // 1024)):
            score = x[some] @ x[some].transpose(0, 2, 1)
            node, i, j = np.nonzero((score > least[some][:, :, None]) & (fresh[some][:, :, None] | fresh[some][:, None, :]))
            a, b = some[node, i], some[node, j]
            new = ids[a] != ids[b]
            found.append((ids[a[new]], ids[b[new]], score[node, i, j][new]))
    return _pairs(*map(np.concatenate, zip(*found)))


def _best(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of each id, each once; ``old`` if any of its rows is."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "near"))
    once = pairs.groupBy("id", "near").agg(F.max("score").alias("score"), F.max("old").alias("old"))
    return once.withColumn("rank", rank).where(F.col("rank") <= most)


def _reverse(graph: DataFrame, degree: int) -> DataFrame:
    """For each vector (``node``) the ``degree`` nearest of those that list it, however many these are."""
    rank = F.row_number().over(Window.partitionBy("near").orderBy(F.desc("score"), "id"))
    return graph.withColumn("back", rank).where(F.col("back") <= degree).select(F.col("near").alias("node"), "id")


def build_graph(packed: DataFrame, degree: int = DEGREE, slices: int = 8, settled: float = 0.01, seed: int = 7) -> DataFrame:
    """``id``, ``near``, ``score`` and ``rank``: up to ``degree`` near vectors of each.

    The rounds end when one has replaced at most the share ``settled`` of all neighbours.
    """
    total, first = packed.count(), packed.first()
    random, dims = np.random.default_rng(seed), len(first.short) // 2 if first else 1
    directions = random.normal(size=(slices, dims)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("short"), np.float16).astype(np.float32)
            for i, direction in enumerate(directions if len(x) else ()):
                places = [pa.array(np.full(len(x), i, np.int32)), pa.array(x @ direction)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *places], ["id", "short", "line", "place"])

    placed = packed.mapInArrow(project, "id long, short binary, line int, place float")
    # equal vectors have one place, so the id parts them
    found = (placed.repartitionByRange(-(-total * slices // SLICE) or 1, "line", "place", "id")
             .mapInArrow(_nearest_in_slice(degree), _PAIRS))
    graph = written(_best(found.withColumn("old", F.lit(False)), degree), "neighbours")
    met = None
    while graph.where(~F.col("old")).count() > settled * graph.count():
        least = graph.groupBy("id").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf")).alias("least"))
        lists = (graph.select(F.col("id").alias("node"), F.col("near").alias("id")).union(_reverse(graph, degree))
                 .union(graph.select("id", "id"))).withColumns({"now": F.lit(True), "fresh": F.lit(True)})
        if met:
            lists = lists.union(met.select("node", "id", F.lit(False), F.lit(False)))
        met = written(lists.repartition("node").groupBy("node", "id").agg(F.max("now").alias("now"), F.min("fresh").alias("fresh"))
                      .where("now").withColumn("changed", F.max("fresh").over(Window.partitionBy("node"))), "lists")
        meeting = (met.where("changed").select("node", "id", "fresh").join(packed.join(least, "id"), "id")
                   .repartition("node").sortWithinPartitions("node"))
        pairs = meeting.mapInArrow(_by_key("node", _meet), _PAIRS).withColumn("old", F.lit(False))
        graph = written(_best(graph.select("id", "near", "score", F.lit(True).alias("old")).union(pairs), degree), "neighbours")
    return graph


def _score(query: str, vector: str, kind: type | None):
    """Scores of all rows of a query against the one that is the query itself."""

    def handle(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, near = rows[query].to_numpy(), rows["near"].to_numpy()
        x = _matrix(rows[vector], kind).astype(float) if kind else np.array(rows[vector].to_pylist(), float)
        own = np.flatnonzero(ids == near)
        group = np.searchsorted(ids[own], ids)
        score = np.einsum("ij,ij->i", x, x[own[group]])
        others = ids != near
        return pa.RecordBatch.from_arrays([pa.array(v[others]) for v in (ids, near, score)], ["id", "near", "score"])
    return _by_key(query, handle)


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, beam: int = 40) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score``: the ``k`` nearest found for all rows where ``queries`` holds.

    Keys are unique and vectors have one length. Vectors that are null or zero or hold a
    null or a number that is not finite take no part. Ties go to the smaller key. A search
    keeps the ``beam`` nearest and ends when it has opened all of these; later rounds go on
    with the other searches only.
    """
    whole = vectors.where(_usable(F.col(vector)) & F.col(key).isNotNull())
    sought = whole.where(queries).select(F.col(key).cast("long").alias("id"))
    whole = whole.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    most = whole.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0
    packed = written(_packed(whole, float(most)), "short-vectors")
    graph = build_graph(packed)

    links = written(graph.select(F.col("id").alias("near"), F.col("near").alias("next"))
                    .union(_reverse(graph, DEGREE).toDF("near", "next")).distinct(), "links")

    sorted_by = lambda rows: rows.repartition("id").sortWithinPartitions("id", "near")
    own = sought.select("id", F.col("id").alias("near"))
    going = F.max(~F.col("open")).over(Window.partitionBy("id")).alias("going")
    beams = written(graph.join(sought, "id", "semi").select("id", "near", F.col("score").cast("double").alias("score"))
                    .withColumns({"open": F.lit(False), "going": F.lit(True)}), "beams")
    ended = beams.where(~F.col("going"))
    while not beams.where("going").isEmpty():
        beams = beams.where("going")
        new = (beams.where(~F.col("open")).join(links, "near").select("id", F.col("next").alias("near")).where("id <> near").distinct()
               .join(beams.select("id", "near"), ["id", "near"], "anti").union(own.join(beams, "id", "semi")))
        new = sorted_by(new.join(packed.toDF("near", "short"), "near"))
        new = new.mapInArrow(_score("id", "short", np.float16), "id long, near long, score double").withColumn("open", F.lit(False))
        rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "near"))
        beams = written(beams.select("id", "near", "score", F.lit(True).alias("open")).union(new).withColumn("rank", rank)
                        .where(F.col("rank") <= beam).select("id", "near", "score", "open", going), "beams")
        ended = ended.union(beams.where(~F.col("going")))

    last = sorted_by(ended.select("id", "near").union(own).join(whole.toDF("near", "vector"), "near"))
    exact = last.mapInArrow(_score("id", "vector", None), "id long, near long, score double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "near"))
    return (exact.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", F.col("near").alias(key), "score"))
