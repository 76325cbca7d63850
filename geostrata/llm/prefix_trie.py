"""A trie of conversations: how many start alike, and what sharing those starts saves.

A node is a distinct sequence of first turns. Sums over subtrees come from a centroid
decomposition of the forest of parent edges, weighted by conversations:

* Nodes whose numbers of conversations have the same magnitude (power of two) form paths,
  as two children can't both keep it. A path's lowest node is the centroid at which its
  part of the forest splits: below it and beside the path all parts are lighter.
* Each path's total is taken once, and added to every heavier path on the way up at the
  place where that way joins it. There are at most as many as the number of conversations
  has binary digits, however deep the trie is.
* Running sums up each path, from its centroid to its top, finish the nodes.

No step depends on the depth of the trie, and long conversations and frequent first turns
are spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geostrata.llm.columns import written
from geostrata.llm.running import running

_BASE = 0x9E3779B97F4A7C17  # one less has a single factor 2, so that swapped turns change the sums
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row per node, named by ``n1`` and ``n2``; ``ends`` names each conversation's last node."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations of ``turns``, and of those in ``conversations``, which may have no turns.

    Turns are in the order of ``turn``, null first; turns with one number are put in a
    fixed order of their contents, and repeated rows are turns of their own. A null role or
    text is empty. Rows without a key are left out. Nodes have ``conv_id`` (their smallest
    conversation), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it or itself) and
    ``saved_tokens``: over the node and all below it, the words of the last turn times the
    conversations but one. Without any conversation there are no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    said = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.lit(1).alias("kind"), F.col(turn).alias("turn"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(_WORD), text, role).alias("h2"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    convs = said.select("conv")
    if conversations is not None:
        convs = convs.union(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long")))
    zero = F.lit(0).cast("long")
    starts = convs.distinct().select("conv", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema[turn].dataType).alias("turn"),
                                     zero.alias("h1"), zero.alias("h2"), zero.alias("words"))
    numbered = running(starts.union(said), ["conv"], ["kind", F.col("turn").asc_nulls_first(), "h1", "h2"], ["h1", "h2"], _BASE)
    seen = numbered.select("conv", "words", F.col("pos").alias("depth"), F.col("h1_sum").alias("n1"), F.col("h2_sum").alias("n2"),
                           F.col("h1_before").alias("p1"), F.col("h2_before").alias("p2"))

    grouped = written(seen.groupBy("n1", "n2").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("depth", "words", "p1", "p2"))),
        "trie-nodes")
    children = grouped.where("depth > 0").groupBy("p1", "p2").agg(F.count("*").alias("n_children")).toDF("n1", "n2", "n_children")
    nodes = (grouped.join(children, ["n1", "n2"], "left").drop("p1", "p2").fillna(0, ["n_children"])
             .withColumn("magnitude", F.length(F.bin("n_convs"))))

    # where each conversation enters and leaves a path, and the deepest of its nodes that another one names
    magnitudes = grouped.select("n1", "n2", F.col("conv_id").alias("owner"), F.length(F.bin("n_convs")).alias("magnitude"))
    spans = (seen.select("conv", "depth", "n1", "n2").join(magnitudes, ["n1", "n2"]).groupBy("conv", "magnitude").agg(
        F.min(F.struct("depth", "n1", "n2")).alias("top"), F.max("depth").alias("low"),
        F.max(F.when(F.col("owner") != F.col("conv"), F.struct("depth", "owner"))).alias("other"))
        .select("conv", "magnitude", F.col("top.n1").alias("t1"), F.col("top.n2").alias("t2"), "low",
                F.max("other").over(Window.partitionBy("conv")).alias("other")))  # a row for each magnitude
    spans = written(spans, "trie-spans")
    other = F.col("other")
    placed = written(nodes.join(spans.withColumnRenamed("conv", "conv_id"), ["conv_id", "magnitude"]).select(
        "t1", "t2", "depth", "n1", "n2", "conv_id", "magnitude", "n_convs", "n_children",
        F.when(other["depth"] == F.col("depth") - 1, other["owner"]).when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "trie-paths")

    is_top = (F.col("n1") == F.col("t1")) & (F.col("n2") == F.col("t2"))
    paths = placed.groupBy("t1", "t2").agg(F.max(F.when(is_top, F.col("conv_id"))).alias("conv"), F.first("magnitude").alias("own"),
                                           F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).drop("t1", "t2")
    joined = (paths.join(spans, "conv").where("magnitude > own").groupBy("t1", "t2", F.col("low").alias("depth"))
              .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    rising = running(joined.unionByName(placed, allowMissingColumns=True), ["t1", "t2"],
                     [F.col("depth").desc(), F.col("conv_id").asc_nulls_first()], ["leaves", "saved"])
    whole = rising.where("conv_id is not null").select(
        "n1", "n2", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves_sum").alias("n_leaves"), F.col("saved_sum").alias("saved_tokens"))
    ends = seen.groupBy("conv").agg(F.max(F.struct("depth", "n1", "n2")).alias("end")).select(
        F.col("conv").alias("conv_id"), "end.n1", "end.n2")
    return Trie(whole, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their numbers in ascending order, joined by commas.

    The numbers are joined to long texts in many tasks first; only these pass, one by one,
    through the task that computes a node's digest.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).append_column("text", batch.column("conv_id").cast(pa.string()))
            found: dict[tuple, list] = {}
            for a, b, conv, text in zip(*(rows[c].to_pylist() for c in ("n1", "n2", "conv_id", "text"))):
                found.setdefault((a, b), [conv]).append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int64()),
                 pa.array([v[0] for v in found.values()], pa.int64()), pa.array([",".join(v[1:]) for v in found.values()], pa.string())],
                ["n1", "n2", "first", "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("n1", "n2", "text"))):
                if node == (a, b):
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(text.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    order = ["n1", "n2", "conv_id"]
    joined = (ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join, "n1 long, n2 long, first long, text string"))
    return (joined.repartition("n1", "n2").sortWithinPartitions("n1", "n2", "first")
            .mapInArrow(digest, "n1 long, n2 long, digest string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                      ["n1", "n2", "digest"])
