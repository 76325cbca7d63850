"""Passages of a given length that occur more than once in a collection of texts.

A suffix array puts equal passages side by side, and the common prefixes of neighbours tell
their lengths. Here that order is built column by column over many short documents at once,
one symbol of each in every round, as collection Burrows-Wheeler transforms are built:

1. Every passage has an anchor, the place of its least hash of 16 bytes, so equal passages
   have equal anchors. Starts of passages with one anchor are cut into pieces by their
   distance from it. All passages of a piece have a core in common, and equal passages are
   found in pieces with equal cores.
2. Pieces are sorted by core and content over the whole cluster. Equal pieces repeat as a
   whole; pieces whose core occurs nowhere else don't repeat at all.
3. What is left are different pieces with equal cores. They lie one after another in sorted
   files, are read in that order, and are the documents of a column-wise construction: each
   round puts the next symbol before every piece, keeps them in the order of what they have
   so far, and updates how much each has in common with the one before it. The core is a
   single symbol. Neighbours with a whole passage in common repeat.

A core with very many different pieces, like the edge of a passage that very many texts
quote, would need much memory in one task. Its passages are compared one by one, as rows that
are sorted over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import slices, with_columns, written
from geostrata.llm.running import running
from geostrata.llm.words import BASE, U, mix
from geostrata.operators.broadcast import broadcast_if_small

_GRAM = 16  # bytes whose hash chooses an anchor
_WIDTH = 128  # distances from the anchor that make a piece, at most
MANY = 50_000  # different pieces with one core that a task may hold
_SPAN = "array<struct<start:long,end:long>>"


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, U), np.full(n, pow(BASE, -1, 1 << 64), U)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U), np.cumprod(down, dtype=U)


class _Hashes:
    """Hashes of any part of ``data``, from running sums."""

    def __init__(self, data: np.ndarray, salt: int):
        up, self.down = _powers(1 << max(22, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(mix(mix(np.arange(1, 257, dtype=U)) + U(salt))[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _least(x: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` neighbours."""
    k = 1
    while 2 * k <= n:
        x, k = np.minimum(x[:-k], x[k:]), 2 * k
    return np.minimum(x[:len(x) - n + k], x[n - k:])


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` (large strings), and where each one begins and the last one ends."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(length: int, width: int):
    """Rows ``core, content, doc, own, start, left, n``: a piece has ``n`` passages from byte ``start`` on, and its
    core begins ``left`` bytes later."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_string()).fill_null("")
            for a, b in slices(texts):
                data, cut = _content(texts.slice(a, b - a))
                size = np.diff(cut)
                if size.max() < length:
                    continue
                core, content = _Hashes(data, 1), _Hashes(data, 2)
                grams = np.arange(len(data) - _GRAM + 1)
                anchor = _least(core.of(grams, grams + _GRAM) >> U(32) << U(32) | grams.astype(U), length - _GRAM + 1)
                row = np.repeat(np.arange(len(size)), np.maximum(size - length + 1, 0))
                first = np.cumsum(np.maximum(size - length + 1, 0)) - np.maximum(size - length + 1, 0)
                start = np.arange(len(row)) - first[row] + cut[row]
                at = (anchor[start] & U(0xFFFFFFFF)).astype(np.int64)
                near = at - (at - start) // width * width  # where the core begins
                new = np.ones(len(start), bool)
                new[1:] = (near[1:] != near[:-1]) | (at[1:] != at[:-1]) | (row[1:] != row[:-1])
                i = np.flatnonzero(new)
                n = np.diff(np.append(i, len(start)))
                start, near, row = start[i], near[i], row[i]
                yield pa.RecordBatch.from_arrays([
                    pa.array(core.of(near, near + length - width + 1).view(np.int64)),
                    pa.array(mix(content.of(start, start + n + length - 1) + n.astype(U)).view(np.int64)),
                    batch.column(0).take(pa.array(row + a)), batch.column(1).take(pa.array(row + a)),
                    pa.array(start - cut[row]), pa.array((near - start).astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["core", "content", "doc", "own", "start", "left", "n"])

    return run


def _with_equal_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces, but for those whose core no neighbour has; the first and last of a batch stay."""
    for batch in batches:
        if batch.num_rows:
            core = batch.column("core").to_numpy()
            same = core[1:] == core[:-1]
            yield batch.filter(pa.array(np.concatenate([[True], same]) | np.concatenate([same, [True]])))


def _edges(length: int, width: int):
    """Pieces with a second hash of the core and the bytes before and after it.

    Of a core with too many pieces, each passage instead, as a core without anything around it.
    """

    def compute():
        def each(texts: pa.Array, rows: pa.RecordBatch) -> list:
            found = []
            for text, wanted in zip(texts, rows.column("wanted").to_pylist()):
                text, own = memoryview(text.as_buffer()), []
                for w in wanted:
                    start, core = w["start"], w["start"] + w["left"]
                    if w["many"]:
                        for i in range(start, start + w["n"]):
                            digest = xxhash.xxh3_128_digest(text[i:i + length])
                            own.append((int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True),
                                        i, 0, 1, True, b"", b""))
                    else:
                        end = core + length - width + 1
                        second = int.from_bytes(xxhash.xxh3_64_digest(text[core:end]), "little", signed=True)
                        own.append((w["core"], second, start, w["left"], w["n"], False, bytes(text[start:core]),
                                    bytes(text[end:start + w["n"] + length - 1])))
                found.append([dict(zip(("core", "second", "start", "left", "n", "many", "before", "after"), x)) for x in own])
            return [found]
        return each

    return compute


def _filled(parts: pa.Array, width: int) -> np.ndarray:
    """A row of symbols for each of ``parts``, 256 where it has ended."""
    size = parts.cast(pa.large_binary())
    _, offsets, data = size.buffers()
    offsets = np.frombuffer(offsets, np.int64)[size.offset:size.offset + len(size) + 1]
    out, n = np.full((len(parts), width), 256, np.int32), np.diff(offsets)
    row = np.repeat(np.arange(len(n)), n)
    out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], n)] = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return out


def equal_passages(group: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether the passage that begins ``k`` symbols before a piece's core also occurs in another piece of its group.

    ``group`` ascends. ``before`` has the symbols before the core, the nearest first, and
    ``after`` those behind it; both are 256 where the piece has ended. A passage is the core
    and as many symbols around it as ``before`` has columns.
    """
    width = before.shape[1] + 1
    first = np.ones(len(group), bool)
    first[1:] = group[1:] != group[:-1]
    order, common = np.arange(len(group)), np.zeros(len(group) + 1, np.int32)  # with the one before it in that order
    repeated = np.zeros((len(group), width), bool)

    def insert(symbols: np.ndarray) -> None:
        nonlocal order
        own = symbols[order]
        old = np.argsort(group * 257 + own, kind="stable")
        own, order = own[old], order[old]
        follows = ~first & (own < 256)
        follows[1:] &= own[1:] == own[:-1]
        i = np.flatnonzero(follows)
        a, b = old[i - 1] + 1, old[i] + 1
        least, far = common[old[i]], np.flatnonzero(b - a > 1)
        if len(far):
            least[far] = np.minimum.reduceat(common, np.stack([a[far], b[far]], axis=1).ravel())[::2]
        common[:-1] = 0
        common[i] = least + 1

    def note(k: int) -> None:
        whole = common >= width
        repeated[order, k] = whole[:-1] | whole[1:]

    for k in range(after.shape[1] - 1, -1, -1):
        insert(after[:, k])
    common[:-1] = np.where(first, 0, common[:-1] + 1)
    note(0)
    for k in range(1, width):
        insert(before[:, k - 1])
        note(k)
    return repeated


def _compared(width: int):
    """The runs of passages, ``doc, own, start, n``, that occur in more than one of the sorted pieces."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        core, second = rows["core"].to_numpy(), rows["second"].to_numpy()
        group = np.cumsum(np.append(True, (core[1:] != core[:-1]) | (second[1:] != second[:-1]))) - 1
        left = rows["left"].to_numpy().astype(np.int64)
        before = _filled(rows["before"].combine_chunks(), width - 1)
        k = np.arange(width - 1)
        nearest = np.where(k < left[:, None], np.take_along_axis(before, np.maximum(left[:, None] - 1 - k, 0), axis=1), 256) if width > 1 else before
        found = equal_passages(group, nearest, _filled(rows["after"].combine_chunks(), width - 1))[:, ::-1]  # by ascending start
        edge = np.zeros((len(rows), 1), bool)
        turns = np.diff(np.concatenate([edge, found, edge], axis=1).astype(np.int8), axis=1)
        row, begin = np.nonzero(turns == 1)
        end = np.nonzero(turns == -1)[1]
        start = rows["start"].to_numpy()[row] + left[row] - (width - 1 - begin)
        return pa.RecordBatch.from_arrays([rows[c].combine_chunks().take(pa.array(row)) for c in ("doc", "own")]
                                          + [pa.array(start), pa.array((end - begin).astype(np.int32))], ["doc", "own", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
            core = rows["core"].to_numpy()
            ends = np.flatnonzero(core[1:] != core[:-1])
            cut = int(ends[-1]) + 1 if len(ends) else 0  # the last core may go on in the next batch
            if cut:
                yield compare(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest:
            yield compare(rest)

    return run


def _merged(length: int):
    """One list of disjoint spans of bytes for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for runs in batch.column(2):
                start, n = (runs.values.field(i).to_numpy() for i in range(2))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate((start + n + length - 1)[order])
                i = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                spans.append([{"start": a, "end": b} for a, b in zip(start[i].tolist(), end[np.append(i[1:], len(end)) - 1].tolist())])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                             ["doc", "own", "spans"])

    return run


def _repeated(rows: DataFrame, *same: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows beyond the first of those equal in ``same``, the first ones, and what they are equal in if there are others."""
    numbered = running(rows, list(same), ["doc", "own", "start"], [])
    return numbered.where("pos > 0"), numbered.where("pos = 0"), numbered.where("pos = 1").select(*same, F.lit(True).alias("known"))


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, many: int = MANY) -> DataFrame:
    """``docs`` with ``repeats``, the disjoint spans of bytes (UTF-8, end exclusive) covered by repeated passages.

    A passage is any string of ``length`` bytes, 150 at least, inside one text; it repeats if
    it also begins at another place, in the same text or another one. Overlaps count. Null,
    empty and shorter texts have no spans. Keys are whole numbers; rows that repeat a key or
    have none are texts of their own.
    """
    width = min(_WIDTH, (length - _GRAM) // 2)
    if length < 150:
        raise ValueError("passages must have 150 bytes at least")
    own, doc = F.xxhash64(text), F.coalesce(F.col(key).cast("long"), F.lit(-1))
    plain = docs.select(doc.alias("doc"), own.alias("own"), F.col(text).cast("string").alias("text"))
    order = ["core", "content", "doc", "start"]
    pieces = written(
        plain.mapInArrow(_pieces(length, width), "core long, content long, doc long, own long, start long, left int, n int")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_with_equal_cores, "core long, content long, doc long, own long, start long, left int, n int"), "pieces")

    again, first, known = _repeated(pieces, "core", "content")
    first = written(first.drop("pos").join(known, ["core", "content"], "left").fillna(False, ["known"]), "different-pieces")
    cores = first.groupBy("core").agg(F.count("*").alias("pieces"), F.bool_and("known").alias("done")).where("pieces > 1 and not done")
    wanted = first.join(broadcast_if_small(cores), "core").groupBy("doc", "own").agg(
        F.collect_list(F.struct("core", "start", "left", "n", (F.col("pieces") > many).alias("many"))).alias("wanted"))
    wanted = written(wanted, "wanted-pieces")
    edge = "core:long,second:long,start:long,left:int,n:int,many:boolean,before:binary,after:binary"
    edges = written(
        with_columns(plain.join(broadcast_if_small(wanted), ["doc", "own"]), "text", f"edges array<struct<{edge}>>", _edges(length, width), keep_text=False)
        .select("doc", "own", F.inline("edges")), "edges")

    runs = ["doc", "own", "start", "n"]
    others = (edges.where("not many").repartition("core").sortWithinPartitions("core", "second")
              .mapInArrow(_compared(width), "doc long, own long, start long, n int"))
    single_again, single_first, single_known = _repeated(edges.where("many").select("core", "second", *runs), "core", "second")
    found = [again, first.where("known"), others, single_again, single_first.join(single_known, ["core", "second"])]
    every = found[0].select(runs)
    for part in found[1:]:
        every = every.union(part.select(runs))
    spans = written(every.groupBy("doc", "own").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
                    .mapInArrow(_merged(length), f"doc long, own long, spans {_SPAN}"), "repeats")

    kept = [c for c in docs.columns if c.lower() != "repeats"]
    keyed = docs.select(*(docs[f"`{c}`"] for c in kept), doc.alias("-doc"), own.alias("-own"))
    same = (keyed["`-doc`"] == spans["doc"]) & (keyed["`-own`"] == spans["own"])
    return keyed.join(broadcast_if_small(spans), same, "left").select(
        *(keyed[f"`{c}`"] for c in kept), F.coalesce(spans["spans"], F.array().cast(_SPAN)).alias("repeats"))


def without_repeats(found: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``kept``, the bytes of each text outside its ``repeats``. A character may be cut; a null text is empty."""

    def compute():
        def each(texts: pa.Array, rows: pa.RecordBatch) -> list:
            kept = []
            for one, spans in zip(texts, rows.column("repeats").to_pylist()):
                data, at, parts = one.as_buffer() if one.is_valid else b"", 0, []
                for span in spans:
                    parts.append(data[at:span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, data[at:]]))
            return [pa.array(kept, pa.large_binary())]
        return each

    return with_columns(found, text, "kept binary", compute, keep_text)
