"""Finding benchmark items inside documents: a prefix-filtered join of word windows.

An item is cut into windows of consecutive words. A document holds a window only if
it holds every shingle of it, so one shingle is enough to look for: the prefix that
a containment join needs has length one when shingles are ordered by rarity. The
steps are

1. count, over all documents, the shingles that occur in the benchmark;
2. take each window's rarest shingle as its anchor;
3. look up every document shingle among the anchors, place the window around it,
   drop it where it would leave the document, and compare all of its words.

Documents are never shuffled. The benchmark travels to them in blocks of a fixed
number of windows, one scan for each block, so a benchmark of any size works.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import slices, with_columns, written
from geostrata.llm.words import ALPHANUMERIC, Words, find_words

WINDOW = 10
SHINGLE = 3
WINDOWS_AT_ONCE = 200_000
_SLOT_BITS = 22


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _windows(benchmark: DataFrame, item_id: str, item_text: str, size: int) -> DataFrame:
    """Distinct windows: ``words`` (hashes), ``tokens`` (hashes of shingles), ``items`` that hold them."""

    def compute():
        def each(texts: pa.Array, _):
            words, found = find_words(texts, ALPHANUMERIC), []
            ends = np.cumsum(words.counts)
            for end, n in zip(ends, words.counts):
                own = Words(words.row[end - n:end], words.hash[end - n:end], None, None, None, 0)
                width = min(size, int(n))
                tokens = own.shingles(min(SHINGLE, width))[1].view(np.int64)
                hashes = own.hash.view(np.int64)
                each_has = width - min(SHINGLE, width) + 1
                found.append([{"words": hashes[i:i + width], "tokens": tokens[i:i + each_has]}
                              for i in range(n - width + 1)] if n else [])
            return [found]
        return each

    cut = with_columns(benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")),
                       "text", "windows array<struct<words:array<long>,tokens:array<long>>>", compute, keep_text=False)
    return (cut.select("item", F.explode("windows").alias("w"))
            .groupBy(F.col("w.words").alias("words"), F.col("w.tokens").alias("tokens"))
            .agg(F.collect_set("item").alias("items")))


def _corpus_counts(docs: DataFrame, text: str, windows: DataFrame, widths: list[int]) -> DataFrame:
    """How often each benchmark shingle (``token``) occurs in all documents.

    What the documents are checked against is a table of 2^22 flags, whatever the
    benchmark's size; the few other shingles that share a flag do no harm.
    """
    slots = (windows.select(F.explode("tokens").alias("token"))
             .select(F.shiftrightunsigned("token", 64 - _SLOT_BITS).cast("int").alias("slot")).distinct())
    flags = np.zeros(1 << _SLOT_BITS, bool)
    flags[[r.slot for r in slots.collect()]] = True
    shared = docs.sparkSession.sparkContext.broadcast(flags)

    def run(batches):
        flags = shared.value
        for batch in batches:
            texts = batch.column(0).cast(pa.large_string())
            for a, b in slices(texts):
                words = find_words(texts.slice(a, b - a), ALPHANUMERIC)
                found = [h[flags[_slots(h)]] for h in (words.shingles(n)[1] for n in widths)]
                token, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    return (docs.select(F.col(text).cast("string")).mapInArrow(run, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


class _Index:
    """Anchored windows, by anchor."""

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda r: r.anchor % (1 << 64))
        self.length = np.array([len(r.words) for r in rows])
        self.offset = np.array([r.offset for r in rows])
        self.words = np.zeros((len(rows), self.length.max()), np.int64)
        for i, r in enumerate(rows):
            self.words[i, :len(r.words)] = r.words
        self.words = self.words.view(np.uint64)
        self.items = [r["items"] for r in rows]
        keys = np.array([r.anchor for r in rows], np.int64).view(np.uint64)
        self.anchor, self.first, self.count = np.unique(keys, return_index=True, return_counts=True)
        self.flags = np.zeros(1 << _SLOT_BITS, bool)
        self.flags[_slots(self.anchor)] = True
        self.widths = sorted({min(SHINGLE, int(n)) for n in self.length})

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the windows that occur there."""
        starts, windows = [], []
        for width in self.widths:
            at, h = words.shingles(width)
            near = self.flags[_slots(h)]
            at, h = at[near], h[near]
            k = np.minimum(np.searchsorted(self.anchor, h), len(self.anchor) - 1)
            same = self.anchor[k] == h
            at, k = at[same], k[same]
            n = self.count[k]
            window = np.repeat(self.first[k] - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = np.repeat(at, n) - self.offset[window]
            end = start + self.length[window]
            fits = (start >= 0) & (end <= len(words.row)) & (np.minimum(self.length[window], SHINGLE) == width)
            start, end, window = start[fits], end[fits], window[fits]
            fits = words.row[start] == words.row[end - 1]
            start, window = start[fits], window[fits]
            for i in range(self.words.shape[1]):
                inside = i < self.length[window]
                fits = ~inside | (words.hash[np.minimum(start + i, len(words.hash) - 1)] == self.words[window, i])
                start, window = start[fits], window[fits]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _scan(index):
    """Per text: its number of words, the ranges of words that windows cover, and the items found."""
    def compute():
        own = index.value if index else None

        def each(texts: pa.Array, _):
            words = find_words(texts, ALPHANUMERIC)
            hits, items = [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
            if own and len(words.row):
                start, window = own.find(words)
                for row, w in np.unique(np.stack([words.row[start], window]), axis=1).T if len(start) else ():
                    items[row].update(own.items[w])
                change = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + own.length[window], -1)
                hit = np.flatnonzero(np.cumsum(change)[:-1])
                if len(hit):
                    new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(words.row[hit], prepend=-1) > 0))
                    before = np.cumsum(words.counts) - words.counts
                    for a, b in zip(hit[new], hit[np.append(new[1:], len(hit)) - 1]):
                        row = words.row[a]
                        hits[row].append({"start": a - before[row], "end": b + 1 - before[row]})
            return [words.counts, hits, [sorted(x) for x in items]]
        return each
    return compute


def _covered(hits: Column) -> Column:
    """The number of words in a sorted list of ranges that may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        hits, zero,
        lambda a, h: F.struct((a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], h["end"]).alias("upto")),
        lambda a: a["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, at_once: int = WINDOWS_AT_ONCE,
                       keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``hits``.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case.
    ``hits`` lists the ranges of words that lie in an occurrence of a window of
    ``window`` words of some item (an item of fewer words is one window), ``n_hit``
    counts these words, ``items`` names the items, sorted. Null or empty texts have
    no words and no hits; an item without words is never found; equal items are
    all named; repeated rows each get their result. Columns of ``docs`` with one of
    the new names are replaced.
    """
    windows = written(_windows(benchmark, item_id, item_text, window).withColumn("id", F.monotonically_increasing_id()),
                      "benchmark-windows")
    widths = sorted({min(SHINGLE, r[0]) for r in windows.select(F.size("words")).distinct().collect()})
    blocks = []
    if widths:
        tokens = windows.select("id", F.posexplode("tokens").alias("offset", "token"))
        rarest = (tokens.join(_corpus_counts(docs, text, windows, widths), "token", "left")
                  .groupBy("id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("a")))
        anchored = written(windows.join(rarest, "id").select(
            "words", "items", F.col("a.token").alias("anchor"), F.col("a.offset").alias("offset")), "benchmark-anchors")
        parts = -(-anchored.count() // at_once)
        for i in range(parts):
            rows = anchored.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == i).collect()
            if rows:
                blocks.append(docs.sparkSession.sparkContext.broadcast(_Index(rows)))
    found = docs
    last = max(len(blocks), 1) - 1
    for i, index in enumerate(blocks or [None]):
        found = with_columns(
            found, text, f"n_words long, __hits{i} array<struct<start:int,end:int>>, __items{i} array<string>",
            _scan(index), keep_text=keep_text or i < last)
    each = range(last + 1)
    return (found.withColumns({"hits": F.array_sort(F.flatten(F.array(*(f"__hits{i}" for i in each)))),
                               "items": F.array_sort(F.array_distinct(F.flatten(F.array(*(f"__items{i}" for i in each)))))})
            .withColumn("n_hit", _covered(F.col("hits")))
            .drop(*(f"__{x}{i}" for i in each for x in ("hits", "items"))))
