"""Languages told apart by prediction by partial matching.

For each language, a tree of byte contexts up to three bytes long holds how often each
byte followed. A byte's code length comes from the longest context in which it was seen;
each longer context that lacks it costs an escape, whose probability is the number of
different bytes seen there over that number plus all bytes seen. The language under which
a text is shortest wins. The statistics are frozen: scoring never changes them.

All contexts of a byte end with its predecessor, so a language's tree can be cut by that
byte. Trees too large to be held together are scored part by part, and the costs added.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import slices, with_columns, written

ORDER = 3
LEAVES = 1_000_000
_BLOCK = 1 << 20
_FLUSH = 1 << 21


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row, the byte below its three predecessors as one number) over all bytes.

    Predecessors before a text's start count as zero bytes.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    before = []
    for k in range(1, ORDER + 1):
        own = np.zeros(len(data), np.uint8)
        own[k:] = data[:-k]
        for i in range(k):
            at = offsets[:-1] + i
            own[at[at < offsets[1:]]] = 0
        before.append(own)
    for a in range(0, len(data), _BLOCK):
        key = data[a:a + _BLOCK].astype(np.uint32)
        for k, own in enumerate(before, 1):
            key |= own[a:a + _BLOCK].astype(np.uint32) << np.uint32(8 * k)
        yield np.searchsorted(offsets, np.arange(a, a + len(key)), side="right") - 1, key


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, weights=np.concatenate(counts), minlength=len(key)).astype(np.int64)


class ContextTree:
    """Code lengths in nats, from the counts of bytes after contexts of ORDER bytes.

    ``last`` tells for each byte whether the tree holds the contexts that end with it;
    ``single`` counts the language's bytes after any context.
    """

    def __init__(self, key: np.ndarray, count: np.ndarray, last: np.ndarray, single: np.ndarray):
        self.levels, self.last = [], last
        for order in range(ORDER, -1, -1):
            key = key & np.uint32((1 << 8 * (order + 1)) - 1)
            key, count = _merged([key], [count])
            if order == 0:
                key = np.flatnonzero(single).astype(np.uint32)
                count = single[key]
            context, at = np.unique(key >> np.uint32(8), return_inverse=True)
            kinds, total = np.bincount(at), np.bincount(at, weights=count)
            self.levels.append((key, -np.log(count / (total + kinds)[at]), context, -np.log(kinds / (total + kinds))))

    def cost(self, key: np.ndarray) -> np.ndarray:
        """The code length of the last byte of each key, or 0 where another part of the tree has it."""
        out, left = np.zeros(len(key)), np.flatnonzero(self.last[key >> np.uint32(8) & np.uint32(255)])
        for order, (seen, cost, context, escape) in zip(range(ORDER, -1, -1), self.levels):
            own = key[left] & np.uint32((1 << 8 * (order + 1)) - 1)
            if not len(seen):
                continue
            at = np.minimum(np.searchsorted(seen, own), len(seen) - 1)
            hit = seen[at] == own
            out[left[hit]] += cost[at[hit]]
            left, own = left[~hit], own[~hit] >> np.uint32(8)
            at = np.minimum(np.searchsorted(context, own), len(context) - 1)
            out[left] += np.where(context[at] == own, escape[at], 0)
        out[left] += np.log(256)
        return out


class Contexts(NamedTuple):
    """What followed which context in each language: ``counts`` has the columns lang, key and n."""

    counts: DataFrame
    names: list[str]
    single: np.ndarray  # by language and byte
    part: np.ndarray  # by language and last byte of the context

    def trees(self, part: int) -> list[tuple[int, ContextTree]]:
        """The trees of one part with their languages' places in ``names``."""
        wanted = [(i, np.flatnonzero(own)) for i, own in enumerate(self.part == part) if own.any()]
        if not wanted:
            return []
        held = reduce(Column.__or__, ((F.col("lang") == self.names[i]) & _last().between(int(own[0]), int(own[-1])) for i, own in wanted))
        found = dict(list(self.counts.where(held).toPandas().groupby("lang")))
        none = pd.DataFrame({"key": [], "n": []}, dtype=np.int64)
        own = [(i, found.get(self.names[i], none)) for i, _ in wanted]
        return [(i, ContextTree(rows["key"].to_numpy().astype(np.uint32), rows["n"].to_numpy(), self.part[i] == part, self.single[i]))
                for i, rows in own]


def _last() -> Column:
    return F.shiftright("key", 8).bitwiseAND(255)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", leaves: int = LEAVES) -> Contexts:
    """The contexts of each value of ``lang`` from all rows where it is not null.

    All bytes of all texts are counted, and all counts are kept. Parts hold about
    ``leaves`` of them, so that every task can hold a part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[list, list]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for name, (keys, counts) in found.items():
                key, count = _merged(keys, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.DictionaryArray.from_arrays(np.zeros(len(key), np.int32), [name]).cast(pa.string()),
                     pa.array(key.astype(np.int64)), pa.array(count)], ["lang", "key", "n"])
            found.clear()

        for batch in batches:
            for name in batch.column(0).unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column(0), name)).column(1).cast(pa.large_string())
                for a, b in slices(texts):
                    for _, key in _grams(texts.slice(a, b - a)):
                        keys, counts = found.setdefault(name, ([], []))
                        for kept, new in zip((keys, counts), np.unique(key, return_counts=True)):
                            kept.append(new)
                        if sum(map(len, keys)) > _FLUSH // 4:
                            key, count = _merged(keys, counts)
                            found[name] = [key], [count]
            if sum(len(k) for keys, _ in found.values() for k in keys) > _FLUSH:
                yield from rows()
        yield from rows()

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = written(known.select(F.col(lang).cast("string"), F.lower(text)).mapInArrow(run, "lang string, key long, n long")
                     .groupBy("lang", "key").agg(F.sum("n").alias("n")), "language-contexts")
    singles = counts.groupBy("lang", F.col("key").bitwiseAND(255).alias("byte")).agg(F.sum("n").alias("n")).collect()
    names = sorted({r.lang for r in singles})
    place = {name: i for i, name in enumerate(names)}
    single, size = np.zeros((2, len(names), 256), np.int64)
    for r in singles:
        single[place[r.lang], r.byte] = r.n
    for r in counts.groupBy("lang", _last().alias("byte")).agg(F.count("*").alias("n")).collect():
        size[place[r.lang], r.byte] = r.n
    return Contexts(counts, names, single, ((size.cumsum() - size.ravel()) // leaves).reshape(size.shape))


def _costs(docs: DataFrame, contexts: Contexts, part: int) -> DataFrame:
    """``docs`` with the code lengths of ``__lower`` by language in ``__cost`` instead, as far as the part has them."""
    shared, width = docs.sparkSession.sparkContext.broadcast(contexts.trees(part)), len(contexts.names)

    def compute():
        def each(texts: pa.Array, _):
            total = np.zeros((len(texts), width))
            for row, key in _grams(texts) if width else ():
                key, at = np.unique(key, return_inverse=True)
                first = np.flatnonzero(np.diff(row, prepend=-1))
                for i, tree in shared.value:
                    total[row[first], i] += np.add.reduceat(tree.cost(key)[at], first)
            return [list(total)]
        return each

    return with_columns(docs, "__lower", "__cost array<double>", compute, keep_text=False)


def identify(docs: DataFrame, contexts: Contexts, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the winner if all languages were as likely.

    Upper and lower case count alike. A text that is null or has no letter is ``und`` with
    score 0, as is every text if no language is known. Columns with these names are replaced.
    """
    lower = docs.withColumn("__lower", F.lower(F.col(text).cast("string"))).withColumn("__letters", F.col("__lower").rlike(r"\p{L}"))
    parts = np.unique(contexts.part).tolist() or [0]
    if len(parts) == 1:
        found = _costs(lower, contexts, parts[0])
    else:  # each part's costs are written before the next part is loaded
        lower = written(lower.withColumn("__row", F.monotonically_increasing_id()), "language-texts")
        costs = [written(_costs(lower.select("__row", "__lower"), contexts, part), "language-costs") for part in parts]
        total = F.array(*(F.sum(F.col("__cost")[i]) for i in range(len(contexts.names))))
        found = lower.drop("__lower").join(reduce(DataFrame.union, costs).groupBy("__row").agg(total.alias("__cost")), "__row").drop("__row")
    least = F.array_min("__cost")
    names = F.array(*map(F.lit, contexts.names)).cast("array<string>")
    share = 1 / F.aggregate("__cost", F.lit(0.0), lambda total, cost: total + F.exp(F.greatest(least - cost, F.lit(-700.0))))
    known = F.coalesce(F.col("__letters"), F.lit(False)) & least.isNotNull()
    out = (found.withColumns({"lang_pred": F.when(known, F.element_at(names, F.array_position("__cost", least).cast("int"))).otherwise("und"),
                              "score": F.when(known, share).otherwise(0.0)}).drop("__letters", "__cost"))
    return out if keep_text else out.drop(text)
