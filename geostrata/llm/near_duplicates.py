"""Near duplicates by an exact Jaccard join of word n-grams with grouped prefixes.

Two sets can only be similar enough if they share one of their first shingles, the
prefix, in any order that holds for all sets; rare shingles come first here. Documents
with equal prefixes and equal sizes form one group. The steps are

1. count shingles over all documents, in a table of fixed size;
2. find each document's prefix, and merge documents with equal sets into one class and
   classes with equal prefixes and sizes into groups;
3. list the groups under each shingle of their prefixes, and drop pairs of groups by size,
   position and difference; expand the rest and compare their members.

The third step runs twice. First it takes only the nearest of the smaller groups for each
group, which joins most of a large family of copies through few pairs. Then it takes every
pair that may still link two components, so none is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import slices, with_columns, written
from geostrata.llm.components import components
from geostrata.llm.words import SPACED, U, find_words, mix
from geostrata.operators.broadcast import broadcast_if_small

_SLOT_BITS = 22
_CHUNK = 1 << 16
_BITS = 512  # of a set's mask: for each, whether an odd number of shingles fell on it
_MASK = range(_BITS // 64)
_LONG, _WIDE = 1024, 4096  # sets with more shingles have a mask of so many bits too, as they fill the short one
LIST = 2048


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of all runs of ``size`` words; a text with fewer words is one run."""
    words = find_words(texts, SPACED)
    rows, hashes = [], []
    for k in range(1, size + 1):
        at, h = words.shingles(k)
        row = words.row[at]
        fits = slice(None) if k == size else words.counts[row] == k
        rows.append(row[fits])
        hashes.append(h[fits])
    return np.concatenate(rows), np.concatenate(hashes)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U(64 - _SLOT_BITS)).astype(np.int64)


def _levels(docs: DataFrame, size: int) -> np.ndarray:
    """The magnitude of each slot's number of shingles in all documents: 2^22 bytes, whatever their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            texts = batch.column(0).cast(pa.large_string())
            for a, b in slices(texts):
                slot, n = np.unique(_slots(_shingles(texts.slice(a, b - a), size)[1]), return_counts=True)
                total[slot] += n
        parts = [zlib.compress(part.tobytes(), 1) for part in total.reshape(-1, _CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        levels = [np.log2(np.maximum(x, 1)).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    parts = (docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
             .mapInArrow(add, "part int, levels binary").collect())
    levels = np.zeros((1 << _SLOT_BITS) // _CHUNK * _CHUNK, np.uint8).reshape(-1, _CHUNK)
    for r in parts:
        levels[r.part] = np.frombuffer(r.levels, np.uint8)
    return levels.ravel()


def _sets(texts: pa.Array, size: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Places at which the rows' sets begin and end, all their shingles (rare ones first), and digests of the sets."""
    row, h = _shingles(texts, size)
    order = np.lexsort((h, row) if levels is None else (h, levels[_slots(h)], row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    row, h = row[new], h[new]
    cut = np.searchsorted(row, np.arange(len(texts) + 1))
    digest = np.zeros((len(texts), 2), U)
    there = cut[1:] > cut[:-1]
    if len(h):
        for i, salt in enumerate((U(0x5851F42D4C957F2D), U(0x14057B7EF767814F))):
            digest[there, i] = np.add.reduceat(mix(mix(h ^ salt) + salt), cut[:-1][there])
    return cut, h, pa.array([d.tobytes() for d in digest], pa.binary())


def _lists(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[at].view(np.int64)))


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: the set's size ``n``, ``digest``, ``prefix`` and mask, and the ``group`` of its prefix and size."""
    shared = docs.sparkSession.sparkContext.broadcast(_levels(docs, size))

    def compute():
        def each(texts: pa.Array, _):
            cut, h, digest = _sets(texts, size, shared.value)
            n = np.diff(cut)
            row = np.repeat(np.arange(len(texts)), n)
            odd = np.bincount(row * _BITS + (h & U(_BITS - 1)).astype(np.int64), minlength=len(texts) * _BITS) & 1
            mask = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(texts), -1)
            prefix = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            long = n > _LONG
            at = (np.cumsum(long) - 1)[row[long[row]]]
            odd = np.bincount(at * _WIDE + (h[long[row]] >> U(20) & U(_WIDE - 1)).astype(np.int64), minlength=long.sum() * _WIDE) & 1
            wide = np.full(len(texts), None)
            wide[long] = [w.tobytes() for w in np.packbits(odd.astype(np.uint8)).reshape(-1, _WIDE // 8)]
            return [n, digest, _lists(h, cut[:-1], prefix), pa.array(wide, pa.binary()), *mask.T]
        return each

    schema = "n long, digest binary, prefix array<long>, wide binary, " + ", ".join(f"m{i} long" for i in _MASK)
    return with_columns(docs, "text", schema, compute, keep_text=False).withColumn("group", F.xxhash64("n", "prefix"))


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of their tokens, but for those whose token no neighbour has.

    The first and last row of a batch stay, as their neighbours can't be seen.
    """
    for batch in batches:
        if batch.num_rows:
            token = batch.column("token").to_numpy()
            same = token[1:] == token[:-1]
            yield batch.filter(pa.array(np.concatenate([[True], same]) | np.concatenate([same, [True]])))


def _near(percent: int):
    """Pairs without those whose wide masks, where both have one, differ too much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.filter(pc.and_(batch.column("wa").is_valid(), batch.column("wb").is_valid()))
            one, other = (np.frombuffer(b"".join(both.column(c).to_pylist()), U).reshape(-1, _WIDE // 64) for c in ("wa", "wb"))
            differ = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (both.column("na").to_numpy() + both.column("nb").to_numpy()) * (100 - percent)
            rest = batch.filter(pc.or_(batch.column("wa").is_null(), batch.column("wb").is_null()))
            for rows in (both.filter(pa.array(near)), rest):
                yield rows.select(["a", "b"])

    return run


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs of classes (``a``, ``b``) whose sets are similar enough.

    The sets are taken anew from one text of each class that occurs in a pair, so they
    need not be kept for all documents.
    """
    pairs = written(pairs, "pairs")
    ends = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    masks = written(classes.where("wide is not null").select("id", "n", "wide").join(ends, "id", "semi"), "wide-masks")
    one, other = (masks.toDF(x, f"n{x}", f"w{x}") for x in "ab")
    pairs = written(pairs.join(one, "a", "left").join(other, "b", "left").mapInArrow(_near(percent), "a long, b long"), "near-pairs")
    sought = written(classes.select("id", "digest", "n", "least").join(
        broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "id", "semi"), "sought")
    keys = broadcast_if_small(sought.select("least").distinct())

    def compute():
        def each(texts: pa.Array, _):
            cut, h, digest = _sets(texts, words)
            return [digest, np.diff(cut), _lists(h, cut[:-1], np.diff(cut))]
        return each

    sets = with_columns(docs.join(keys, docs["key"].eqNullSafe(F.col("least")), "semi"), "text",
                        "digest binary, n long, shingles array<long>", compute, keep_text=False)
    # a repeated key may bring a set twice, which only repeats a link
    sets = written(sets.join(broadcast_if_small(sought.drop("least")), ["digest", "n"]).select("id", "shingles"), "sets")
    one, other = (sets.toDF(x, f"s{x}") for x in "ab")
    common = F.size(F.array_intersect("sa", "sb")).cast("long")
    return written(pairs.join(one, "a").join(other, "b")
                   .where(common * (100 + percent) >= (F.size("sa") + F.size("sb")) * percent).select("a", "b"), "similar")


def _pairs_of_lists(percent: int, nearest: bool):
    """Pairs of groups in one part of a token's list that may have similar members in different components.

    With ``nearest``, only the pair of least difference for each group and the groups before it.
    """

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        of = {c: rows[c].to_numpy() for c in rows.column_names}
        low, high = (np.stack([of[f"{x}{i}"] for i in _MASK], axis=1) for x in ("low", "high"))
        found = [np.empty((3, 0), np.int64)]
        best = np.full((2, len(rows)), _BITS + 1)
        i, distance = np.arange(len(rows)), 1
        while len(i):
            i = i[i + distance < len(rows)]
            j = i + distance
            n, m = of["n"][i], of["n"][j]  # sorted, so a list has no similar sizes beyond the first that is too large
            near = (of["token"][i] == of["token"][j]) & (of["part"][i] == of["part"][j]) & (100 * n >= percent * m)
            i, j, n, m = i[near], j[near], n[near], m[near]
            left = np.minimum(n - of["pos"][i], m - of["pos"][j])
            fits = (left * (100 + percent) >= percent * (n + m)) & ((of["own"][i] != of["own"][j]) | of["inner"][i])
            fits &= (of["first"][i] != of["first"][j]) | (of["first"][i] != of["last"][i]) | (of["first"][j] != of["last"][j])
            a, b, most = i[fits], j[fits], (n + m)[fits] * (100 - percent)
            differ = np.bitwise_count(((low[a] & ~high[b]) | (low[b] & ~high[a])).view(U)).sum(axis=1, dtype=np.int64)
            fits = differ * (100 + percent) <= most
            if nearest:
                fits &= differ < best[0, b]
                best[:, b[fits]] = differ[fits], a[fits]
            else:
                found.append(np.stack([of["group"][a[fits]], of["group"][b[fits]], differ[fits]]))
            distance += 1
        b = np.flatnonzero(best[0] <= _BITS)
        found.append(np.stack([of["group"][best[1, b]], of["group"][b], best[0, b]]))
        return pa.RecordBatch.from_arrays(list(np.unique(np.concatenate(found, axis=1), axis=1)), ["ga", "gb", "differ"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
            token, part = rows["token"].to_numpy(), rows["part"].to_numpy()
            ends = np.flatnonzero((token[1:] != token[:-1]) | (part[1:] != part[:-1]))
            cut = int(ends[-1]) + 1 if len(ends) else 0  # the last list may go on in the next batch
            if cut:
                yield pairs(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest:
            yield pairs(rest)

    return run


def _candidates(shared: DataFrame, members: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs of classes in different components (``comp``) that may be similar: all, or one for each group."""
    groups = written(members.groupBy("group", "n").agg(
        F.min("comp").alias("first"), F.max("comp").alias("last"),
        *(F.expr(f"bit_and(m{i})").alias(f"low{i}") for i in _MASK), *(F.expr(f"bit_or(m{i})").alias(f"high{i}") for i in _MASK)),
        "groups")
    lists = (shared.join(groups.select("group", "n", "first", "last"), ["group", "n"]).groupBy("token")
             .agg(F.count("*").alias("size"), F.min("first").alias("first"), F.max("last").alias("last"))
             .where("size > 1 and first <> last").select("token", F.ceil(F.col("size") / LIST).alias("parts")))
    own = F.pmod(F.xxhash64("group"), "parts")
    dealt = (shared.join(lists, "token").join(groups, ["group", "n"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
             .withColumn("inner", F.col("own") == F.col("other")).drop("parts", "other"))
    near = (dealt.repartition("token", "part").sortWithinPartitions("token", "part", "n", "group")
            .mapInArrow(_pairs_of_lists(percent, nearest), "ga long, gb long, differ long"))
    if nearest:
        heads = members.groupBy("group").agg(F.min("id").alias("head"))
        near = near.groupBy("gb").agg(F.min(F.struct("differ", "ga"))["ga"].alias("ga"))
        return (near.join(heads.toDF("ga", "a"), "ga").join(heads.toDF("gb", "b"), "gb").select("a", "b")
                .union(members.join(heads, "group").where("id <> head").select("id", "head")))
    near = near.select("ga", "gb").distinct()
    within = groups.where("first <> last").select(F.col("group").alias("ga"), F.col("group").alias("gb"))
    one, other = (members.select(F.col("group").alias(f"g{x}"), F.col("id").alias(x), F.col("comp").alias(f"c{x}")) for x in "ab")
    return (near.union(within).join(one, "ga").join(other, "gb").where("ca <> cb")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    A row's set has its distinct runs of ``words`` words (parted by white space, A-Z in
    lower case); a text with fewer words is one run. Rows are linked if their sets have at
    least ``percent`` of 100 shingles of their union in common; ``component_id`` is the
    smallest key reachable by links. A text that is null or has no words has no shingles
    and is linked with nothing. Rows with a null key take part; their component has the
    smallest key that is not null, if any. Rows that repeat a key are rows of their own.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    signed = written(_signatures(plain, words, percent), "signatures")
    full = signed.where("n > 0")
    masks = [f"m{i}" for i in _MASK]
    classes = written(full.groupBy("digest", "n", "group", *masks).agg(F.min("key").alias("least"), F.first("wide").alias("wide"))
                      .withColumn("id", F.monotonically_increasing_id()), "classes")
    order = ["token", "n", "group"]
    shared = written(
        full.select("group", "n", "prefix").distinct().select("group", "n", F.posexplode("prefix").alias("pos", "token"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_shared_tokens, "group long, n long, pos int, token long"), "shared-tokens")

    alone = classes.withColumn("comp", F.col("id"))
    links = _links(_candidates(shared, alone, percent, nearest=True), classes, plain, words, percent)
    found = components(links)
    members = written(alone.drop("comp", "wide").join(found, F.col("id") == F.col("node"), "left")
                      .select("id", "group", "n", F.coalesce("root", "id").alias("comp"), *masks), "members")
    found = components(links.union(_links(_candidates(shared, members, percent), classes, plain, words, percent)))

    rooted = classes.join(found, classes["id"] == found["node"], "left").select(
        "digest", "n", "least", F.coalesce("root", "id").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = written(rooted.join(names, "root").select("digest", "n", "component_id"), "components")
    whole = signed.select("key", "n", "digest").join(named, ["digest", "n"], "left")
    return whole.select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest key.

    Rows that repeat a key stay or go together, and rows without a key stay.
    """
    found = near_duplicates(docs, key, text, words, percent)
    gone = written(found.where(F.col("component_id") < F.col(key)).select(key).distinct(), "copies")
    return docs.join(broadcast_if_small(gone), key, "left_anti").select(docs.columns)
