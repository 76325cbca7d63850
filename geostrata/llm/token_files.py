"""Corpora of token ids in compressed files that are decoded in parallel.

A file starts with ``RTOK``, the size of its header and the header: the frequency table
that all files of a corpus share. Blocks of about a million ids follow. Each is coded by
itself and starts with the sizes of its three parts, its number of ids and their CRC-32;
the parts are the table of documents (ids and lengths), the coder's states and its words.
The list of blocks that writing returns has the place of every block, so readers start at
any of them. Documents never span two blocks.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geostrata.llm.columns import slices, with_columns, written
from geostrata.llm.rans import LANES, Coder, scaled
from geostrata.llm.shared_files import random_access, create, stream

BLOCK = 1 << 20
END = 2
_MAGIC = b"RTOK"
_HEAD = "<5I"
_KNOWN_WORDS = 400_000


def _byte_letters() -> str:
    """The characters that stand for bytes 0 to 255 in byte-level vocabularies: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


_BYTE_LETTERS = _byte_letters()
#: Letters, then punctuation: two pieces that the tokenizer never joins.
_PLAIN = re.compile(r"([^\W\d_]*)([^\w\s']*)")


class WordTokenizer:
    """Ids of whole texts from a lower-case byte-level tokenizer whose tokens never cross white space.

    Each different word is encoded once for many texts and remembered while there is room.
    Plain words go straight to the tokenizer's model, all others through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.coded = [i.to_bytes(int(self.type[-1]), "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        if word.isascii():
            normal = word.lower()
        elif word.islower() and is_normalized("NFC", word):
            normal = word
        else:
            normal = self.normalizer.normalize_str(word)
        plain = _PLAIN.fullmatch(normal)
        if not plain or plain[1] and not plain[1].isalpha():
            return b"".join([self.coded[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        return b"".join([self.coded[t.id] for part in plain.groups() if part
                         for t in self.model.tokenize(part if part.isascii() and part.isprintable() else
                                                      part.encode().decode("latin-1").translate(_BYTE_LETTERS))])

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of each text (large strings without nulls) and ``end``, as bytes."""
        for space in "\n\t\r":
            texts = pc.replace_substring(texts, space, " ")
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        # marks after ASCII letters are tokens of their own, so both are looked up by themselves
        lower = pc.ascii_lower(words.dictionary)
        letters = pc.ascii_rtrim(lower, ".,;:!?")
        plain = pc.ascii_is_alpha(letters)
        parts = pa.concat_arrays([pc.if_else(plain, letters, words.dictionary),
                                  pc.if_else(plain, pc.ascii_ltrim(lower, ascii_lowercase), "")]).dictionary_encode()
        if len(self.known) + len(parts.dictionary) > _KNOWN_WORDS:
            self.known = {"": b""}
        coded = []
        for part in parts.dictionary.to_numpy(zero_copy_only=False):
            ids = self.known.get(part)
            if ids is None:
                ids = self.known[part] = self._word(part)
            coded.append(ids)
        width = int(self.type[-1])
        size = np.fromiter(map(len, coded), np.int64, len(coded)) // width
        part = parts.indices.to_numpy().reshape(2, -1)[:, words.indices.to_numpy()].T.ravel()
        start, size = (np.cumsum(size) - size)[part], size[part]
        until = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(until[-1]) + np.repeat(start - until[:-1], size)
        ends = until[2 * np.cumsum(lists.value_lengths().to_numpy())]
        ids = np.insert(np.frombuffer(b"".join(coded), self.type)[at], ends, end)
        cut = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * width
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cut.astype(np.int64)), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """Kept by the worker from task to task, with the words that it knows."""
    return WordTokenizer(definition)


def _tokenise(docs: DataFrame, definition: str, key: str, text: str, end: int) -> DataFrame:
    """``key`` and ``ids`` of every text, as 16 bits each where the vocabulary allows it, else 32."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def compute():
        words = _tokenizer(shared.value)
        return lambda texts, _: [words.encode(pc.fill_null(texts, ""), end)]

    return with_columns(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "text",
                        "ids binary", compute, keep_text=False)


def _frequencies(coded: DataFrame, kind: str) -> np.ndarray:
    """Counts of all ids in the whole corpus; as many numbers as the vocabulary has tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                ids = b"".join(batch.column(0).slice(a, b - a).to_pylist())
                own = np.bincount(np.frombuffer(ids, kind), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = coded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def _block(coder: Coder, keys: list, ids: list[np.ndarray]) -> bytes:
    data = np.concatenate(ids).astype("<u4")
    state, words = coder.encode(data)
    there = np.array([k is not None for k in keys])
    docs = zlib.compress(np.array([k or 0 for k in keys], "<i8").tobytes() + np.array([len(x) for x in ids], "<u4").tobytes()
                         + there.tobytes(), 1)
    head = struct.pack(_HEAD, len(docs), len(words), len(keys), len(data), zlib.crc32(data))
    return head + docs + state.astype("<u8").tobytes() + words.astype("<u4").tobytes()


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, key: str = "doc_id", text: str = "text",
                 end: int = END) -> DataFrame:
    """Writes the token ids of all texts below ``folder`` in ascending order of ``key``, a null key first.

    Id ``end`` follows each text; a null text is empty. Returns a row per block: ``part``
    (files in order), ``path``, ``at`` (the block's place in the file), ``start`` (ids before
    it in the file) and ``tokens``. Files that it does not name are left by tasks that ran
    twice. Rows with one key stay together, each by itself.
    """
    with stream(tokenizer_path) as f:
        definition = f.read().decode()
    kind = WordTokenizer(definition).type
    coded = written(_tokenise(docs, definition, key, text, end), "token-ids")
    freq = scaled(_frequencies(coded, kind))
    shared = coded.sparkSession.sparkContext.broadcast(freq)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(shared.value), TaskContext.get().partitionId()
        header = zlib.compress(shared.value.astype("<u4").tobytes())
        path, f = f"{folder}/{part:06d}-{uuid.uuid4().hex}.rtok", None
        keys, ids, size, at, start, blocks = [], [], 0, 8 + len(header), 0, []

        def flush() -> None:
            nonlocal keys, ids, size, at, start
            block = _block(coder, keys, ids)
            f.write(block)
            blocks.append({"part": part, "path": path, "at": at, "start": start, "tokens": size})
            keys, ids, size, at, start = [], [], 0, at + len(block), start + size

        for batch in batches:
            f = f or create(path)
            if not start and not keys:
                f.write(_MAGIC + struct.pack("<I", len(header)) + header)
            for key, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(np.frombuffer(one.as_buffer(), kind))
                size += len(ids[-1])
                if size >= BLOCK:
                    flush()
        if f:
            if keys:
                flush()
            f.close()
            yield pa.RecordBatch.from_pylist(blocks, schema=pa.schema(
                [("part", pa.int32()), ("path", pa.string()), ("at", pa.int64()), ("start", pa.int64()), ("tokens", pa.int64())]))

    ordered = coded.select("key", "ids").repartitionByRange("key").sortWithinPartitions("key")
    return written(ordered.mapInArrow(run, "part int, path string, at long, start long, tokens long"), "token-blocks")


@lru_cache(maxsize=2)
def _coder(header: bytes) -> Coder:
    return Coder(np.frombuffer(zlib.decompress(header), "<u4").astype(np.int64))


def read_tokens(blocks: DataFrame) -> DataFrame:
    """The documents of the listed blocks: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    Every block is decoded by itself; one that fails its checksum raises an error.
    """
    files = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))  # a row per file
    listed = blocks.join(bases, "part").select("path", "at", (F.col("start") + F.col("base")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with random_access(row["path"]) as f:
                    magic, size = struct.unpack("<4sI", f.read(8))
                    if magic != _MAGIC:
                        raise ValueError(f"{row['path']} is no token file")
                    coder = _coder(f.read(size))
                    f.seek(row["at"])
                    docs, words, n, tokens, checksum = struct.unpack(_HEAD, f.read(struct.calcsize(_HEAD)))
                    table = zlib.decompress(f.read(docs))
                    state, words = np.frombuffer(f.read(8 * LANES), "<u8"), np.frombuffer(f.read(4 * words), "<u4")
                data = coder.decode(state, words, tokens).astype("<u4").tobytes()
                if zlib.crc32(data) != checksum:
                    raise ValueError(f"a block of {row['path']} is damaged")
                length = np.frombuffer(table, "<u4", n, 8 * n).astype(np.int64)
                ends = np.cumsum(length)
                keys = pa.array(np.frombuffer(table, "<i8", n), mask=~np.frombuffer(table, bool, n, 12 * n))
                ids = pa.Array.from_buffers(pa.large_binary(), n, [
                    None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([keys, pa.array(row["start"] + ends - length), ids], ["key", "start", "ids"])

    # the list is short and its blocks are large, so the number of tasks is given
    tasks = max(blocks.sparkSession.sparkContext.defaultParallelism, bases.count())
    return listed.repartition(tasks, "path", "at").mapInArrow(run, "key long, start long, ids binary")
