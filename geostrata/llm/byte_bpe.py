"""Byte-level BPE of texts of any length, encoded and decoded up a tree.

Encoding is a monoid: two neighbouring pieces of text, each with its token ids, join
into one piece with its ids. Only tokens next to the seam can change. They are encoded
anew over a window that grows in both directions up to a place where a character that
is not white space meets a space: the split pattern always parts the text there and
never looks across, so every token outside the window stays.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from geostrata.llm.columns import with_columns
from geostrata.llm.shared_files import stream

#: The pattern that the published vocabulary is split by.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 16_384


class TreeCodec:
    """Encodes and decodes by halves; leaves have at most ``leaf`` characters or ids."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.leaf = leaf
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.size[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return np.array(self.bpe.encode_ordinary(text[start:end]), np.uint32)
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a = text.rfind(" ", start + 1, middle + 1)
        while a > start and text[a - 1].isspace():
            a = text.rfind(" ", start + 1, a)
        b = text.find(" ", middle, end)
        while b > start and text[b - 1].isspace():
            b = text.find(" ", b + 1, end)
        a, b = (a if a > start else start), (b if b > start else end)
        return np.concatenate([
            left[:self._tokens_in(left, text[start:a])],
            self._window(text[a:b]),
            right[len(right) - self._tokens_in(right[::-1], text[b:end]):],
        ])

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up ``text``."""
        return int(np.searchsorted(np.cumsum(self.size[ids]), len(text.encode()), side="right"))

    def _window(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return np.array(self.bpe.encode_ordinary(text), np.uint32)
        # a stretch without any such place: matches are split here, as the library's own matcher can overflow
        pieces = (self.bpe._encode_single_piece(m[0]) for m in regex.finditer(SPLIT, text))
        return np.fromiter((i for piece in pieces for i in piece), np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base 64 and its rank a line."""
    with stream(path) as f:
        lines = f.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


def encode_texts(docs: DataFrame, ranks_path: str | None = None, text: str = "text", decode: bool = False,
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text`` as little-endian unsigned 32-bit integers.

    With ``decode`` also ``decoded``: the bytes that these ids stand for, read back from
    them. Null and empty texts have no ids. Each row is encoded by itself, so repeated
    rows have equal ids. The new columns replace columns of the same names.
    ``ranks_path`` must be readable on all executors; by default it is the vocabulary
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def compute():
        codec = TreeCodec(read_ranks(path))

        def each(texts: pa.Array, _):
            ids = [codec.encode(t) for t in pc.fill_null(texts, "").to_pylist()]
            packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            return [packed, [codec.decode(x) for x in ids]] if decode else [packed]
        return each

    return with_columns(docs, text, "ids binary, decoded binary" if decode else "ids binary", compute, keep_text)
