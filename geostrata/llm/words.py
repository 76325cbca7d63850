"""Words of many texts at once: their places and 64-bit hashes as NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_BLOCK = 1 << 20


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte 0 where it separates words, else the byte in lower case (A-Z only) plus 1."""
    folded = np.arange(1, 257, dtype=np.uint16)
    folded[65:91] += 32
    folded[list(separators)] = 0
    return folded


#: Letters, digits and everything beyond ASCII make words.
ALPHANUMERIC = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: White space separates words, punctuation belongs to them.
SPACED = byte_classes(b" \t\n\x0b\x0c\r")


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, U), np.full(n, pow(BASE, -1, 1 << 64), U)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U), np.cumprod(down, dtype=U)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits; one to one."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


@dataclass
class Words:
    """Of each word: the row of its text, its hash, and its bytes ``data[start:end]``."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    rows: int

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that begin ``n`` consecutive words of one text, and the hashes of these."""
        if len(self.hash) < n:
            return np.empty(0, np.int64), np.empty(0, U)
        last = len(self.hash) - n + 1
        h = np.full(last, n, U)
        for k in range(n):
            h = mix(h * U(BASE) + self.hash[k : k + last])
        at = np.flatnonzero(self.row[:last] == self.row[n - 1 :])
        return at, h[at]


def find_words(texts: pa.Array, classes: np.ndarray) -> Words:
    """The words of ``texts`` (large strings); a null has none."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    folded = classes[data]
    inside = folded > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words end with their text
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    if texts.null_count:
        there = texts.is_valid().to_numpy(zero_copy_only=False)[row]
        start, end, row = start[there], end[there], row[there]
    hashes, i = np.empty(len(start), U), 0
    while i < len(start):  # in blocks of whole words
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, side="right")))
        a, b = start[i], end[j - 1]
        up, down = _powers(_BLOCK if b - a <= _BLOCK else int(b - a))
        total = np.zeros(b - a + 1, U)
        np.cumsum(folded[a:b].astype(U) * up[: b - a], out=total[1:])
        hashes[i:j] = (total[end[i:j] - a] - total[start[i:j] - a]) * down[start[i:j] - a]
        i = j
    return Words(row, mix(hashes + U(1)), start, end, data, len(texts))
