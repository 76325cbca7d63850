"""Range asymmetric numeral systems with static frequencies, many lanes at a time.

Symbol ``i`` of a block belongs to lane ``i mod LANES``. All lanes take a step at once as
NumPy arrays and share one stream of 32-bit words: the decoder reads words in the order
of steps and lanes, and the encoder, which runs backwards, writes them for that order.
"""

from __future__ import annotations

import numpy as np

SCALE = 18  # frequencies add up to 2^18
LANES = 4096
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)
_SCALE = np.uint64(SCALE)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2^SCALE, in proportion to ``counts``; what occurs gets 1 at least."""
    total = 1 << SCALE
    seen = counts > 0
    if seen.sum() > total // 2:
        raise ValueError("too many different symbols")
    freq = np.where(seen, np.maximum(1, counts / max(counts.sum(), 1) * (total - seen.sum())), 0).astype(np.int64)
    if seen.any():
        freq[np.argmax(freq)] += total - freq.sum()
    return freq


class Coder:
    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.below = (np.cumsum(freq) - freq).astype(np.uint64)
        # by slot, a state's last SCALE bits: its symbol, that symbol's frequency, and the slot's place in its range
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
        self.slot_freq = np.repeat(self.freq, freq)
        self.slot_place = np.arange(len(self.symbol), dtype=np.uint64) - np.repeat(self.below, freq)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lanes' last states and the words."""
        state, words = np.full(LANES, _LOW), []
        for start in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
            own = symbols[start:start + LANES]
            x, f = state[:len(own)], self.freq[own]
            full = x >= f << np.uint64(63 - SCALE)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _32, x)
            q = x // f
            state[:len(own)] = (q << _SCALE) + (x - q * f) + self.below[own]
        return state, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        out, at = np.empty(n, np.uint32), 0
        state, words = state.copy(), words.astype(np.uint64)
        for start in range(0, n, LANES):
            x = state[:min(LANES, n - start)]
            slot = (x & np.uint64((1 << SCALE) - 1)).view(np.int64)
            np.take(self.symbol, slot, out=out[start:start + LANES], mode="clip")
            x = self.slot_freq.take(slot) * (x >> _SCALE) + self.slot_place.take(slot)
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << _32 | words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        if at != len(words) or (state != _LOW).any():
            raise ValueError("the block is damaged")
        return out
