"""64-bit hashes of every word of many texts at once, with numpy."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True


@functools.lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBuffer:
    """UTF-8 texts laid end to end, each followed by a line feed, with a hash for any stretch of bytes."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self.ends = np.cumsum([len(x) + 1 for x in texts])
        # One size of table serves all blocks of usual length.
        power, self._inverse = powers(1 << max(19, int(len(self.data) - 1).bit_length()))
        self._prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[:len(self.data)], out=self._prefix[1:])

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``first`` up to ``last``: equal bytes have equal hashes."""
        return mixed((self._prefix[last] - self._prefix[first]) * self._inverse[first])

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte."""
        return np.searchsorted(self.ends, at)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte (exclusive) of every word, in order."""
        in_word = ~IS_SPACE[self.data]
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return edges[::2], edges[1::2]
