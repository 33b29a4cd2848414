"""Hashes of the words and shingles of many texts at once, as numpy arrays.

Words are runs of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``; A-Z count as lower case. All hashes are 64 bits wide
and depend on the text alone, so every task and every run agrees on them.
"""

from __future__ import annotations

import numpy as np

from vidlake.llm.shipping import ship_by_value, slices

# Bytes of text hashed at once; the working arrays take about 40 times as much.
SLICE_BYTES = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers of the numbered stream."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)) | np.uint64(1)


class WordHasher:
    """Hashes words by differences of one running polynomial over a slice's bytes."""

    def __init__(self) -> None:
        byte = np.arange(256)
        self.space = np.isin(byte, [32, 9, 10, 11, 12, 13])
        lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        self.codes = seeds(256, 1)[lower]
        self.base = 0x9E3779B97F4A7C15
        self.inverse = pow(self.base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def runs(self, encoded: list[bytes]) -> tuple[np.ndarray, ...]:
        """Bytes, running sums, first and last byte of each word, and each text's bounds among the words."""
        data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
        self._powers(len(data) + 1)
        space = self.space[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        first, last = edges[::2], edges[1::2]
        running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=running[1:])
        starts = np.cumsum([1] + [len(text) + 1 for text in encoded])
        return data, running, first, last, np.searchsorted(first, starts)

    def words(self, encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the bounds of each text's words among them."""
        _, running, first, last, bounds = self.runs(encoded)
        return mix((running[last] - running[first]) * self.down[first]), bounds


def shingle_sets(texts: list[str | None], width: int, hasher: WordHasher):
    """For each text in turn, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or a null, has none.
    """
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    factors = seeds(width, 2)
    for start, end in slices([len(text) for text in encoded], SLICE_BYTES):
        words, bounds = hasher.words(encoded[start:end])
        runs = max(0, len(words) - width + 1)
        rolling = np.zeros(runs, np.uint64)
        for i in range(width):
            rolling += words[i:i + runs] * factors[i]
        rolling = mix(rolling)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(rolling[a:b - width + 1])
            elif b > a:
                short = words[a:b] * factors[:b - a]
                yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


ship_by_value(__name__)
