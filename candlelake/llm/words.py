"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 21
#: ASCII white space, which alone separates words.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (the splitmix64 finalizer)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class WordHasher:
    """64-bit polynomial hashes of the words of texts; ``lower`` takes A-Z as a-z."""

    def __init__(self, lower: bool = False, seed: int = 0):
        codes = np.arange(256)
        if lower:
            codes[65:91] += 32
        self.values = mix(codes.astype(_U) + _U(seed * 1000 + 1))
        self.values[_SPACE] = 0
        self.powers = np.ones(1, _U)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            base = np.full(n, _BASE, _U)
            base[0] = 1
            self.powers = np.multiply.accumulate(base)
            base[1:] = pow(_BASE, -1, 1 << 64)
            self.inverse = np.multiply.accumulate(base)

    def batches(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        """Word hashes of each text, for a few megabytes of texts at a time."""
        start, size, raw = 0, 0, [t.encode() for t in texts]
        for i, text in enumerate(raw):
            size += len(text)
            if size > _CHUNK or i == len(raw) - 1:
                yield self.hashes(raw[start : i + 1])
                start, size = i + 1, 0

    def hashes(self, texts: list[bytes]) -> list[np.ndarray]:
        buffer = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        self._grow(len(buffer) + 1)
        space = _SPACE[buffer]
        edges = np.flatnonzero(np.diff(space, prepend=True))  # words start and end by turns
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(self.values[buffer] * self.powers[: len(buffer)])])
        words = mix((sums[ends] - sums[starts]) * self.inverse[starts])
        limits = np.cumsum([len(t) + 1 for t in texts])
        return np.split(words, np.searchsorted(starts, limits[:-1]))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; none if there are fewer."""
    if len(words) < length:
        return words[:0]
    total = np.zeros(len(words) - length + 1, _U)
    factor = _BASE
    for i in range(length):
        total += words[i : i + len(total)] * _U(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(total)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted set of run hashes; fewer words than ``length`` form one run, no words none."""
    return np.unique(runs(words, min(length, len(words)))) if len(words) else words[:0]
