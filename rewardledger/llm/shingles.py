"""Hashes of words and word shingles of whole texts, computed on arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random number for each byte, and an odd base with its inverse modulo 2 ** 64.
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are joined up to about this many bytes.
CHUNK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of the words of texts; ``lower`` folds A to Z.

    A word is a run of bytes other than space and 9 to 13, so its hash depends on its UTF-8 bytes alone. With
    ``plain``, ASCII marks and control characters part words as well.
    """

    def __init__(self, lower: bool, plain: bool = False):
        self.codes = CODES[LOWER] if lower else CODES
        self.spaces = SPACES.copy()
        if plain:
            self.spaces[[b for b in range(128) if not chr(b).isalnum()]] = True
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """One array of word hashes for each text, in order."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text) + 1
            if size > CHUNK:
                yield from self.chunk(held)
                held, size = [], 0
        yield from self.chunk(held)

    def chunk(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        if len(raw) > len(self.up):
            self.up, self.down = powers(BASE, len(raw)), powers(INVERSE, len(raw))
        space = self.spaces[raw]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edge[::2], edge[1::2]
        sums = np.cumsum(self.codes[raw] * self.up[: len(raw)])
        words = mix((sums[ends - 1] - sums[starts - 1]) * self.down[starts])
        at = np.cumsum([0, *(len(t) + 1 for t in texts)])
        yield from np.split(words, np.searchsorted(starts, at[1:-1])) if texts else ()


def word_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the whole sequence if it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)]) * np.uint64(2 * k + 3)
    return out
