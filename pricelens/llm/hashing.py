"""Vectorised 64-bit hashes of words and byte strings, the same in every task."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: A fixed random value for every byte, and the same with A-Z read as a-z.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    inverse = pow(BASE, -1, 1 << 64)
    steps = np.full((2, n), [[BASE], [inverse]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of each stretch ``data[start:end]``, from one running sum over all of it."""
    up, down = _powers(max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) and each word's text number.

    ``fold_case`` reads A-Z as a-z.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13)))])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return span_hashes(data, starts, ends, LOWER_VALUES if fold_case else BYTE_VALUES), np.searchsorted(begins, starts, "right") - 1


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes.

    A text with fewer words has its whole sequence as one shingle, one without
    words has none.
    """
    hashes, owner = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)
    multiplier = np.uint64(0xD6E8FEB86659FD93)

    def joined(h: np.ndarray) -> np.ndarray:
        total = np.zeros(len(h[0]), np.uint64)
        for part in h:
            total = total * multiplier + part
        return mix(total + np.uint64(len(h)))

    n = max(0, len(hashes) - words + 1)
    shingles = joined([hashes[i:n + i] for i in range(words)])
    sets = []
    for count, end in zip(counts.tolist(), ends.tolist()):
        own = shingles[end - count:end - words + 1] if count >= words else (
            joined([hashes[i:i + 1] for i in range(end - count, end)]) if count else shingles[:0])
        sets.append(np.unique(own))
    return sets
