"""Hashes of words and of runs of words, computed on whole texts with NumPy."""

from __future__ import annotations

import numpy as np

#: Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: A-Z to a-z, all else to itself; one is added so that no byte counts as nothing.
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and its inverse, as many as the longest text so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def prefix_sums(text: bytes) -> np.ndarray:
    """Sums from which :func:`run_hashes` gets the hash of any run of bytes."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _Powers.of(len(data))[0], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes, by its start."""
    return mix((sums[width:] - sums[:-width]) * _Powers.of(len(sums) - width)[1])


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, A-Z taken as a-z, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[data]
    turns = np.flatnonzero(np.diff(inside))
    starts, ends = turns[::2], turns[1::2]
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter."""
    found = word_hashes(text)
    if not len(found):
        return found
    width = min(words, len(found))
    total = np.zeros(len(found) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + found[k : k + len(total)]
    return np.unique(mix(total + np.uint64(width)))
