"""Hashes of words and word shingles, computed over whole texts with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, with A-Z in lower case. Hashes are 64 bits wide and the same on every
executor.
"""

from __future__ import annotations

import numpy as np

_SEPARATORS = [9, 10, 11, 12, 13, 32]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[_SEPARATORS] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = ~np.isin(np.arange(256), _SEPARATORS)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 2**64))
_powers: dict[bool, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of an odd constant, or of its inverse, modulo 2**64."""
    if n > len(_powers.get(inverse, ())):
        _powers[inverse] = np.multiply.accumulate(np.full(max(256, 2 * n), _UNSTEP if inverse else _STEP))
    return _powers[inverse][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which words begin."""
    inside = _IS_WORD[data]
    inside[1:] &= ~_IS_WORD[data[:-1]]
    return np.flatnonzero(inside)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order; none for a null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts = word_starts(data) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    data, starts = data[starts[0]:], starts - starts[0]
    within = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return mixed(np.add.reduceat(_VALUES[data] * powers(int(within.max()) + 1)[within], starts))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one shingle as a whole."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    n = len(words) - width + 1
    out = np.full(n, np.uint64(width))
    for i in range(width):
        out = mixed(out * _STEP + words[i:i + n])
    return out


def as_long(x: np.uint64) -> int:
    """The value as a signed 64-bit integer, as Spark stores it."""
    return int(np.uint64(x).astype(np.int64))
