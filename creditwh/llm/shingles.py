"""Word shingles of a text as 64-bit hashes, computed with numpy on its bytes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION_FACTORS = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(
        np.multiply.accumulate(np.full(size, base, dtype=np.uint64)) for base in (_BASE, inverse)
    )


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_BASE)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in text order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    in_word = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _powers(1 << max(16, len(data).bit_length()))
    values = np.where(in_word, _BYTE_VALUES[data] * powers[: len(data)], np.uint64(0))
    return mixed(np.add.reduceat(values, starts) * inverses[starts])


def word_shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` words; of the whole
    text if it has fewer words; none for a text without words or None."""
    words = word_hashes(text or "")
    width = min(width, len(words))
    if not width:
        return words
    last = len(words) - width + 1
    total = np.zeros(last, np.uint64)
    for i in range(width):
        total += words[i : i + last] * _POSITION_FACTORS[i % 64]
        total = mixed(total) if i % 64 == 63 else total
    return np.unique(mixed(total))
