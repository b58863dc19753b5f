"""Distinct word shingles of texts as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit spread over the word, so that order by hash is random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word between ASCII white space, with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~_IS_SPACE[data], prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    size = 1 << max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[begins]) * _powers(pow(_BASE, -1, 1 << 64), size)[begins])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole text if it has fewer, but not none."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    found = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        found = found * np.uint64(_BASE) + hashes[i : i + count]
    return np.unique(_mixed(found))
