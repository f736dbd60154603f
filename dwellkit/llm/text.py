"""Word and shingle hashes of UTF-8 texts, computed with whole-array operations.

Words are maximal runs of bytes other than space and the controls 9 to 13,
with A-Z lower-cased.  A word's hash is a polynomial over its bytes modulo
2**64, read from one running sum over the text, then mixed.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def located_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a lower-cased text's words in order, and where each word starts and ends."""
    b = np.frombuffer(text, np.uint8)
    if not len(b):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = np.zeros(len(b) + 2, np.int8)
    inside[1:-1] = ((b - 9) > 4) & (b != 32)  # unsigned bytes: 9 to 13 give 0 to 4
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(b)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(b))[start]), edges


def word_hashes(text: bytes | None) -> np.ndarray:
    """The 64-bit hashes of a text's words in order; empty for null and blank texts."""
    return located_words((text or b"").lower())[0]


def ngram_hashes(words: np.ndarray, n: int, gap: int = 0) -> np.ndarray:
    """Hashes of ``n`` words in a row, or with ``gap`` words left out before the last one."""
    count = len(words) - n - gap + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = np.full(count, n + 16 * gap, np.uint64)
    for i in range(n):
        at = i + gap * (i == n - 1)
        h = h * np.uint64(BASE) + words[at:at + count]
    return mix(h)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text)
    return distinct(ngram_hashes(words, min(size, len(words)))) if len(words) else words
