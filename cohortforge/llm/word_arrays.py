"""Texts as arrays of word hashes, computed for a whole Arrow batch at once.

A word is a longest run of bytes other than space and the control characters tab to
carriage return.  Its 64-bit hash is a polynomial over its bytes, read off running
sums over the batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
# Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_words(data: np.ndarray, starts_of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    word = ~_IS_BLANK[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = starts_of_texts[(starts_of_texts > 0) & (starts_of_texts < n)]
    begins[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | begins[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(n, BASE)[:n], out=sums[1:])
    inverse = _powers(n, pow(BASE, -1, 1 << 64))
    return mix((sums[last] - sums[first]) * inverse[first]), first


def hashed_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word offsets per text) for slices of texts.

    Text ``i`` of a slice has the words ``hashes[offsets[i]:offsets[i + 1]]``; a null text has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        edges = bounds[at:to + 1] - bounds[at]
        if edges[-1]:
            hashes, places = _hash_words(data[bounds[at]:bounds[to]], edges[:-1])
            yield at, hashes, np.searchsorted(places, edges)
        else:
            yield at, np.zeros(0, np.uint64), np.zeros(to - at + 1, np.int64)
        at = to


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` neighbouring word hashes of a single text."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(len(words), BASE)[:len(words)], out=sums[1:])
    inverse = _powers(len(words), pow(BASE, -1, 1 << 64))
    return mix((sums[width:] - sums[:-width]) * inverse[:len(words) - width + 1])
