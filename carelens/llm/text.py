"""Numpy views of Arrow text columns: bytes, words and their 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Working on whole batches of bytes keeps the cost near memory speed, where a
Python loop over words would dominate a job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_NGRAM_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
EXACT_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = EXACT_VALUES[_LOWER]
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.empty(n, np.uint64)
    out[0] = 1
    k = 1
    while k < n:
        m = min(k, n - k)
        out[k:k + m] = out[:m] * np.uint64(pow(base, k, 1 << 64))
        k += m
    return out


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], "string")
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES,
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows holding about ``limit`` bytes: first row, end row, bytes, row starts.

    A text longer than that is a piece of its own, so no text is ever cut.
    """
    data, starts = utf8(column)
    i = 0
    while i < len(starts) - 1:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + limit, "right")) - 1)
        yield i, j, data[starts[i]:starts[j]], starts[i:j + 1] - starts[i]
        i = j


def range_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray,
                 values: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte range, from running sums; ``values`` maps the bytes."""
    size = 1 << max(21, len(data).bit_length())
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values[data] * _powers(_MULTIPLIER, size)[:len(data)], out=total[1:])
    return (total[end] - total[first]) * _powers(pow(_MULTIPLIER, -1, 1 << 64), size)[first]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each row's first word (and the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    word = ~_WHITE[data]
    edge = np.zeros(n + 1, bool)
    edge[starts] = True
    before = np.concatenate([[False], word[:-1]]) & ~edge[:-1]
    after = np.concatenate([word[1:], [False]]) & ~edge[1:]
    first = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    hashes = mix(range_hashes(data, first, end, _BYTE_VALUES) + (end - first).astype(np.uint64))
    return hashes, np.searchsorted(first, starts)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words, but not none, has its whole sequence as one run.
    """
    m = len(words) - size + 1
    runs = np.zeros(0, np.uint64)
    if m > 0:
        runs = words[:m].copy()
        for k in range(1, size):
            runs = runs * _NGRAM_MULTIPLIER + words[k:m + k]
        runs = mix(runs)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = mix(np.array([h], np.uint64) * _NGRAM_MULTIPLIER + w)[0]
            out.append(np.array([h], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys over several arrays, with the sum of their counts."""
    key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    count = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    if not len(key):
        return key, count
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count, first)
