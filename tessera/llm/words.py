"""Words of Arrow text columns, hashed many documents at a time with NumPy.

A word is a run of bytes other than space and tab to carriage return, with
A-Z in lower case.  Its 64-bit hash is a polynomial over a random value per
byte, taken from running sums, so the cost is a few array passes per batch
and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, and long texts in
#: pieces of as many, which bounds the memory of a task.
SLICE_BYTES = 1 << 21

_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Word hashes of several texts: text i has words[bounds[i]:bounds[i + 1]] and begins at offsets[i] of data."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per run of bytes, with memory bounded by a piece of the data."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(max(b - a + 1, SLICE_BYTES + 1))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * up[:b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each one begins and the last one ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def runs_of(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, data, offsets) of the runs of ``word_bytes`` in every text."""
    data, offsets = utf8(texts)
    inside = word_bytes[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text begins where another ends, without white space between
    begins[first] |= inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[last] |= inside[last]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1, data, offsets


def words_of(texts: pa.Array, word_bytes: np.ndarray = _WORD_BYTES) -> Words:
    """The words of every text; null counts as empty."""
    starts, ends, data, offsets = runs_of(texts, word_bytes)
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster on short arrays than NumPy's own."""
    values = np.sort(values)
    new = np.empty(len(values), bool)
    new[:1] = True
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``k`` words.

    A text of fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    h, factors = words.hashes, mix(np.arange(1, k + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    n = len(h)
    runs = np.zeros(max(0, n - k + 1), np.uint64)
    for j in range(k):
        runs += h[j:j + len(runs)] * factors[j]
    runs = mix(runs)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= k:
            yield distinct(runs[a:b - k + 1])
        elif b > a:
            yield mix(np.array([np.sum(h[a:b] * factors[:b - a], dtype=np.uint64) + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``SLICE_BYTES`` of text, or one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + SLICE_BYTES, side="right")))
        yield batch.slice(i, j - i)
        i = j
