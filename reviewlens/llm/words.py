"""Words and shingles of whole Arrow columns of text, as numpy arrays.

A word is a run of bytes other than space and the control characters tab to carriage return.
Texts stay UTF-8 throughout; a handful of numpy passes over the bytes replaces a loop over words.
Batches are cut into slices of bounded size first, so memory follows the longest single text and
never the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of several texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words
    ``bounds[t]`` up to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and their offsets; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``most`` bytes in ``column``, or of a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first, done = 0, 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(first, last - first)
            first, done = last, int(ends[last - 1])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; ``lower`` turns A-Z into a-z and leaves other letters alone."""
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = _IS_WORD[data]
    held = offsets[:-1][offsets[:-1] < offsets[1:]]  # where texts that aren't empty begin
    follows = np.empty_like(inside)
    follows[:1], follows[1:] = False, inside[:-1]
    follows[held] = False
    leads = np.empty_like(inside)
    leads[-1:], leads[:-1] = False, inside[1:]
    leads[held[1:] - 1] = False
    starts = np.flatnonzero(inside & ~follows)
    ends = np.flatnonzero(inside & ~leads) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, taken from running sums."""
    n = len(words.data)
    up, down = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes, whatever texts they are in."""
    n = max(0, len(hashes) - width + 1)
    acc = hashes[:n].copy()
    for k in range(1, width):
        acc = acc * np.uint64(_BASE) + hashes[k : n + k]
    return mix(acc)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; one without words
    has none.
    """
    windows = window_hashes(hashes, width)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            found.append(np.unique(windows[a : b - width + 1]))
        elif b > a:
            found.append(window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            found.append(hashes[:0])
    return found
