"""Words and word n-grams of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space characters (space and
0x09-0x0D). Words are told apart by a 64-bit hash of their bytes; A-Z and a-z
hash alike unless ``fold_case`` is off. Everything is computed for a whole slice
of an Arrow batch with array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(b"!\"'(),-.:;?[]")] = True


class Words(NamedTuple):
    """The words of several texts, in order.

    ``hashes`` has one value per word, ``begin`` and ``end`` its byte range in
    ``data``; the words of text ``i`` are ``rows[i]:rows[i + 1]``.
    """

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    texts: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) and each text's offsets."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return body, at - at[0]


def split_words(column: pa.Array, fold_case: bool = True, trim: bool = False) -> Words:
    """Find and hash every word of a string column.

    With ``trim``, up to two ASCII marks at a word's end and one at its start are left
    out, unless nothing else would remain.
    """
    data, at = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64), data, at)
    inside = ~_IS_SPACE[data]
    starts, ends = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    starts[:-1], ends[1:] = inside, inside
    starts[1:-1] &= ~inside[:-1]
    ends[1:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    starts[edges], ends[edges] = inside[edges], inside[edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    rows = np.searchsorted(begin, at)
    if trim:
        for _ in range(2):
            end = end - (_IS_MARK[data[end - 1]] & (end - begin > 1))
        begin = begin + (_IS_MARK[data[begin]] & (end - begin > 1))
    return Words(range_hashes(data, begin, end, fold_case), begin, end, rows, data, at)


def range_hashes(
    data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """Hashes of the byte ranges ``begin:end``; equal bytes give equal hashes."""
    if not len(data):
        return np.zeros(len(begin), np.uint64)
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        _byte_values(fold_case)[data] * _powers(size, _RADIX)[: len(data)],
        out=sums[1:],
        dtype=np.uint64,
    )
    return mix((sums[end] - sums[begin]) * _powers(size, _RADIX_INVERSE)[begin])


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and where each begins."""
    last = np.repeat(words.rows[1:], np.diff(words.rows)) - size
    at = np.flatnonzero(np.arange(len(words.hashes)) <= last)
    total = words.hashes[at]
    for step in range(1, size):
        total = total * np.uint64(_RADIX) + words.hashes[at + step]
    return mix(total), at


def repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: how often its owner has it, and whether it is the first of them."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    keys = mix(values + owner.astype(np.uint64) * np.uint64(_RADIX))
    _, first, back, count = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_first = np.zeros(len(values), bool)
    is_first[first] = True
    return count[back], is_first


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def group_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values[rows[i]:rows[i + 1]]`` for each i; empty ranges give zero."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]
