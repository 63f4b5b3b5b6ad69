"""Reading a sorted partition group by group, and a few array helpers for groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, rows: int = 100_000
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that split no key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1])) if keys[0] != keys[-1] else 0
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
            size = held[0].num_rows
    if held:
        yield pa.Table.from_batches(held)


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column as one numpy array."""
    values = table[name]
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
        if isinstance(values, pa.ChunkedArray):
            values = values.chunk(0)
    return values.to_numpy(zero_copy_only=False)


def spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in the ranges ``begin:end``, and which range each comes from."""
    size = np.maximum(end - begin, 0)
    which = np.repeat(np.arange(len(size)), size)
    first = np.cumsum(size) - size
    return np.arange(len(which)) - first[which] + begin[which], which
