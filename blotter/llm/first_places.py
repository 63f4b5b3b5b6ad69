"""Where each key of many documents comes first, exchanged in packed rows.

A task gathers its documents' keys (hashes with a document and a place) in blocks. It
sends each key of a block once, with its first place there, however often the block has
it. The task that gets a part of the keys compares all blocks and answers only for keys
that several blocks have; places within a block are joined to those answers. So every
place of a key is linked to the smallest document and place that has the key, in whatever
way the documents are partitioned.

A row holds a block's keys of one part as bytes, in the order of their places. Keys keep
32 bits beside their part. Parts are bounded in size, so about one key in a thousand
meets a different key of the same bits, however large the table is; callers compare the
words themselves afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.groups import whole_groups

#: Keys that a task holds before it sends them as a block.
BLOCK_KEYS = 1 << 22
#: Bytes of text whose keys make one part: about six million words.
PART_BYTES = 1 << 25
_ROW_KEYS = 1 << 16

PACKED = "part long, block long, keys binary, docs binary, places binary, origins binary, shifts binary"
PACKED_ARROW = pa.schema(
    [("part", pa.int64()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("keys", "docs", "places", "origins", "shifts")]
)
_ANSWERS = "block long, docs binary, places binary, origins binary, shifts binary, inside boolean"


class Places(NamedTuple):
    """Places (document and word number), each with the first place of its key."""

    doc: np.ndarray
    at: np.ndarray
    first: np.ndarray
    first_at: np.ndarray


def count_parts(texts: DataFrame) -> int:
    """The number of parts for the keys of these texts: by size, and some for every task."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-size // PART_BYTES), 4 * tasks)


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes: steps from one to the next, bytes of one rank side by side.

    Values that rise slowly or stay equal leave long runs of zeros for the shuffle's
    compression.
    """
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    steps = ((steps << 1) ^ (steps >> 63)).view(np.uint64)
    width = max((int(steps.max()).bit_length() + 7) // 8, 1) if len(steps) else 1
    ranks = steps.view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + ranks.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    ranks = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    steps = np.zeros((ranks.shape[1], 8), np.uint8)
    steps[:, : data[0]] = ranks.T
    steps = steps.view(np.uint64).ravel()
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


class Blocks:
    """Gathers keys in blocks and packs them for the exchange."""

    def __init__(self, parts: int):
        self.parts = parts
        self.number = TaskContext.get().partitionId() << 24
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take keys (64-bit hashes) with their places; yields a block when it is full."""
        self.held.append((key, doc, at))
        self.size += len(key)
        if self.size >= BLOCK_KEYS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        key, doc, at = map(np.concatenate, zip(*self.held, strict=True))
        self.held, self.size = [], 0
        back = (doc[1:] < doc[:-1]) | ((doc[1:] == doc[:-1]) & (at[1:] < at[:-1]))
        if back.any():
            order = np.lexsort((at, doc))
            key, doc, at = key[order], doc[order], at[order]
        self.number += 1
        order = np.argsort(key, kind="stable")
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = key[order][1:] != key[order][:-1]
        several = ~(new[:-1] & new[1:])
        first = order[np.flatnonzero(new[:-1])[np.cumsum(new[:-1])[several] - 1]]
        there, start = order[several], np.sort(order[new[:-1]])
        by_place = np.argsort(there)
        there, first = there[by_place], first[by_place]
        for low in range(0, len(there), _ROW_KEYS):
            p, q = there[low : low + _ROW_KEYS], first[low : low + _ROW_KEYS]
            part = (self.number + low // _ROW_KEYS) % self.parts
            yield _row(part, self.number, None, Places(doc[p], at[p], doc[q], at[q]))
        part = ((key[start] >> np.uint64(32)) % np.uint64(self.parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        start, part = start[by_part], part[by_part]
        cuts = np.flatnonzero(np.diff(part)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)], strict=True):
            for begin in range(low, high, _ROW_KEYS):
                own = start[begin : min(begin + _ROW_KEYS, high)]
                low_bits = key[own].astype(np.uint32)
                yield _row(int(part[low]), self.number, low_bits, Places(doc[own], at[own], None, None))


def _row(part: int, block: int, keys: np.ndarray | None, places: Places) -> pa.RecordBatch:
    row = {"part": part, "block": block, "docs": pack(places.doc), "places": pack(places.at)}
    if keys is None:
        shift = places.first_at.astype(np.int64) - places.at
        row |= {"origins": pack(places.first), "shifts": pack(shift)}
    else:
        row["keys"] = keys.tobytes()
    return pa.RecordBatch.from_pylist([row], schema=PACKED_ARROW)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each block with the first places of the keys that other blocks have too."""
    for table in whole_groups(batches, "part", rows=1):
        inside = table.filter(table["keys"].is_null())
        flag = pa.array(np.ones(inside.num_rows, bool))
        names = ["block", "docs", "places", "origins", "shifts"]
        yield from inside.select(names).append_column("inside", flag).to_batches()
        rows = table.filter(table["keys"].is_valid())
        if not rows.num_rows:
            continue
        keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["keys"]]
        size = [len(x) for x in keys]
        part = np.unique(rows["part"].to_numpy(), return_inverse=True)[1].astype(np.uint64)
        key = np.concatenate(keys) | (np.repeat(part, size) << np.uint64(32))
        order = np.argsort(key)
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[order][1:] == key[order][:-1]
        order = np.sort(order[same[:-1] | same[1:]])
        if not len(order):
            continue
        key = key[order]
        block = np.repeat(rows["block"].to_numpy(), size)[order]
        doc = np.concatenate([unpack(x.as_py()) for x in rows["docs"]])[order]
        at = np.concatenate([unpack(x.as_py()) for x in rows["places"]])[order]
        order = np.lexsort((at, doc, key))
        new = np.r_[True, key[order][1:] != key[order][:-1]]
        first = np.empty_like(order)
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        order = np.lexsort((at, doc, block))
        cuts = (np.flatnonzero(np.diff(block[order])) + 1).tolist()
        answers = []
        for own in np.split(order, cuts):
            origin = first[own]
            shift = at[origin] - at[own]
            packed = [pack(x) for x in (doc[own], at[own], doc[origin], shift)]
            answers.append((int(block[own[0]]), *packed))
        columns = [pa.array(x) for x in zip(*answers, strict=True)]
        flag = pa.array(np.zeros(len(answers), bool))
        yield pa.RecordBatch.from_arrays([*columns, flag], names=[*names, "inside"])


def link_to_first(packed: DataFrame) -> DataFrame:
    """Answers for the rows that ``Blocks`` made, sorted by block; read them with ``read_blocks``."""
    answers = (
        packed.repartition("part").sortWithinPartitions("part").mapInArrow(_compare_blocks, _ANSWERS)
    )
    return answers.repartition("block").sortWithinPartitions("block")


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Places]:
    """All places of a block whose key has several, in order, with the key's first place."""
    for table in whole_groups(batches, "block", rows=1):
        block = table["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield _join_block(table.slice(low, high - low))


def _join_block(table: pa.Table) -> Places:
    near = _places(table.filter(table["inside"]))
    far = _places(table.filter(pa.compute.invert(table["inside"])))
    docs = np.unique(np.concatenate([near.doc, far.doc]))

    def number(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(docs, doc) << 32 | at

    asked = number(far.doc, far.at)
    place, kept = np.unique(
        np.concatenate([number(near.doc, near.at), asked]), return_index=True
    )
    first = np.concatenate([number(near.first, near.first_at), asked])[kept]
    # A first place that no other block has a key of is the first of all.
    doc, at = docs[first >> 32], first & 0xFFFFFFFF
    if len(asked):
        order = np.argsort(asked)
        found = np.minimum(np.searchsorted(asked, first, sorter=order), len(order) - 1)
        found = order[found]
        hit = asked[found] == first
        doc, at = np.where(hit, far.first[found], doc), np.where(hit, far.first_at[found], at)
    return Places(docs[place >> 32], place & 0xFFFFFFFF, doc, at)


def _places(table: pa.Table) -> Places:
    doc, at, first, shift = (
        np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_py()) for x in table[name])])
        for name in ("docs", "places", "origins", "shifts")
    )
    return Places(doc, at, first, at + shift)
