"""Best-fit packing of tokenised documents into sequences of a fixed size.

Every document becomes its token ids and an end id; only documents longer than a
sequence are cut, into full pieces and a rest. Packing then runs in bulk rounds, the
largest pieces first: all pieces of one size meet all gaps in order, take the smallest
gaps that hold them (their successors in the order of sizes), conflicts are resolved
by rank (the k-th piece takes the k-th gap), the gaps shrink, and the next round
starts; pieces without a gap open new sequences.

Pieces of one size are interchangeable, and so are sequences with equal gaps. The
rounds therefore work on runs of ranks, of which there are never more than the sizes
allow, while Spark counts the pieces before them and places every piece after them.

Defined results: null and empty texts are an end id alone; repeated rows are packed
once per row; a null ``doc_id`` stays null; an empty table gives no rows. Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.encoding import encoder
from blotter.llm.storage import written
from blotter.llm.words import slices

SEQUENCE = 2048
END_ID = 0

_PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, block int, place long"
)
_RUNS = "length long, first long, stop long, sequence long, offset long"


def _cut(tokenizer_path: str, capacity: int):
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        block, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(*(batch[k].to_pylist() for k in (0, 1)), strict=True):
                ids = memoryview(encode(text or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    size = len(part) // 4
                    rows.append((doc, piece, at // 4, size, zlib.crc32(part), block, seen[size]))
                    seen[size] += 1
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=[part.split()[0] for part in _PIECES.split(", ")],
            )

    return run


def pack_sizes(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, ...]]:
    """Best fit for ``counts`` pieces of each size, in bulk.

    Returns runs ``(size, first, stop, sequence, offset)``: the pieces of that size with
    the ranks ``first:stop`` go to the sequences from ``sequence`` on, one each, at
    ``offset``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, opened = [], 0
    for size in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[size], size
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                # Each new sequence takes as many pieces of this size as it holds.
                count = -(-left // (capacity // size))
                gaps[capacity].append((opened, count))
                opened += count
                gap = capacity
            sequence, count = gaps[gap].pop()
            taken = min(count, left)
            runs.append((size, rank, rank + taken, sequence, capacity - gap))
            if taken < count:
                gaps[gap].append((sequence + taken, count - taken))
            gaps[gap - size].append((sequence, taken))
            rank, left = rank + taken, left - taken
            if gap - size >= size:  # the gaps just made are the smallest that fit
                gap -= size
    return runs


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE
) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns per piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset`` in the sequence.
    """
    spark = documents.sparkSession
    pieces = written(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _cut(tokenizer_path, capacity), _PIECES
        ),
        "pieces",
    )
    # The rank of a piece among those of its size: the earlier tasks' pieces, then its own place.
    blocks = pieces.groupBy("length", "block").count()
    earlier = F.coalesce(
        F.sum("count").over(
            Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    blocks = written(blocks.withColumn("earlier", earlier), "piece-counts")
    counts = blocks.groupBy("length").agg(F.sum("count")).collect()  # a row per size at most
    runs = spark.createDataFrame(pack_sizes(dict(map(tuple, counts)), capacity), _RUNS)
    rank = F.col("earlier") + F.col("place")
    return (
        pieces.join(blocks.drop("count"), ["length", "block"])
        .withColumn("rank", rank)
        .join(F.broadcast(runs), "length")
        .where("rank >= first and rank < stop")
        .select(
            *("doc_id", "piece", "start", "length", "ids_crc32"),
            (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
            "offset",
        )
    )
