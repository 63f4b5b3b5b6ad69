"""Token files: raw ids of documents, with a minimal perfect hash index over their keys.

A dataset is a folder of shard files in ascending key order. A shard holds

* the payload: the ids of its documents one after another, 16 bits each where the
  vocabulary allows it, else 32;
* per document, in key order: its key and the place where its ids begin;
* the index: a minimal perfect hash of the keys (bit levels in which a key that meets
  no other takes its place, the rest going on to the next level), and per hash slot a
  fingerprint of the key and the document's number;
* a footer with the sections' places.

Finding a key takes a look at a level or two, one fingerprint and one offset, however
many documents there are. A key that was never written fails the fingerprint and then
the stored key.

Defined results: null and empty texts are written as an end id alone; documents
without a key cannot be found by it and are not written; rows that repeat a key are
all written, and a search finds the first; an empty table gives an empty dataset.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.encoding import encoder
from blotter.llm.storage import scratch_path, written
from blotter.llm.words import mix, slices

END_ID = 0
#: Ids in a shard; one longer document has a shard of its own.
SHARD_IDS = 1 << 26
_SPARSE = 2

_MANIFEST = "path string, first_key long, last_key long, documents long, ids long"
_READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


class PerfectHash:
    """A minimal perfect hash: distinct keys get the numbers from 0 to their count less 1."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
        return (mix(salted) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, parts = [], []
        while len(keys):
            size = -(-_SPARSE * len(keys) // 64) * 64
            at = cls._place(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate([*parts, np.zeros(0, "<u8")]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 where no level has a place for it."""
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._place(keys[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[at >> 6] + np.bitwise_count(below))[hit]
            left, start = left[~hit], start + size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(48)).astype("<u2")


class ShardWriter:
    """Writes one shard; ids go to the file as they come, the index at the end."""

    def __init__(self, folder: str, width: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.width = store.open_output_stream(path), width
        self.keys: list[int] = []
        self.ends = [0]

    def add(self, key: int, ids: np.ndarray) -> None:
        self.file.write(ids.astype(f"<u{self.width}").tobytes())
        self.keys.append(key)
        self.ends.append(self.ends[-1] + len(ids))

    def close(self) -> tuple[str, int, int, int, int]:
        """Write the index; returns the shard's row of the manifest."""
        keys = np.array(self.keys, "<i8")
        distinct, first = np.unique(keys, return_index=True)
        index = PerfectHash.build(distinct)
        slots = index.slots(distinct)
        prints, numbers = np.zeros(len(distinct), "<u2"), np.zeros(len(distinct), "<u4")
        prints[slots], numbers[slots] = _fingerprints(distinct), first
        footer = {"width": self.width, "levels": index.sizes, "sections": {}}
        at = self.ends[-1] * self.width
        for name, values in (
            ("keys", keys),
            ("ends", np.array(self.ends, "<i8")),
            ("bits", index.bits),
            ("prints", prints),
            ("numbers", numbers),
        ):
            footer["sections"][name] = [at, len(values), values.dtype.str]
            self.file.write(values.tobytes())
            at += values.nbytes
        data = json.dumps(footer).encode()
        self.file.write(data + len(data).to_bytes(8, "little"))
        self.file.close()
        return self.path, int(keys[0]), int(keys[-1]), len(keys), self.ends[-1]


class Shard:
    """A shard opened for reading."""

    def __init__(self, path: str):
        store, path = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        footer = json.loads(self.file.read_at(length, size - 8 - length))
        self.width = footer["width"]
        self.keys, self.ends, bits, self.prints, self.numbers = (
            np.frombuffer(self.file.read_at(count * np.dtype(kind).itemsize, at), kind)
            for at, count, kind in footer["sections"].values()
        )
        self.index = PerfectHash(footer["levels"], bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first document; -1 for keys that the shard lacks."""
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _fingerprints(keys[known])
        found = np.where(known, self.numbers[np.where(known, slots, 0)].astype(np.int64), -1)
        return np.where(known & (self.keys[found] == keys), found, -1)

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids of the documents with the numbers ``begin:end``."""
        start, stop = int(self.ends[begin]), int(self.ends[end])
        data = self.file.read_at((stop - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None."""
        number = int(self.find(np.array([key], np.int64))[0]) if len(self.keys) else -1
        return None if number < 0 else self.ids(number, number + 1)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode all documents into shards under ``folder``, in ascending order of ``doc_id``.

    Returns the manifest: one row per shard. A task that is run again writes new files,
    and the manifest names only those of the runs that counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        width = 2 if tokens.tokenizer.get_vocab_size() <= 1 << 16 else 4
        writer, rows = None, []
        for batch in slices(batches):
            for key, text in zip(*(batch[k].to_pylist() for k in (0, 1)), strict=True):
                ids = np.frombuffer(tokens.encode(text or "") + END_ID.to_bytes(4, "little"), "<u4")
                if writer and writer.ends[-1] + len(ids) > SHARD_IDS:
                    rows.append(writer.close())
                    writer = None
                writer = writer or ShardWriter(folder, width)
                writer.add(key, ids)
        if writer:
            rows.append(writer.close())
            names = [part.split()[0] for part in _MANIFEST.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*rows, strict=True)], names=names
            )

    keyed = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(run, _MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every shard back: one row per document, found through the index.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers).
    """
    # One row per shard: few enough to be put in order in one place.
    before = Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch[k].to_pylist() for k in (0, 1)), strict=True):
                shard = Shard(path)
                numbers = shard.find(shard.keys)
                if (shard.keys[numbers] != shard.keys).any() or (numbers < 0).any():
                    raise ValueError(f"the index of {path} does not lead to its documents")
                for begin in range(0, len(shard.keys), 1024):
                    end = min(begin + 1024, len(shard.keys))
                    ids = shard.ids(begin, end).astype("<u4")
                    cuts = shard.ends[begin : end + 1] - shard.ends[begin]
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard.keys[begin:end]),
                            pa.array(shard.ends[begin:end] + start),
                            pa.array(np.diff(cuts)),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return placed.repartition("path").mapInArrow(run, _READ)


def encoded_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents as token files in the shared folder and read them back."""
    folder = scratch_path(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, tokenizer_path, folder))
