"""Language model scores by deleted interpolation of word n-grams.

The probability of a word after another is a mixture of the pair's relative frequency,
the word's relative frequency and a uniform share for words never seen. The mixture's
weights depend on how often the context was seen, and are learned by expectation-
maximisation on held-out counts: each occurrence in the training texts is scored with
counts that leave it out.

The counts of all n-grams are never in one place. Documents are packed into blocks;
a block asks for the counts of its distinct n-grams, which are dealt out by hash, summed
over all blocks and answered in the order asked. A frequent n-gram is one entry per
block, however often it occurs, and only a table of a few thousand summed
frequencies reaches the driver for the weights.

Defined results: null and empty texts are an end token alone; a repeated row is scored,
and learned from, once per row; a null ``doc_id`` stays null; without training texts
every word has the uniform share. Columns besides id and text are ignored.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import written
from blotter.llm.words import group_sums, mix, slices, split_words

#: Words in a block, about; a longer text has a block of its own.
BLOCK_WORDS = 1 << 20
_START, _END = np.uint64(1), np.uint64(2)
_RADIX = np.uint64(0x9E3779B97F4A7C15)
#: Log frequencies are rounded to this part of a power of ten while learning weights.
_GRAIN = 10
_NONE = 1 << 9

_BLOCKS = "block long, docs binary, train binary, rows binary, vocabulary binary, words binary"
_ASKED = "part int, block long, grams int, hashes binary, times binary"
_COUNTS = "block long, part int, grams int, times binary"
_JOINED = _BLOCKS + ", single binary, pairs binary"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _pack(values: np.ndarray) -> bytes:
    """Bytes of an array, equal places of the numbers together: zeros compress well."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zlib.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        words = split_words(batch["text"])
        held.append((batch, words.hashes, np.diff(words.rows)))
        size += len(words.hashes)
        if size >= BLOCK_WORDS:
            yield _block(number, held)
            held, size, number = [], 0, number + 1
    if held:
        yield _block(number, held)


def _block(number: int, held: list) -> pa.RecordBatch:
    """A row with the words of many documents, each between a start and an end mark."""
    table = pa.Table.from_batches([batch for batch, _, _ in held])
    count = np.concatenate([sizes for _, _, sizes in held])
    rows = np.concatenate([[0], np.cumsum(count + 2)])
    words = np.full(rows[-1], _END)
    words[rows[:-1]] = _START
    owner = np.repeat(np.arange(len(count)), count)
    words[np.arange(len(owner)) + 2 * owner + 1] = np.concatenate([x for _, x, _ in held])
    vocabulary, places = np.unique(words, return_inverse=True)
    values = [
        [number],
        [json.dumps(table["doc_id"].to_pylist()).encode()],
        [table["train"].to_numpy().astype(np.uint8).tobytes()],
        [rows.tobytes()],
        [_pack(np.diff(vocabulary, prepend=np.uint64(0)))],
        [_pack(places.astype(np.uint32))],
    ]
    names = [part.split()[0] for part in _BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in values], names=names)


class _Block:
    """A block's words and its distinct n-grams, in the order of their hashes."""

    def __init__(self, row: dict):
        self.docs, self.rows = row["docs"], np.frombuffer(row["rows"], np.int64)
        self.train = np.frombuffer(row["train"], np.uint8).astype(bool)
        self.vocabulary = np.cumsum(_unpack(row["vocabulary"], "u8"), dtype=np.uint64)
        self.words = _unpack(row["words"], "u4").astype(np.int64)
        self.known = np.repeat(self.train, np.diff(self.rows))
        #: Places of the tokens: all but the start marks.
        self.tokens = np.delete(np.arange(len(self.words)), self.rows[:-1])
        size = len(self.vocabulary)
        pairs, back = np.unique(
            self.words[self.tokens - 1] * size + self.words[self.tokens], return_inverse=True
        )
        first, second = np.divmod(pairs, size)
        hashes = mix(self.vocabulary[first] * _RADIX + self.vocabulary[second])
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pair_hashes, self.pairs = hashes[order], place[back]

    def asked(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Hashes of the distinct n-grams and how often the training texts have each."""
        yield 1, self.vocabulary, np.bincount(self.words[self.known], minlength=len(self.vocabulary))
        pairs = self.pairs[self.known[self.tokens]]
        yield 2, self.pair_hashes, np.bincount(pairs, minlength=len(self.pair_hashes))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _ask(parts: int):
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for grams, hashes, times in _Block(row).asked():
                cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
                rows = [
                    (
                        *(part, row["block"], grams),
                        _pack(np.diff(hashes[a:b], prepend=np.uint64(0))),
                        _pack(times[a:b].astype(np.uint32)),
                    )
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                    if a < b
                ]
                kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=[part.split()[0] for part in _ASKED.split(", ")],
                )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Sum the counts of one part of the hashes over all blocks; answer every block."""
    rows, answers = table.to_pylist(), []
    for grams in (1, 2):
        own = [row for row in rows if row["grams"] == grams]
        if not own:
            continue
        hashes = [np.cumsum(_unpack(row["hashes"], "u8"), dtype=np.uint64) for row in own]
        times = np.concatenate([_unpack(row["times"], "u4") for row in own])
        known, back = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(back, times, len(known)).astype(np.uint64)[back]
        if grams == 1:
            # For the number of tokens and of distinct ones, each counted in one part.
            seen = np.bincount(back, times, len(known))
            seen = seen[known != _START].astype(np.int64)
            answers.append((-1, 0, 0, str(seen.sum()).encode()))
            answers.append((-1, 0, 1, str((seen > 0).sum()).encode()))
        ends = np.cumsum([len(x) for x in hashes])
        for row, part in zip(own, np.split(total, ends[:-1]), strict=True):
            answers.append((row["block"], row["part"], grams, _pack(part.astype(np.uint64))))
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.table(
        [pa.array(x, t) for x, t in zip(zip(*answers, strict=True), kinds, strict=True)],
        names=[part.split()[0] for part in _COUNTS.split(", ")],
    )


def _attach(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Put a block's answers together, in the order of its n-grams."""
    answers = sorted(counts.to_pylist(), key=lambda row: (row["grams"], row["part"]))
    columns = {name: blocks[name] for name in blocks.column_names}
    for name, grams in (("single", 1), ("pairs", 2)):
        own = [_unpack(row["times"], "u8") for row in answers if row["grams"] == grams]
        columns[name] = pa.array([_pack(np.concatenate(own))], pa.binary())
    return pa.table(columns)


def _frequencies(
    block: _Block, row: dict, tokens: int, leave_out: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its context's bucket, the pair's and the word's frequency, its count."""
    single = _unpack(row["single"], "u8").astype(np.int64)
    pairs = _unpack(row["pairs"], "u8").astype(np.int64)
    less = int(leave_out)
    context = single[block.words[block.tokens - 1]] - less
    count = single[block.words[block.tokens]]
    bucket = np.ceil(np.log2(np.maximum(context, 0) + 1)).astype(np.int64)
    pair = np.maximum(pairs[block.pairs] - less, 0) / np.maximum(context, 1)
    return bucket, pair, np.maximum(count - less, 0) / max(tokens - less, 1), count


def _round_log(values: np.ndarray) -> np.ndarray:
    logs = -_GRAIN * np.log10(np.where(values > 0, values, 1))
    return np.where(values > 0, np.rint(logs).astype(np.int64), _NONE - 1)


def learn_weights(table: np.ndarray, uniform: float, rounds: int = 100) -> np.ndarray:
    """Mixture weights per bucket, by expectation-maximisation.

    ``table`` has rows of bucket, rounded log frequency of the pair and of the word, and
    the number of held-out tokens with them.
    """
    weights = np.full((65, 3), 1 / 3)
    weights[:, 0] = 0.0  # a context never held out tells nothing about pairs
    weights[:, 1:] = 0.5
    for bucket in np.unique(table[:, 0]):
        own = table[table[:, 0] == bucket]
        parts = np.where(own[:, 1:3] == _NONE - 1, 0.0, 10 ** (-own[:, 1:3] / _GRAIN))
        parts = np.column_stack([parts, np.full(len(own), uniform)])
        mixture = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = parts * mixture
            share *= (own[:, 3] / share.sum(axis=1))[:, None]
            # A thousandth of a token each keeps words possible that no text had.
            mixture = (share.sum(axis=0) + [0, 0, 1e-3]) / (own[:, 3].sum() + 1e-3)
        weights[bucket] = mixture
    return weights


def score_documents(documents: DataFrame, train: Column) -> DataFrame:
    """Score every document with a model learned from those where ``train`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (unigrams with one added to each
    count) and ``score`` (the interpolated model); both are log10 probabilities.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text", train.alias("train"))
    texts = texts.withColumn("train", F.coalesce("train", F.lit(False)))
    blocks = written(texts.mapInArrow(_to_blocks, _BLOCKS), "blocks")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = written(
        blocks.mapInArrow(_ask(parts), _ASKED).groupBy("part").applyInArrow(_answer, _COUNTS),
        "ngram-counts",
    )
    totals = counts.where("block = -1").groupBy("grams")
    size = F.sum(F.col("times").cast("string").cast("long"))
    found = {row[0]: row[1] for row in totals.agg(size).collect()}
    tokens, distinct = found.get(0, 0), found.get(1, 0)
    joined = written(
        blocks.groupBy("block")
        .cogroup(counts.where("block <> -1").groupBy("block"))
        .applyInArrow(_attach, _JOINED),
        "counted-blocks",
    )

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            bucket, pair, word, _ = _frequencies(block, row, tokens, True)
            own = block.known[block.tokens]
            key = (bucket * _NONE + _round_log(pair)) * _NONE + _round_log(word)
            keys, times = np.unique(key[own], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], names=["key", "n"])

    table = joined.mapInArrow(held_out, "key long, n long").groupBy("key").agg(F.sum("n")).collect()
    table = np.array(table, np.int64).reshape(-1, 2)
    rest, word = np.divmod(table[:, 0], _NONE)
    uniform = 1 / (distinct + 1)
    weights = learn_weights(np.column_stack([*np.divmod(rest, _NONE), word, table[:, 1]]), uniform)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            bucket, pair, word, count = _frequencies(block, row, tokens, False)
            own = weights[bucket]
            mixed = own[:, 0] * pair + own[:, 1] * word + own[:, 2] * uniform
            base = np.log10((count + 1) / (tokens + distinct + 1))
            ends = block.rows - np.arange(len(block.rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(json.loads(block.docs), pa.int64()),
                    pa.array(np.diff(ends)),
                    pa.array(group_sums(count > 0, ends)),
                    pa.array(np.full(len(ends) - 1, tokens)),
                    pa.array(group_sums(base, ends)),
                    pa.array(group_sums(np.log10(mixed), ends)),
                ],
                names=[part.split()[0] for part in SCORE_SCHEMA.split(", ")],
            )

    return joined.mapInArrow(score, SCORE_SCHEMA)
