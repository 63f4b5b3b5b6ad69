"""Benchmark decontamination by latent semantic retrieval.

1. A randomised singular value decomposition of the TF-IDF matrix of all passages of
   all documents, in one distributed pass: every task multiplies its passages with a
   random matrix and back (``T'T R``), and the sums of all tasks give the leading
   right singular vectors (the Nystrom form). Terms are hashed into a fixed number
   of columns, so the sums have a fixed size whatever the corpus holds.
   The leading vectors hold what passages are about; a random projection of the rest
   keeps rare words in the comparison.
2. Benchmark items and document windows of like length are compared by cosine in that
   space. The benchmark is the query set; it is read in blocks of bounded size.
3. Candidates are checked on their words: an item whose longest common subsequence
   with the window covers ``VERBATIM`` of it is a leak; one that covers ``PARAPHRASE``
   of it is a leak if the window also has the item's answer, which is its last
   sentence where the table has no ``answer`` column.

Defined results: null and empty texts and items never match; repeated items are
reported under each of their ids, repeated documents in each of their rows; ties
between windows go to the first; columns besides ids, texts and answers are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.alignment import common_words
from blotter.llm.words import Words, slices, split_words

TERMS = 1 << 15
RANK = 24
#: Columns of the random matrix; those beyond the rank make the decomposition accurate.
_SAMPLED = 32
#: Random directions that stand for what the leading singular vectors leave out.
_RESIDUAL = 104
#: Weight of the latent part of a vector against the residual part.
_LATENT_WEIGHT = 0.5
_PASSAGE = 32
#: Words that enter or leave a window together.
_STEP = 4
#: Low enough for nearly all paraphrases at the limit below; the word checks decide.
MIN_COSINE = 0.36
VERBATIM = 0.8
PARAPHRASE = 0.55
ANSWER_SHARE = 0.5
#: Shorter items are too common as phrases to tell a leak.
MIN_ITEM_WORDS = 8
#: Benchmark items that are broadcast at once.
ITEM_BLOCK = 20_000
_PARTS = 64

_HITS = (
    "doc_id long, item_id long, start int, stop int, cosine double, similarity double, answer double"
)


class Item(NamedTuple):
    """A benchmark item: its id, its word codes and those of its answer."""

    item_id: int
    words: list[int]
    answer: list[int]


def _random_matrix() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((TERMS, _SAMPLED)).astype(np.float32)


def _padded(table: np.ndarray) -> np.ndarray:
    """A table of term vectors with a row of zeros for the places beyond a text's end."""
    return np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into blocks of ``size`` words.

    Returns the terms of each block (``TERMS`` beyond the text's end), the number of
    each word's block and the first block of each text.
    """
    count = np.diff(words.rows)
    blocks = -(-count // size)
    rows = np.concatenate([[0], np.cumsum(blocks)])
    at = np.arange(len(words.hashes)) + np.repeat(rows[:-1] * size - words.rows[:-1], count)
    terms = np.full(rows[-1] * size, TERMS)
    terms[at] = (words.hashes % np.uint64(TERMS)).astype(np.int64)
    return terms.reshape(-1, size), at // size, rows


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``T'T R`` and the number of passages with each term, over a task's passages."""
    random = _padded(_random_matrix())
    total, seen = np.zeros((_SAMPLED, TERMS)), np.zeros(TERMS)
    passages = 0
    for batch in slices(batches, limit=1 << 20):
        words = split_words(batch["text"], trim=True)
        terms, block, _ = _blocks(words, _PASSAGE)
        passages += len(terms)
        products = np.take(random, terms, axis=0).sum(axis=1).T.astype(np.float64)
        term = terms[terms < TERMS]
        for k in range(_SAMPLED):
            total[k] += np.bincount(term, weights=products[k][block], minlength=TERMS)
        terms.sort(axis=1)
        new = terms < TERMS
        new[:, 1:] &= terms[:, 1:] != terms[:, :-1]
        seen += np.bincount(terms[new], minlength=TERMS)
    if passages:
        parts = np.array_split(np.column_stack([total.T, seen]).astype(np.float32), _PARTS)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(_PARTS), pa.int32()),
                pa.array([passages] * _PARTS, pa.int64()),
                pa.array([part.tobytes() for part in parts], pa.binary()),
            ],
            names=["part", "passages", "sums"],
        )


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, list] = {}
    for batch in batches:
        for part, passages, data in zip(*(batch[k].to_pylist() for k in range(3)), strict=True):
            known = sums.setdefault(part, [0, 0.0])
            known[0] += passages
            known[1] = known[1] + np.frombuffer(data, np.float32).astype(np.float64)
    if sums:
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(sums, pa.int32()),
                pa.array([x[0] for x in sums.values()], pa.int64()),
                pa.array([x[1].astype(np.float32).tobytes() for x in sums.values()], pa.binary()),
            ],
            names=["part", "passages", "sums"],
        )


def fit_latent_space(documents: DataFrame) -> np.ndarray:
    """Coordinates of every term: its TF-IDF weight in the latent and the residual part.

    The latent part is whitened; both are scaled to the length that a passage has in
    them on average.
    """
    kind = "part int, passages long, sums binary"
    parts = (
        documents.select("text")
        .mapInArrow(_multiply, kind)
        .repartition("part")
        .mapInArrow(_add_parts, kind)
        .toPandas()
        .sort_values("part")
    )
    if parts.empty:
        return np.zeros((TERMS, 1), np.float32)
    table = np.concatenate([np.frombuffer(x, np.float32) for x in parts["sums"]])
    table = table.reshape(TERMS, _SAMPLED + 1).astype(np.float64)
    passages, seen = int(parts["passages"].iloc[0]), table[:, -1]
    weight = np.log1p(passages / np.maximum(seen, 1))[:, None]
    # With weights W the matrix is TW, and R is W times the test matrix W^-1 R.
    test = _random_matrix() / weight
    product = weight * table[:, :-1]
    product = product + 1e-6 * np.linalg.norm(product) * test
    core = test.T @ product
    value, vector = np.linalg.eigh((core + core.T) / 2)
    good = value > 1e-9 * value.max()
    left, root, _ = np.linalg.svd(
        product @ (vector[:, good] / np.sqrt(value[good])), full_matrices=False
    )
    rank = min(RANK, int((root > 1e-6 * root.max(initial=0)).sum()))
    left, root = left[:, :rank], root[:rank]
    rest = np.random.default_rng(12).standard_normal((TERMS, _RESIDUAL)) / np.sqrt(_RESIDUAL)
    rest -= left @ (left.T @ rest)
    energy = max(float((seen * weight[:, 0] ** 2).sum() - (root**2).sum()), 1.0)
    latent = left / root * (_LATENT_WEIGHT / np.sqrt(max(rank, 1) / passages))
    return (weight * np.hstack([latent, rest / np.sqrt(energy / passages)])).astype(np.float32)


def read_items(benchmark: DataFrame) -> list[Item]:
    """The words of a block of benchmark items; too short ones are left out."""
    has_answer = "answer" in benchmark.columns
    rows = benchmark.select(
        "item_id", "text", F.col("answer") if has_answer else F.lit(None).alias("answer")
    ).collect()
    texts = [row["text"] or "" for row in rows]
    answers = [
        row["answer"] or (re.split(r"(?<=[.!?])\s+", text.strip()) or [""])[-1]
        for row, text in zip(rows, texts, strict=True)
    ]
    parts = []
    for strings in (texts, answers):
        words = split_words(pa.array(strings, pa.string()), trim=True)
        parts.append([words.hashes[a:b] for a, b in zip(words.rows, words.rows[1:], strict=False)])
    return [
        Item(row["item_id"], item.tolist(), answer.tolist())
        for row, item, answer in zip(rows, *parts, strict=True)
        if len(item) >= MIN_ITEM_WORDS
    ]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _by_length(items: list[Item], space: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of items of like length: steps in a window, item numbers, unit vectors."""
    if not items:
        return []
    sizes = np.array([len(item.words) for item in items])
    group = np.round(np.log(sizes / MIN_ITEM_WORDS) / np.log(1.3)).astype(int)
    vectors = np.stack(
        [space[np.array(item.words, np.uint64) % np.uint64(TERMS)].sum(axis=0) for item in items]
    )
    found = []
    for k in np.unique(group):
        own = np.flatnonzero(group == k)
        steps = max(int(round(sizes[own].mean() / _STEP)), 1)
        found.append((steps, own, _unit(vectors[own]).T.astype(np.float32)))
    return found


def _doubled(vectors: np.ndarray, most: int) -> list[np.ndarray]:
    """Sums of 1, 2, 4, ... vectors in a row, up to ``most``, from every place on."""
    tables = [vectors]
    while 1 << len(tables) <= min(most, len(vectors)):
        half = 1 << len(tables) - 1
        tables.append(tables[-1][:-half] + tables[-1][half:])
    return tables


def _windows(
    steps: int, rows: np.ndarray, tables: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and unit vector of windows of ``steps`` steps, a quarter window apart."""
    at = np.arange(rows[-1])
    first = np.repeat(rows[:-1], np.diff(rows))
    last = np.repeat(rows[1:], np.diff(rows))
    taken = ((at - first) % max(steps // 4, 1) == 0) & (
        (at == first) | (last - at >= 0.75 * steps)
    )
    begin = at[taken]
    end = np.minimum(begin + steps, last[taken])
    total = np.zeros((len(begin), tables[0].shape[1]), np.float32)
    place, left = begin.copy(), end - begin
    for power, table in enumerate(tables):
        part = np.flatnonzero(left >> power & 1)
        total[part] += np.take(table, place[part], axis=0)
        place[part] += 1 << power
    return begin, end, _unit(total)


def _check(item: Item, codes: np.ndarray, start: int, stop: int) -> tuple[float, float]:
    """Share of the item in its longest common subsequence, and of its answer's words."""
    near = codes[start:stop].tolist()
    have = set(near)
    if sum(word in have for word in item.words) < PARAPHRASE * len(item.words):
        return 0.0, 0.0  # fewer words in common than the subsequence needs
    answer = sum(word in have for word in item.answer) / max(len(item.answer), 1)
    return common_words(item.words, near) / len(item.words), answer


def search_leaks(documents: DataFrame, space: np.ndarray, items: list[Item]) -> DataFrame:
    """Leaks of the given items: document, item, words ``start:stop`` and the checks' values."""
    shared = documents.sparkSession.sparkContext.broadcast((space, items, _by_length(items, space)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, known, groups = shared.value
        terms = _padded(space)
        for batch in slices(batches):
            words = split_words(batch["text"], trim=True)
            if not len(words.hashes):
                continue
            blocks, block, rows = _blocks(words, _STEP)
            longest = max((steps for steps, _, _ in groups), default=1)
            tables = _doubled(np.take(terms, blocks, axis=0).sum(axis=1), longest)
            edge = np.searchsorted(block, np.arange(len(blocks) + 1))
            ids, best = batch["doc_id"].to_pylist(), {}
            for steps, own, wanted in groups:
                begin, end, unit = _windows(steps, rows, tables)
                cosine = unit @ wanted
                for window, k in np.argwhere(cosine >= MIN_COSINE).tolist():
                    item = known[own[k]]
                    text = int(np.searchsorted(words.rows, edge[begin[window]], side="right")) - 1
                    slack = len(item.words) // 4 + _STEP
                    start = max(int(edge[begin[window]]) - slack, int(words.rows[text]))
                    stop = min(int(edge[end[window]]) + slack, int(words.rows[text + 1]))
                    alike, answer = _check(item, words.hashes, start, stop)
                    if alike >= VERBATIM or (alike >= PARAPHRASE and answer >= ANSWER_SHARE):
                        hit = (alike, answer, float(cosine[window, k]), start, stop)
                        key = (text, item.item_id)
                        if key not in best or hit[0] > best[key][0]:
                            best[key] = hit
            if best:
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "doc_id": ids[text],
                            "item_id": item,
                            "start": start - int(words.rows[text]),
                            "stop": stop - int(words.rows[text]),
                            "cosine": cosine,
                            "similarity": alike,
                            "answer": answer,
                        }
                        for (text, item), (alike, answer, cosine, start, stop) in best.items()
                    ],
                    schema=_HIT_ARROW,
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _HITS)


_HIT_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]
    + [(name, pa.float64()) for name in ("cosine", "similarity", "answer")]
)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or paraphrased, with the item."""
    space = fit_latent_space(documents)
    blocks = max(-(-benchmark.count() // ITEM_BLOCK), 1)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for k in range(blocks):
        items = read_items(benchmark.where(block == k) if blocks > 1 else benchmark)
        hits = search_leaks(documents, space, items)
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = benchmark_leaks(documents, benchmark).select(F.col("doc_id").alias("leak_id")).distinct()
    return documents.join(leaks, documents["doc_id"].cast("long") == leaks["leak_id"], "left_anti")
