"""Quality rules: n-gram log-likelihood ratio between trusted text and the raw corpus.

Every document is turned into n-grams of its words and of its words' shapes
(letter case, marks, symbols, digits, length, repetition), hashed into a fixed
number of buckets. Two multinomials are estimated: one from trusted documents,
one from all documents. A document's score is the mean over its n-grams of
``log(p_trusted / p_raw)``: text that looks like the trusted part scores above
zero, text made of n-grams that only the raw corpus has scores below.

Two exact rules come first: a document of fewer than ``min_words`` words, or one
in which too many words lie in five-word windows that the document repeats,
fails whatever its score.

Defined results: a null text counts as empty; an empty text has no words, score
0.0 and fails; rows are scored one by one, so repeated rows get equal results;
columns other than the id, text and label columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import (
    Words,
    group_sums,
    mix,
    ngrams,
    range_hashes,
    repeats,
    slices,
    split_words,
)

BUCKETS = 1 << 16
#: Mean log ratio below which a document is rejected.
THRESHOLD = -0.3
#: Trusted documents that the trusted multinomial is estimated from, at most.
MAX_TRUSTED = 50_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

SCORE_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, score double, kept boolean"
)


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _members(b"#*$%&|<>")
_UPPER = _members(bytes(range(65, 91)))
_DIGITS = _members(b"0123456789")
_MARKS = _members(b"!?.,;:'\"-()")
_ODD = _members(b"#*$%&|<>@=+/\\^_{}[]~`")


def word_shapes(words: Words) -> np.ndarray:
    """A number for what each word looks like, whatever its letters are."""

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(table[words.data], out=sums[1:])
        return sums[words.end] - sums[words.begin]

    size = words.end - words.begin
    upper, odd, marks = count(_UPPER), count(_ODD), count(_MARKS)
    again = np.zeros(len(size), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.rows[:-1][words.rows[:-1] < len(size)]] = False
    shape = np.minimum(np.log2(np.maximum(size, 1)).astype(np.int64), 5)
    for part, most in (
        (upper, 2),
        (odd, 3),
        (marks, 3),
        (count(_DIGITS), 2),
        (2 * upper > size, 1),
        (again, 1),
    ):
        shape = shape * (most + 1) + np.minimum(part, most)
    return shape.astype(np.uint64)


def _hashed_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram: words (1, 2) and shapes (1, 2, 3)."""
    shapes = words._replace(hashes=mix(word_shapes(words) + np.uint64(1)))
    owner = words.owner()
    buckets, owners = [], []
    for stream, sizes, salt in ((words, (1, 2), 0), (shapes, (1, 2, 3), 1)):
        for size in sizes:
            found, at = ngrams(stream, size)
            buckets.append(mix(found + np.uint64(8 * size + salt)) % np.uint64(BUCKETS))
            owners.append(owner[at])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        trusted = batch["trusted"].to_numpy(zero_copy_only=False).astype(bool)
        bucket, owner = _hashed_ngrams(split_words(batch["text"], fold_case=False))
        counts[0] += np.bincount(bucket, minlength=BUCKETS)
        counts[1] += np.bincount(bucket[trusted[owner]], minlength=BUCKETS)
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
        names=["bucket", "raw", "trusted"],
    )


def fit_log_ratios(
    documents: DataFrame, trusted_ids: DataFrame, max_trusted: int = MAX_TRUSTED
) -> np.ndarray:
    """``log(p_trusted / p_raw)`` of each bucket.

    ``documents`` has ``doc_id`` and ``text``; ``trusted_ids`` has ``doc_id``. All
    documents count towards the raw multinomial. The trusted one uses at most
    ``max_trusted`` trusted documents, picked by a hash of their ids, so the ids
    that are broadcast have a fixed bound. The fit returns one number per bucket.
    """
    picked = (
        trusted_ids.select("doc_id")
        .where("doc_id is not null")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    counts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id", "left")
        .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_buckets, "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]] = counts["raw"]
    trusted[counts["bucket"]] = counts["trusted"]
    if not trusted.sum():
        return np.zeros(BUCKETS)
    # Both are smoothed towards the raw distribution, so a bucket that the trusted
    # sample is too small to show tells little.
    prior = (raw + 1) / (raw.sum() + BUCKETS)
    weight = 0.05 * BUCKETS
    return np.log((trusted + weight * prior) / (trusted.sum() + weight) / prior)


def document_rules(words: Words) -> dict[str, np.ndarray]:
    """The exact counts of each text, and whether it fails them."""
    n_words = np.diff(words.rows)
    data, at = words.data, words.texts
    sums = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=sums[1:])
    word_chars = group_sums(sums[words.end] - sums[words.begin], words.rows)
    owner = words.owner()

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(at[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    # A line ends at its line break or where the next text begins.
    stops = np.append(starts[1:], len(data))
    stops = stops - ((stops > starts) & (data[np.maximum(stops, 1) - 1] == 10))
    has_word = np.searchsorted(words.begin, stops) > np.searchsorted(words.begin, starts)
    starts, stops = starts[has_word], stops[has_word]
    line_owner = np.searchsorted(at, starts, side="right") - 1
    _, first = repeats(range_hashes(data, starts, stops), line_owner)
    dup_lines = np.bincount(line_owner[~first], minlength=len(n_words))

    windows, place = ngrams(words, WINDOW)
    times, _ = repeats(windows, owner[place])
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, place[times > 1], 1)
    np.add.at(edge, place[times > 1] + WINDOW, -1)
    repeated = group_sums(np.cumsum(edge)[:-1] > 0, words.rows)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": group_sums(_SYMBOLS[data], at),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "base_failed": failed,
    }


def score_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Counts, score and verdict of every document; see the module's description."""
    shared = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], fold_case=False)
            found = document_rules(words)
            bucket, owner = _hashed_ngrams(words)
            total = np.bincount(owner, shared.value[bucket], minlength=batch.num_rows)
            mean = total / np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)
            kept = ~found["base_failed"] & (mean >= threshold)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, found.values()), pa.array(mean), pa.array(kept)],
                names=["doc_id", *found, "score", "kept"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORE_SCHEMA)


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the documents that ``labels`` (doc_id, quality) mark as good; score all."""
    trusted = labels.where("quality = 1").select("doc_id")
    return score_quality(documents, fit_log_ratios(documents, trusted))
