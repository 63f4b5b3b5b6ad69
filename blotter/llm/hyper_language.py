"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. A run of three letters is
the product of its letters' vectors, each permuted by its place in the run (binding);
a text is the sum of its runs' vectors (bundling). A language's prototype is the sum
of its training texts' unit vectors, and a text gets the language whose prototype has
the largest cosine with it. The letters' vectors come from their code points, so
nothing has to be stored for an alphabet.

Defined results: null texts and texts without a letter are ``und`` with score zero, as
is every text if nothing was learned; ties go to the first language in order; repeated
rows get equal results; columns besides id, text and lang are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import slices

DIMENSIONS = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1 << 14)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng([3, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def letter_runs(text: str) -> np.ndarray:
    """Every run of three letters as one number; a space stands between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]])
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """Bind the letters of each run."""
    low = (1 << 21) - 1
    total = None
    for place, codes in enumerate((runs >> 42, runs >> 21 & low, runs & low)):
        letters, back = np.unique(codes, return_inverse=True)
        table = np.stack([np.roll(_letter(int(code)), 2 - place) for code in letters])[back]
        total = table if total is None else total * table
    return total.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The unit vector of each text; zero for a text without a letter."""
    found = [np.unique(letter_runs(text or ""), return_counts=True) for text in texts]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *(runs for runs, _ in found)]))
    if len(known):
        table = run_vectors(known)
        for k, (runs, count) in enumerate(found):
            if len(runs):
                vectors[k] = count.astype(np.float32) @ table[np.searchsorted(known, runs)]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the vectors of each language, over a task's texts."""
    sums: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        vectors = text_vectors(batch["text"].to_pylist())
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            own = vectors[langs == lang].sum(axis=0, dtype=np.float64)
            sums[lang] = sums.get(lang, 0) + own
    yield from _packed(sums)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, data in zip(batch["lang"].to_pylist(), batch["total"].to_pylist(), strict=True):
            sums[lang] = sums.get(lang, 0) + np.frombuffer(data)
    yield from _packed(sums)


def _packed(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(list(sums), pa.string()),
            pa.array([total.tobytes() for total in sums.values()], pa.binary()),
        ],
        names=["lang", "total"],
    )


def fit_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The unit prototype of every language in ``labelled`` (text, lang)."""
    kind = "lang string, total binary"
    sums = (
        labelled.where("lang is not null and text is not null")
        .select("text", F.col("lang").cast("string"))
        .mapInArrow(_bundle, kind)
        .repartition("lang")
        .mapInArrow(_add, kind)
        .collect()
    )
    totals = {row["lang"]: np.frombuffer(row["total"]) for row in sums}
    return {
        lang: total / np.linalg.norm(total) for lang, total in sorted(totals.items()) if total.any()
    }


def predict_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, zero at least) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value, UNKNOWN], object)
        table = np.array([*shared.value.values(), np.zeros(DIMENSIONS)])
        for batch in slices(batches):
            vectors = text_vectors(batch["text"].to_pylist())
            cosine = vectors @ table[:-1].T if len(table) > 1 else np.zeros((len(vectors), 1))
            best = np.where(vectors.any(axis=1) & (len(table) > 1), cosine.argmax(axis=1), -1)
            score = np.where(best < 0, 0.0, np.clip(cosine.max(axis=1), 0.0, 1.0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
