"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Terms are the words whose presence goes with the label, by a likelihood ratio test
over the examples. Examples are indexed by term in blocks. For many texts together, the
highest cosine that each block can hold is worked out in single precision, with room for
rounding. A text then reads only the blocks that can hold one of its neighbours, in
double precision: the result is exact. Neighbours vote with their cosine as weight,
against one vote of the rate among examples without any such term, which is also the
score of such texts.

Defined results: null and empty texts have no terms; repeated rows get equal scores;
of equally near examples those first in the index count; without examples the score is zero;
columns besides id, text and label are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.groups import spread
from blotter.llm.storage import written
from blotter.llm.words import mix, slices, split_words

#: Labelled examples that the index is fitted on, at most.
MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096
NEIGHBORS = 15
#: Likelihood ratio that a term needs: about one chance in a hundred thousand.
MIN_EVIDENCE = 20.0
BLOCK = 64
#: Texts whose block bounds are worked out together.
_TEXTS = 64
#: Terms at most that have a full row of weights, a value per example; only terms that at
#: least one example in ``BLOCK`` has get one. The others are added from their lists.
_MAX_ROWS = 512
#: More than single precision can be wrong by in a cosine over ``MAX_TERMS`` terms.
_ROUNDING = 1e-3
#: Weight of the rate among examples without terms.
_PRIOR_VOTES = 1.0


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], trim=True)
        owner = words.owner()
        keys = mix(words.hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, first, count = np.unique(keys, return_index=True, return_counts=True)
        text = pa.array(owner[first])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(text),
                batch["toxic"].take(text),
                pa.array(words.hashes[first].view(np.int64)),
                pa.array(count),
            ],
            names=["doc_id", "toxic", "term", "times"],
        )


def _evidence(both: np.ndarray, seen: np.ndarray, toxic: int, total: int) -> np.ndarray:
    """Likelihood ratio statistic of a term's presence against the label."""
    cells = np.stack([both, seen - both, toxic - both, total - toxic - seen + both]).astype(float)
    rows, columns = np.stack([seen, seen, total - seen, total - seen]), np.array(
        [toxic, total - toxic, toxic, total - toxic]
    )
    expected = rows * columns[:, None] / total
    with np.errstate(divide="ignore", invalid="ignore"):
        return 2 * np.where(cells > 0, cells * np.log(cells / expected), 0.0).sum(axis=0)


class ExampleIndex:
    """A block-max inverted index over the unit vectors of labelled examples."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, vectors: pd.DataFrame, prior: float):
        """``terms`` ascend; ``vectors`` has ``example``, ``term`` (number), ``value``, ``toxic``."""
        self.terms, self.weights, self.prior = terms, weights, prior
        examples = vectors.groupby("example")["toxic"].first().sort_index()
        # Examples with like terms share blocks, so that a block's bound says more.
        lead = vectors.sort_values(["value", "term"], ascending=[False, True])
        lead = lead.groupby("example")["term"].first().sort_index()
        order = np.lexsort((examples.index.to_numpy(), lead.to_numpy()))
        self.ids = examples.index.to_numpy()[order]
        self.labels = examples.to_numpy()[order].astype(float)
        place = pd.Series(np.arange(len(order)), index=self.ids)
        at = place[vectors["example"]].to_numpy()
        term, value = vectors["term"].to_numpy(), vectors["value"].to_numpy()
        order = np.lexsort((at, term))
        self.at, self.value = at[order], value[order]
        blocks = -(-len(self.ids) // BLOCK)
        key = term[order] * (blocks + 1) + self.at // BLOCK
        self.cuts = np.searchsorted(key, np.arange(len(terms) * (blocks + 1) + 1))
        self.blocks = blocks
        often = np.bincount(term, minlength=len(terms))
        frequent = np.argsort(-often, kind="stable")[:_MAX_ROWS]
        self.frequent = frequent[often[frequent] * BLOCK >= len(self.ids)]

    @cached_property
    def _rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Each term's row (-1: none) and the rows; made where they are used, not sent."""
        row = np.full(len(self.terms), -1)
        row[self.frequent] = np.arange(len(self.frequent))
        weights = np.zeros((len(self.frequent), self.blocks * BLOCK), np.float32)
        postings, which = spread(*self._lists(self.frequent))
        weights[which, self.at[postings]] = self.value[postings]
        return row, weights

    def _lists(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the whole lists of terms begin and end."""
        first = term * (self.blocks + 1)
        return self.cuts[first], self.cuts[first + self.blocks]

    def bounds(self, text: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The highest cosine in each block, in single precision, for texts numbered from 0."""
        row, weights = self._rows
        texts, row = int(text[-1]) + 1, row[term]
        full = row >= 0
        vectors = np.zeros((texts, len(weights)), np.float32)
        vectors[text[full], row[full]] = value[full]
        cosine = vectors @ weights
        postings, which = spread(*self._lists(term[~full]))
        place = text[~full][which] * cosine.shape[1] + self.at[postings]
        more = value[~full][which] * self.value[postings]
        np.add.at(cosine.reshape(-1), place, more.astype(np.float32))
        return cosine.reshape(texts, self.blocks, BLOCK).max(axis=2)

    def nearest(
        self, term: np.ndarray, value: np.ndarray, bound: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples to a unit vector.

        ``bound`` is the vector's row of ``bounds``, worked out here if not given.
        """
        if bound is None:
            bound = self.bounds(np.zeros(len(term), int), term, value)[0]
        # As many blocks as neighbours are wanted reach this, each with another example.
        least = np.partition(bound, -NEIGHBORS)[-NEIGHBORS] if self.blocks >= NEIGHBORS else 0.0
        blocks = np.flatnonzero((bound > 0) & (bound >= least - 2 * _ROUNDING))
        lists = (term[:, None] * (self.blocks + 1) + blocks).ravel()
        postings, which = spread(self.cuts[lists], self.cuts[lists + 1])
        cosine = np.bincount(
            self.at[postings], value[which // max(len(blocks), 1)] * self.value[postings]
        )
        found = np.flatnonzero(cosine >= max(least - _ROUNDING, 0.0))
        found = found[cosine[found] > 0]
        found = found[np.argsort(-cosine[found], kind="stable")[:NEIGHBORS]]
        return found, cosine[found]

    def scores(
        self, text: np.ndarray, term: np.ndarray, value: np.ndarray
    ) -> Iterator[tuple[int, tuple[float, list, list]]]:
        """Each text with the weighted vote of its nearest examples, their ids and cosines.

        ``text`` ascends; ``value`` holds a unit vector for each text.
        """
        texts, first = np.unique(text, return_index=True)
        cuts = [*first.tolist(), len(text)]
        number = np.repeat(np.arange(len(texts)), np.diff(cuts))
        for start in range(0, len(texts), _TEXTS):
            stop = min(start + _TEXTS, len(texts))
            part = slice(cuts[start], cuts[stop])
            bounds = self.bounds(number[part] - start, term[part], value[part])
            for k in range(start, stop):
                own = slice(cuts[k], cuts[k + 1])
                found, cosine = self.nearest(term[own], value[own], bounds[k - start])
                votes = (cosine * self.labels[found]).sum() + _PRIOR_VOTES * self.prior
                score = min(votes / (cosine.sum() + _PRIOR_VOTES), 1.0)
                yield int(texts[k]), (score, self.ids[found].tolist(), cosine.tolist())


def fit_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ExampleIndex | None:
    """Index the documents that ``labels`` (doc_id, toxic) mark.

    At most ``max_examples`` are used, picked by a hash of their ids; that bounds the
    index, which every worker gets.
    """
    picked = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    counts = written(
        examples.select(F.col("doc_id").cast("long"), "text", "toxic").mapInArrow(
            _term_counts, "doc_id long, toxic int, term long, times long"
        ),
        "example-terms",
    )
    total, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not total:
        return None
    toxic = toxic or 0
    seen = (
        counts.groupBy("term")
        .agg(F.count("*").alias("seen"), F.sum("toxic").alias("both"))
        .where("seen >= 5")
        .toArrow()
        .to_pandas()
    )
    seen["evidence"] = _evidence(seen["both"].to_numpy(), seen["seen"].to_numpy(), toxic, total)
    seen = seen[seen["evidence"] >= MIN_EVIDENCE].nlargest(MAX_TERMS, "evidence").sort_values("term")
    terms = seen["term"].to_numpy(np.int64)
    weights = np.log(total / seen["seen"].to_numpy()) + 1e-9
    chosen = documents.sparkSession.createDataFrame(
        pd.DataFrame({"term": terms, "number": np.arange(len(terms))}), "term long, number int"
    )
    vectors = counts.join(F.broadcast(chosen), "term").drop("term").toArrow().to_pandas()
    with_terms = vectors.drop_duplicates("doc_id")
    without = total - len(with_terms)
    prior = (toxic - with_terms["toxic"].sum() + toxic / total) / (without + 1)
    value = (1 + np.log(vectors["times"])) * weights[vectors["number"]]
    size = np.sqrt((value**2).groupby(vectors["doc_id"]).transform("sum"))
    table = pd.DataFrame(
        {
            "example": vectors["doc_id"],
            "term": vectors["number"].astype(int),
            "value": value / size,
            "toxic": vectors["toxic"],
        }
    )
    return ExampleIndex(terms, weights, table, float(prior))


def score_toxicity(documents: DataFrame, index: ExampleIndex | None) -> DataFrame:
    """``doc_id``, ``score`` and the evidence: ``neighbors`` (example ids) and ``cosines``."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches):
            found = [(index.prior if index else 0.0, [], [])] * batch.num_rows
            words = split_words(batch["text"], trim=True)
            if index and len(index.terms) and len(words.hashes):
                hashes = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
                hit = np.flatnonzero(index.terms[at] == hashes)
                owner = words.owner()[hit]
                keys, count = np.unique(owner * len(index.terms) + at[hit], return_counts=True)
                owner, term = np.divmod(keys, len(index.terms))
                value = (1 + np.log(count)) * index.weights[term]
                vectors = np.split(value, np.flatnonzero(np.diff(owner)) + 1)
                value = np.concatenate([own / np.linalg.norm(own) for own in vectors])
                for text, score in index.scores(owner, term, value):
                    found[text] = score
            score, ids, cosines = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(score, pa.float64()),
                    pa.array(ids, pa.list_(pa.int64())),
                    pa.array(cosines, pa.list_(pa.float64())),
                ],
                names=["doc_id", "score", "neighbors", "cosines"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, neighbors array<long>, cosines array<double>"
    )
