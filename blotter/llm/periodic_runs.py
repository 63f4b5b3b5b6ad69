"""Find stretches of text that repeat themselves over and over, and collapse them.

A run is a stretch of consecutive words in which words ``period`` apart are the same, for
the smallest such period, and which no neighbouring word extends. Only runs of at least
``MIN_LENGTH`` words and ``MIN_ROUNDS`` periods count.

The places of a text are sorted by the words that follow (prefix doubling over many texts
at once). Neighbours in that order are then joined by falling length of what they share,
as Kruskal's algorithm joins edges: places that share at least that many words form one
class, kept by union-find with an ordered set of places for each class. Two places of a
run, one period apart, have no third place of their class between them at the moment when
they meet, since the run would have a smaller period otherwise. So only places that become
neighbours in their class's order, no further apart than what they share, can begin a run,
and what they share tells its length. All runs are found, and each once.

Defined results: null and empty texts have no runs and an empty collapsed text; rows are
searched one by one, so repeated rows get equal results; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import mix, slices, split_words

#: Words in a run, at least.
MIN_LENGTH = 6
#: Times that a run has its period, at least.
MIN_ROUNDS = 4

RUN_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Where the groups of equal sorted keys begin."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return first


class SuffixOrder:
    """The places of several texts in the order of the words that follow them.

    ``levels`` lists, for the lengths 1, 2, 4, ..., the places whose next words of that
    length stand elsewhere in the text too, with a number for those words.
    """

    def __init__(self, hashes: np.ndarray, rows: np.ndarray):
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        self.ends = rows[1:][owner]
        keys = mix(hashes + owner.astype(np.uint64) * _SALT)
        self.order = np.argsort(keys, kind="stable")
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        number = np.zeros(len(keys), np.int64)
        slots, places, keys, length = np.arange(len(keys)), self.order, keys[self.order], 1
        while len(slots):
            first = _group_starts(keys)
            number[places] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
            shared = ~(first & np.append(first[1:], True))
            slots, places = slots[shared], places[shared]
            at = np.sort(places)
            self.levels.append((length, at, number[at]))
            # Places with equal numbers are told apart by what follows the words so far.
            after = places + length
            inside = after < self.ends[places]
            follow = np.where(inside, number[np.where(inside, after, 0)], -1) + 1
            keys = number[places] * (len(number) + 1) + follow
            by = np.argsort(keys, kind="stable")
            places, keys, length = places[by], keys[by], 2 * length
            self.order[slots] = places

    def shared_words(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes at two places of a text have in common."""
        total = np.zeros(len(one), np.int64)
        for length, at, number in reversed(self.levels):
            if not len(at):
                continue
            a, b = one + total, other + total
            i = np.minimum(np.searchsorted(at, a), len(at) - 1)
            j = np.minimum(np.searchsorted(at, b), len(at) - 1)
            last = np.maximum(a, b) < self.ends[one]
            same = last & (at[i] == a) & (at[j] == b) & (number[i] == number[j])
            total += length * same
        return total


def find_runs(
    hashes: np.ndarray, rows: np.ndarray, min_length: int = MIN_LENGTH, rounds: int = MIN_ROUNDS
) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in order.

    ``hashes`` has a number for each word; text ``i`` has the words ``rows[i]:rows[i + 1]``.
    Starts are places in ``hashes``.
    """
    if not len(hashes):
        return []
    suffixes = SuffixOrder(hashes, rows)
    # Places one period apart share all of the run but one period.
    least = min(max(min_length - p, (rounds - 1) * p) for p in range(1, min_length + 1))
    one, other = suffixes.order[:-1], suffixes.order[1:]
    for length, at, number in suffixes.levels:
        if length <= least:
            group = np.full(len(hashes), -1)
            group[at] = number
            near = (group[one] >= 0) & (group[one] == group[other])
            one, other = one[near], other[near]
    share = suffixes.shared_words(one, other)
    by = np.argsort(-share, kind="stable")
    by = by[share[by] >= least]
    edges = zip(share[by].tolist(), one[by].tolist(), other[by].tolist(), strict=True)
    places = np.concatenate([one, other])
    before = dict(zip(places.tolist(), hashes[places - 1].tolist(), strict=True))
    # A text's first word has no word before it that could extend a run.
    before.update(dict.fromkeys(rows[:-1].tolist()))
    return _join_classes(edges, before, min_length, rounds)


def _join_classes(edges, before: dict, min_length: int, rounds: int) -> list[tuple[int, int, int]]:
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs = []

    def find(place: int) -> int:
        if place not in parent:
            parent[place], members[place] = place, [place]
        while (above := parent[place]) != place:
            parent[place] = place = parent[above]
        return place

    def begins_run(left: int, right: int, share: int) -> bool:
        period = right - left
        long_enough = share + period >= max(min_length, rounds * period)
        return long_enough and (before[left] is None or before[left] != before[right])

    for share, level in groupby(edges, itemgetter(0)):
        seeds = []
        for _, one, other in level:
            small, large = sorted((find(one), find(other)), key=lambda root: len(members[root]))
            parent[small] = large
            into, moved = members[large], None
            for place in members.pop(small):
                k = bisect_left(into, place)
                # Two places of the smaller class have met before.
                if k and into[k - 1] != moved and begins_run(into[k - 1], place, share):
                    seeds.append((into[k - 1], place))
                if k < len(into) and begins_run(place, into[k], share):
                    seeds.append((place, into[k]))
                into.insert(k, place)
                moved = place
        for left, right in set(seeds):
            # A place that joined later at this level may have come between the two.
            into = members[find(left)]
            if into[bisect_left(into, left) + 1] == right:
                runs.append((left, share + right - left, right - left))
    return sorted(runs, key=itemgetter(0, 2))


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words but for those that a run repeats, joined by single spaces."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def collapse_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, rounds: int = MIN_ROUNDS
) -> DataFrame:
    """The runs of every text, by start and period, and the text with each run said once.

    Starts count words from 0. A word is left out of ``collapsed`` if a run has it after
    the run's first period.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("doc_id", pa.int64()),
                ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in _RUN]))),
                ("collapsed", pa.string()),
            ]
        )
        for batch in slices(batches):
            words = split_words(batch["text"], fold_case=False)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            found = find_runs(words.hashes, words.rows, min_length, rounds)
            owners = np.searchsorted(words.rows, [run[0] for run in found], side="right") - 1
            for owner, (start, length, period) in zip(owners.tolist(), found, strict=True):
                runs[owner].append((start - int(words.rows[owner]), length, period))
            texts = batch["text"].cast(pa.binary()).to_pylist()
            collapsed = [_collapse(t or b"", r) for t, r in zip(texts, runs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([[dict(zip(_RUN, run, strict=True)) for run in r] for r in runs],
                             schema.field("runs").type),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                schema=schema,
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUN_SCHEMA)


_RUN = ("start", "length", "period")
