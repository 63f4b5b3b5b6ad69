"""Substring dedup: fuzzy passages that documents share, found by collinear chaining.

1. Seeds: all runs of five words. Every place of a seed is linked to the seed's first
   place over all documents (``first_places``); seeds that occur once go no further.
2. Chains: per pair of documents, seeds on one diagonal merge into segments, and a
   Fenwick tree finds the best chains of segments that ascend in both documents,
   less a cost for the words between them.
3. Alignment: the words of each chain are compared along its segments, the gaps
   between them by longest common subsequence, and the ends extended while they
   stay alike. A passage counts if it has ``min_words`` and enough equal words; where
   the whole chain does not, every part of it that does counts by itself.

A document's passage is linked to one earlier copy, not to all: later copies are
found whatever their number, and pairs are never expanded. A passage made of lines that
came first in different documents has seeds linked to each of them. So combinations of
such seeds are looked up too, in the same way: two seeds 20 words apart, which edits
elsewhere in the passage leave alone, and whole runs of ``min_words``. They are aligned
where the links of seeds found no copy of the words between them. The result does not
depend on how the documents are partitioned.

Defined results: null and empty texts have no passages; documents without a
``doc_id`` are not compared; rows that repeat a ``doc_id`` are one document, which is
never a copy of itself; ties go to the smaller ``doc_id``. Columns other than
``doc_id`` and ``text`` are ignored here and kept by ``remove_repeated_passages``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.alignment import common_words, extend
from blotter.llm.first_places import (
    PACKED,
    PACKED_ARROW,
    Blocks,
    Places,
    count_parts,
    link_to_first,
    read_blocks,
)
from blotter.llm.groups import column, whole_groups
from blotter.llm.storage import written
from blotter.llm.words import mix, ngrams, slices, split_words

SEED_WORDS = 5
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
#: Words looked at beyond a chain's ends.
MARGIN = 64
#: Words that seeds on one diagonal may lie apart and still make one segment.
_JOIN = 24
#: Cost of a word between two segments; a seed of five words pays for about 30.
_GAP_COST = 0.15
#: Chains that span fewer words are common phrases. Two lines that meet in a passage
#: share at least this many words' span of seeds across the seam.
_MIN_SPAN = 8
#: Words between the begins of two seeds that are looked up together.
_APART = 20
#: Windows are cut at multiples of this, so that chains to one place share them.
_GRID = 128
_GAP_LIMIT = 512

_CHAINS = (
    "doc_id long, first_id long, own array<int>, other array<int>, size array<int>, "
    "low int, high int, first_low int, first_high int"
)
_CHAIN_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("first_id", pa.int64())]
    + [(name, pa.list_(pa.int32())) for name in ("own", "other", "size")]
    + [(name, pa.int32()) for name in ("low", "high", "first_low", "first_high")]
)
#: Chains and packed combinations in one table; ``own`` is null for the latter.
_BOTH = pa.schema([*_CHAIN_ARROW, *PACKED_ARROW])
_SPANS = "doc_id long, start int, stop int, first_id long, first_start int, first_stop int, similarity double"


def _find_seeds(parts: int):
    """The seeds of all texts, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(parts)
        for batch in slices(batches):
            words = split_words(batch["text"])
            seeds, at = ngrams(words, SEED_WORDS)
            owner = words.owner()[at]
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            yield from blocks.add(seeds, ids[owner], (at - words.rows[owner]).astype(np.int32))
        yield from blocks.rest()

    return run


def _combinations(places: Places, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and places of seeds that stand together but came first in different documents.

    One key is made of all seeds of a run of ``min_words``, one of two seeds ``_APART``
    words apart, whatever stands between them. Seeds that came first at the same
    distance in one document need no key: their links lead to that document.
    """
    doc, at = places.doc, places.at
    seed = mix(mix(places.first.view(np.uint64)) + places.first_at.view(np.uint64))
    shift = places.first_at - at
    turn = (places.first[1:] != places.first[:-1]) | (shift[1:] != shift[:-1])
    turns = np.concatenate([[0], np.cumsum(turn)])
    last = min_words - SEED_WORDS
    count = max(len(at) - last, 0)
    whole = (doc[:count] == doc[last:]) & (at[last:] - at[:count] == last)
    run = np.flatnonzero(whole & (turns[:count] != turns[last:]))
    runs = np.zeros(len(run), np.uint64)
    for step in [*range(0, last, SEED_WORDS), last]:
        runs = mix(runs + seed[run + step])
    # Documents ascend, so place numbers do.
    number = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 32 | at
    other = np.minimum(np.searchsorted(number, number + _APART), max(len(at) - 1, 0))
    pair = np.flatnonzero(
        (number[other] == number + _APART)
        & ((places.first[other] != places.first) | (shift[other] != shift))
    )
    pairs = mix(mix(seed[pair]) + seed[other[pair]])
    own = np.concatenate([run, pair])
    return np.concatenate([runs, pairs]), doc[own], at[own].astype(np.int32)


def chain_segments(own: np.ndarray, other: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Best chains of segments ascending in both sequences, as lists of segment numbers.

    ``own`` must ascend. A Fenwick tree over the ends in the other sequence holds the
    best score of the chains that end there. Every segment is in at most one chain.
    """
    count = len(own)
    ends = sorted(range(count), key=lambda k: own[k] + size[k])
    stops = np.unique(other + size)
    starts_rank = np.searchsorted(stops, other, side="right").tolist()
    ends_rank = (np.searchsorted(stops, other + size) + 1).tolist()
    own, other, size = own.tolist(), other.tolist(), size.tolist()
    half = _GAP_COST / 2
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(stops) + 1)
    score, before = [0.0] * count, [-1] * count
    waiting = 0
    for k in range(count):
        while waiting < count and own[ends[waiting]] + size[ends[waiting]] <= own[k]:
            j = ends[waiting]
            value = (score[j] + half * (own[j] + other[j] + 2 * size[j]), j)
            rank = ends_rank[j]
            while rank < len(tree):
                if tree[rank] < value:
                    tree[rank] = value
                rank += rank & -rank
            waiting += 1
        best, rank = (-np.inf, -1), starts_rank[k]
        while rank:
            if tree[rank] > best:
                best = tree[rank]
            rank -= rank & -rank
        gain = best[0] - half * (own[k] + other[k])
        score[k] = size[k] + max(gain, 0.0)
        before[k] = best[1] if gain > 0 else -1
    used, chains = set(), []
    for k in sorted(range(count), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(k)
            k = before[k]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chain_seeds(parts: int, min_words: int):
    """Chains of seeds, and the combinations of seeds from different documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(parts)
        for places in read_blocks(batches):
            if len(places.doc):
                for chains in _chain(places, SEED_WORDS):
                    yield _with_columns(chains, _BOTH)
                for rows in blocks.add(*_combinations(places, min_words)):
                    yield _with_columns(rows, _BOTH)
        for rows in blocks.rest():
            yield _with_columns(rows, _BOTH)

    return run


def _chain_combinations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for places in read_blocks(batches):
        yield from _chain(places, _APART + SEED_WORDS)


def _with_columns(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The batch with all columns of a schema, those it lacks being null."""
    have = batch.schema.names
    return pa.RecordBatch.from_arrays(
        [
            batch[field.name] if field.name in have else pa.nulls(batch.num_rows, field.type)
            for field in schema
        ],
        schema=schema,
    )


def _chain(places: Places, words: int) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents, from links of runs of so many words."""
    doc, at, first, first_at = places
    apart = doc != first
    if apart.any():
        doc, at, first, first_at = (x[apart] for x in (doc, at, first, first_at))
        slant = at - first_at
        order = np.lexsort((at, slant, first, doc))
        doc, at, first, first_at, slant = (x[order] for x in (doc, at, first, first_at, slant))
        new = np.ones(len(doc), bool)
        new[1:] = (
            (doc[1:] != doc[:-1])
            | (first[1:] != first[:-1])
            | (slant[1:] != slant[:-1])
            | (at[1:] - at[:-1] > _JOIN)
        )
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(doc)) - 1
        size = at[tail] - at[head] + words
        doc, first, own, other = doc[head], first[head], at[head], first_at[head]
        order = np.lexsort((own, first, doc))
        doc, first, own, other, size = (x[order] for x in (doc, first, own, other, size))
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(doc))
        # No chain spans more than all segments of its pair.
        wide = np.maximum.reduceat(own + size, heads) - own[heads] >= _MIN_SPAN
        rows = []
        for begin, end in zip(heads[wide].tolist(), tails[wide].tolist(), strict=True):
            if end - begin == 1:
                chains = [[0]]
            else:
                chains = chain_segments(own[begin:end], other[begin:end], size[begin:end])
            for chain in chains:
                k = begin + np.array(chain)
                last = k[-1]
                if own[last] + size[last] - own[k[0]] < _MIN_SPAN:
                    continue
                cut = [
                    _window(own[k[0]], own[last] + size[last]),
                    _window(other[k[0]], other[last] + size[last]),
                ]
                rows.append((doc[last], first[last], own[k], other[k], size[k], *cut[0], *cut[1]))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _CHAIN_ARROW, strict=True)],
                schema=_CHAIN_ARROW,
            )


def _window(start: int, stop: int) -> tuple[int, int]:
    low = max(int(start) - MARGIN, 0) // _GRID * _GRID
    return low, -(-(int(stop) + MARGIN) // _GRID) * _GRID


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words, as 32-bit codes, of every window asked for."""
    for batch in slices(batches):
        words = split_words(batch["text"])
        codes = words.hashes.astype(np.uint32)
        ids, lows, highs, parts = [], [], [], []
        for k, (doc, asked) in enumerate(
            zip(batch["doc_id"].to_pylist(), batch["windows"].to_pylist(), strict=True)
        ):
            own = codes[words.rows[k] : words.rows[k + 1]]
            for window in asked:
                ids.append(doc)
                lows.append(window["low"])
                highs.append(window["high"])
                parts.append(own[window["low"] : window["high"]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(lows, pa.int32()),
                pa.array(highs, pa.int32()),
                pa.array(parts, pa.binary()),
            ],
            names=["doc_id", "low", "high", "words"],
        )


def _equal_words(own: np.ndarray, other: np.ndarray) -> int:
    """Equal words of two stretches of one length.

    Where several words in a row differ, one side may have a word too many that it
    makes up for later; such places are aligned by longest common subsequence.
    """
    same = own == other
    equal, wrong = int(same.sum()), np.flatnonzero(~same)
    if len(wrong) < 3:
        return equal
    for part in np.split(wrong, np.flatnonzero(np.diff(wrong) > SEED_WORDS) + 1):
        low, high = int(part[0]), int(part[-1]) + 1
        if 3 <= high - low <= _GAP_LIMIT:
            equal += common_words(own[low:high].tolist(), other[low:high].tolist())
            equal -= int(same[low:high].sum())
    return equal


def _equal_runs(
    own: np.ndarray, other: np.ndarray, segments: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    """The runs of equal words on the segments, as segments of their own."""
    runs = []
    for i, j, size in segments:
        same = np.concatenate([[False], own[i : i + size] == other[j : j + size], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).tolist()
        runs += [(i + a, j + a, b - a) for a, b in edges if b - a >= SEED_WORDS]
    return runs


def align_chain(
    own: np.ndarray,
    other: np.ndarray,
    segments: list[tuple[int, int, int]],
    min_words: int,
    min_similarity: float,
) -> list[tuple[int, int, int, int, float]]:
    """Align two word sequences along a chain and find the stretches that are alike.

    Returns both spans and the similarity of every stretch of ``min_words`` or more
    that has enough equal words and lies in no longer one: the whole chain, or parts
    of it where the words between them are too different.
    """
    runs = np.array(_equal_runs(own, other, segments), np.int64).reshape(-1, 3)
    if not len(runs):
        return []
    begin, end = runs[:, :2], runs[:, :2] + runs[:, 2:]
    # Equal words up to each run's begin, from the first run on.
    equal = np.zeros(len(runs), np.int64)
    for k, ((i, j), (x, y)) in enumerate(zip(end[:-1].tolist(), begin[1:].tolist(), strict=True)):
        gap, other_gap = own[i:x], other[j:y]
        if len(gap) == len(other_gap):
            equal[k + 1] = _equal_words(gap, other_gap)
        elif max(len(gap), len(other_gap)) <= _GAP_LIMIT:
            equal[k + 1] = common_words(gap.tolist(), other_gap.tolist())
    equal[1:] += runs[:-1, 2]
    equal = np.cumsum(equal)

    def before(k: int) -> tuple[int, int, int]:
        low, other_low = end[k - 1] if k else (0, 0)
        return extend(own[low : begin[k, 0]][::-1], other[other_low : begin[k, 1]][::-1])

    def after(k: int) -> tuple[int, int, int]:
        high, other_high = begin[k + 1] if k + 1 < len(runs) else (len(own), len(other))
        return extend(own[end[k, 0] : high], other[end[k, 1] : other_high])

    # A stretch begins and ends at a run, or where the words next to it stay alike.
    first = np.column_stack([begin, equal])
    last = np.column_stack([end, equal + runs[:, 2]])
    whole = np.array([first[0] - before(0), last[-1] + after(len(runs) - 1)])
    found = _alike(whole[:1], whole[1:], min_words, min_similarity)
    if found or whole[1, 0] - whole[0, 0] < min_words:
        return found
    every = range(len(runs))
    first = np.stack([first - [before(k) for k in every], first], axis=1).reshape(-1, 3)
    last = np.stack([last, last + [after(k) for k in every]], axis=1).reshape(-1, 3)
    return _alike(first, last, min_words, min_similarity)


def _alike(
    first: np.ndarray, last: np.ndarray, min_words: int, min_similarity: float
) -> list[tuple[int, int, int, int, float]]:
    """The longest stretch from each begin that is alike, unless an earlier one holds it.

    Begins and ends are rows of both places and the number of equal words before them.
    """
    found, done = [], 0
    for start in first:
        size = last[done:] - start
        longer = size[:, :2].max(axis=1)
        good = np.flatnonzero((size[:, 0] >= min_words) & (size[:, 2] >= min_similarity * longer))
        if len(good):
            k = good[-1]
            stop = last[done + k]
            alike = float(size[k, 2] / longer[k])
            found.append((int(start[0]), int(stop[0]), int(start[1]), int(stop[1]), alike))
            done += int(k) + 1
        if done == len(last):
            break
    return found


def _align(min_words: int, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                own = np.frombuffer(row["words"], np.uint32)
                other = np.frombuffer(row["first_words"], np.uint32)
                low, first_low = row["low"], row["first_low"]
                segments = [
                    (i - low, j - first_low, size)
                    for i, j, size in zip(row["own"], row["other"], row["size"], strict=True)
                ]
                for start, stop, begin, end, alike in align_chain(
                    own, other, segments, min_words, min_similarity
                ):
                    rows.append(
                        (row["doc_id"], start + low, stop + low, row["first_id"])
                        + (begin + first_low, end + first_low, alike)
                    )
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(x, t)
                        for x, t in zip(zip(*rows, strict=True), [*kinds, pa.float64()], strict=True)
                    ],
                    names=[part.split()[0] for part in _SPANS.split(", ")],
                )

    return run


def shared_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Passages that a document shares with an earlier one.

    Returns ``doc_id``, ``start``, ``stop`` (word numbers, the stop excluded),
    ``first_id``, ``first_start``, ``first_stop`` (the earlier copy) and ``similarity``
    (equal words over the longer copy's words).
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    parts = count_parts(texts)
    # A task that runs again must cut its documents into the same blocks.
    ordered = texts.sortWithinPartitions("doc_id", "text")
    both = written(
        link_to_first(ordered.mapInArrow(_find_seeds(parts), PACKED)).mapInArrow(
            _chain_seeds(parts, min_words), f"{_CHAINS}, {PACKED}"
        ),
        "chains",
    )
    combinations = link_to_first(both.where("own is null").select(*PACKED_ARROW.names))
    more = written(combinations.mapInArrow(_chain_combinations, _CHAINS), "more-chains")
    chains = both.where("own is not null").select(*more.columns)
    every = chains.union(more)
    asked = every.select("doc_id", "low", "high").union(
        every.select("first_id", "first_low", "first_high")
    )
    wanted = asked.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")))
    windows = written(
        texts.join(wanted.toDF("doc_id", "windows"), "doc_id").mapInArrow(
            _cut_windows, "doc_id long, low int, high int, words binary"
        ),
        "windows",
    )
    align = _align(min_words, min_similarity)
    found = written(_with_words(chains, windows).mapInArrow(align, _SPANS), "spans")
    # Words that have an earlier copy already need no other.
    known = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("known"))
    inside = "exists(known, x -> x.start <= own[0] and x.stop >= element_at(own, -1) + element_at(size, -1))"
    open_chains = more.join(known, "doc_id", "left").where(f"known is null or not {inside}")
    return found.union(_with_words(open_chains, windows).mapInArrow(align, _SPANS))


def _with_words(chains: DataFrame, windows: DataFrame) -> DataFrame:
    """Chains with the words around them in both documents."""
    origins = windows.toDF("first_id", "first_low", "first_high", "first_words")
    return (
        chains.join(windows, ["doc_id", "low", "high"])
        .join(origins, ["first_id", "first_low", "first_high"])
        .select(
            *("doc_id", "first_id", "own", "other", "size", "low", "first_low"),
            *("words", "first_words"),
        )
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document's repeated passages, the first copies included.

    Returns ``doc_id``, ``start`` and ``stop`` (word numbers), ``first_id`` (the document
    with the earlier copy; its own id for a first copy), ``is_first`` and
    ``similarity``. Overlapping passages of a document are one row.
    """
    spans = written(shared_passages(documents), "passages")
    copies = spans.select(
        "doc_id", "start", "stop", "first_id", F.lit(False).alias("is_first"), "similarity"
    )
    firsts = spans.groupBy("first_id", "first_start", "first_stop").agg(F.lit(1.0).alias("alike"))
    firsts = firsts.select(
        *("first_id", "first_start", "first_stop", "first_id"), F.lit(True), "alike"
    )
    return (
        copies.union(firsts)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            _merge_spans,
            "doc_id long, start int, stop int, first_id long, is_first boolean, similarity double",
        )
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a document's overlapping spans; first copies only where no other copy is."""
    for table in whole_groups(batches, "doc_id"):
        doc, start, stop, first, is_first, alike = (column(table, x) for x in table.column_names)
        order = np.lexsort((start, is_first, doc))
        doc, start, stop, first, is_first, alike = (
            x[order] for x in (doc, start, stop, first, is_first.astype(bool), alike)
        )
        # Shifted by its group's number, a span cannot reach into the next group.
        group = np.cumsum(
            np.r_[False, (doc[1:] != doc[:-1]) | (is_first[1:] != is_first[:-1])]
        ).astype(np.int64)
        shift = group * (int(stop.max()) + 1)
        reach = np.maximum.accumulate(stop + shift)
        head = np.flatnonzero(np.r_[True, (start + shift)[1:] >= reach[:-1]])
        stop = np.maximum.reduceat(stop, head)
        first, alike = np.minimum.reduceat(first, head), np.minimum.reduceat(alike, head)
        doc, start, is_first = doc[head], start[head], is_first[head]
        # A first copy of one passage that is itself a copy of another counts as a copy.
        number = np.unique(doc, return_inverse=True)[1] * (int(stop.max()) + 1)
        copies = np.flatnonzero(~is_first)
        before = np.searchsorted((number + start)[copies], number + stop) - 1
        covered = np.zeros(len(doc), bool)
        covered[before >= 0] = (
            (number + stop)[copies][before[before >= 0]] > (number + start)[before >= 0]
        )
        kept = np.flatnonzero(~is_first | ~covered)
        columns = (doc, start, stop, first, is_first, alike)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[kept]) for x in columns], names=table.column_names
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut repeated passages out of all documents but the first that has them.

    Texts keep everything else as it was; ``n_chars`` follows the text where the table
    has it. A document that is left without a word goes, unless it had none before.
    """
    spans = repeated_passages(documents).where("not is_first")
    cuts = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))))
    cuts = written(cuts.toDF("cut_id", "cuts"), "cuts")
    joined = documents.join(cuts, documents["doc_id"].cast("long") == cuts["cut_id"], "left")
    kind = documents.schema
    # Longer than every name of the table, so like none of them.
    cuts_name = max(kind.names, key=len) + "_cuts"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cut = batch["text"].to_pylist(), batch[cuts_name].to_pylist()
            kept = np.ones(len(texts), bool)
            for k, spans in enumerate(cut):
                if spans and texts[k]:
                    texts[k] = _without(texts[k], spans)
                    kept[k] = bool(texts[k].encode().split())
            columns = {name: batch[name] for name in kind.names}
            columns["text"] = pa.array(texts, batch["text"].type)
            if "n_chars" in columns:
                sizes = [
                    old if spans is None else len(text or "")
                    for old, text, spans in zip(batch["n_chars"].to_pylist(), texts, cut, strict=True)
                ]
                columns["n_chars"] = pa.array(sizes, batch["n_chars"].type)
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(kept))

    columns = [documents[name] for name in kind.names]
    return joined.select(*columns, cuts["cuts"].alias(cuts_name)).mapInArrow(run, kind)


def _without(text: str, spans: list[dict]) -> str:
    words = split_words(pa.array([text]))
    data, rest, at = words.data.tobytes(), [], 0
    for span in spans:
        rest.append(data[at : words.begin[span["start"]]])
        at = int(words.begin[span["stop"]]) if span["stop"] < len(words.begin) else len(data)
    return b"".join([*rest, data[at:]]).decode()
