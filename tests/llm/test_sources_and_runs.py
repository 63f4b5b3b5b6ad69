"""Mixing and comparing sources, and periodic runs, against plain versions on made-up rows."""

import heapq
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import periodic_runs, source_divergence, source_mixing

SCHEMA = "doc_id long, text string, lang string, source string, number int, share int, runs int"


def table(spark, rows):
    """Rows of (id, text, language, source) beside columns whose names operators use too."""
    return spark.createDataFrame([(*row, 1, 2, 3) for row in rows], SCHEMA).repartition(3)


def highest_quotients(votes, seats):
    """Seats given out one at a time."""
    quota = [0] * len(votes)
    rivals = [(-v, k) for k, v in enumerate(votes) if v]
    heapq.heapify(rivals)
    for _ in range(seats if rivals else 0):
        _, k = rivals[0]
        quota[k] += 1
        heapq.heapreplace(rivals, (-votes[k] / (2 * quota[k] + 1), k))
    return quota


def test_seats_match_those_given_one_at_a_time(spark):
    chance = random.Random(4)
    groups = [
        ([chance.choice([0, 1, 7, 7, 50, 1000, 12345]) for _ in range(n)], seats)
        for n, seats in ((1, 9), (3, 0), (5, 1), (8, 40), (30, 7), (12, 1000), (2, 5))
    ]
    rows = [
        (g, k, v, seats) for g, (votes, seats) in enumerate(groups) for k, v in enumerate(votes)
    ]
    parties = spark.createDataFrame(rows, "team long, party long, votes long, seats long")
    found = {(r["team"], r["party"]): r["quota"]
             for r in source_mixing.apportion(parties, "team", "party").collect()}
    for g, (votes, seats) in enumerate(groups):
        assert [found[g, k] for k in range(len(votes))] == highest_quotients(votes, seats)


def test_targets_stop_at_the_limit_and_pass_the_rest_on(spark):
    sizes = [("a", 10), ("b", 500), ("c", 490), (None, 1000), ("d", 0)]
    frame = spark.createDataFrame(sizes, "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mixing.source_targets(frame).collect()}
    # Weights: a 5, b 2, c 1, d 5, null 2. The full sources a and d leave 1970 for 5 parts.
    assert found == {"a": 30.0, "b": 788.0, "c": 394.0, "d": 0.0, None: 788.0}


def test_mix_comes_near_its_targets_whole_and_repeatable(spark):
    chance = random.Random(8)
    rows = [
        (k, " w" * chance.choice([0, 1, 40, 300]), "en", chance.choice(["x", "x", "x", "y", None]))
        for k in range(600)
    ] + [(700, None, "en", "x"), (None, "two words", None, "y"), (3, "again", "en", "x")]
    mixed = source_mixing.mix_sources(table(spark, rows), shard_documents=50)
    found = sorted(mixed.collect(), key=str)
    assert len(found) == len(rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    for source in ("x", "y", None):
        own = [r for r in found if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 100
    again = source_mixing.mix_sources(table(spark, rows[::-1]), shard_documents=50)
    assert sorted(again.collect(), key=str) == found


def test_source_comparison_matches_sql(spark):
    chance = random.Random(2)
    words = ["the", "The", "of", "éclair", "ÉCLAIR", "word", "words", "wordsmith", "x1y", "日本", "q"]
    rows = [
        (k, " ".join(chance.choices(words, range(1, 12), k=chance.randint(0, 30))),
         chance.choice(["en", "en", "fr", None]), chance.choice(["s1", "s2", "s3", "", None]))
        for k in range(400)
    ] + [(900, None, "en", "s9"), (901, "rare", "xx", "s1"), (902, "-", "xx", "s2"), (903, "a-b", "yy", "s")]
    documents = table(spark, rows)
    found = [tuple(r) for r in source_divergence.source_divergence(documents).collect()]
    con = duckdb.connect()
    con.register("documents", documents.select("text", "lang", "source").toPandas())
    expected = con.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(found) == sorted(expected)
    assert ("xx", "s1", "pair", "s2", 0, 1) in found


def test_terms_end_where_texts_do():
    data, at = np.frombuffer(b"abcd1ef", np.uint8), np.array([0, 2, 2, 7])
    begin, end, owner = source_divergence.find_terms(data, at)
    assert list(zip(begin, end, owner, strict=True)) == [(0, 2, 0), (2, 4, 2), (5, 7, 2)]


def plain_runs(words):
    """Every run, by trying all periods."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        while start < len(same):
            stop = same.index(False, start)
            length = stop - start + period
            if length >= max(6, 4 * period) and not any(
                s <= start and start + length <= s + n for s, n, _ in found
            ):
                found.add((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_trying_all_periods():
    chance = random.Random(3)
    for _ in range(500):
        texts = []
        for _ in range(chance.randint(1, 4)):
            text = []
            for _ in range(chance.randint(0, 8)):
                unit = chance.choices(range(chance.randint(1, 4)), k=chance.randint(1, 6))
                text += unit * chance.randint(1, 7)
            texts.append(text)
        rows = np.cumsum([0, *map(len, texts)])
        expected = [
            (start + int(row), length, period)
            for row, text in zip(rows, texts, strict=False)
            for start, length, period in plain_runs(text)
        ]
        assert periodic_runs.find_runs(np.array(sum(texts, []), np.uint64), rows) == expected


def test_runs_are_collapsed_to_one_round(corpus):
    rows = [
        (1, "now " + "la  la\tdi " * 5 + "end"),
        (2, "no no no no no"),
        (3, "no no no no no no\n"),
        (4, None),
        (5, ""),
        (6, "word " * 200_000),
    ]
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(corpus(rows * 2)).collect()}
    runs = {key: [tuple(run) for run in row["runs"]] for key, row in found.items()}
    assert runs == {1: [(1, 15, 3)], 2: [], 3: [(0, 6, 1)], 4: [], 5: [], 6: [(0, 200_000, 1)]}
    collapsed = {key: row["collapsed"] for key, row in found.items()}
    assert collapsed == {
        1: "now la la di end", 2: "no no no no no", 3: "no", 4: "", 5: "", 6: "word",
    }


@pytest.mark.parametrize(
    "operator",
    [source_mixing.mix_sources, source_divergence.source_divergence, periodic_runs.collapse_runs],
)
def test_empty_tables_give_empty_results(spark, corpus, operator):
    assert operator(table(spark, [(1, "a", "en", "s")]).where(F.lit(False))).count() == 0
