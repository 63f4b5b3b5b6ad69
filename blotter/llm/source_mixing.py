"""Mix sources to target weights, with quotas by the highest quotients (Sainte-Laguë).

A mix as long as the corpus is shared among its sources by weight. No source gives more
than ``MAX_REPEATS`` times what it has; what it cannot give goes to the others by weight.
The mix is counted in blocks of equally many words:

1. The blocks are apportioned to the sources: each goes to the source with the highest
   quotient of its target and 1, 3, 5, ... for its first, second, third, ... block.
2. Documents are dealt to shards. A source's blocks are apportioned to its shards in the
   same way, by the words that it has in each.
3. In every shard, a source's documents stand in a seeded random order and are cut into
   blocks, from the last on to the first again. The quota's first blocks are taken, so
   most documents are taken whole, and none more often than ``MAX_REPEATS`` times.

Nobody hands out blocks one at a time: a divisor bounds each quota from below, and only
the few blocks above the bounds compete. Everything is a DataFrame expression, and no
list of sources, shards or documents meets in one task.

Defined results: a null text has no words; null is a source of its own, the last; empty
texts and empty sources have target or share 0; repeated rows are mixed as separate
documents; an empty table gives an empty result. The same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import written

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source, and so each of its documents, is repeated this often at most.
MAX_REPEATS = 3
#: Words in a block: a source misses its target by about half a block.
BLOCK_WORDS = 32
#: Documents in a shard, on average.
SHARD_DOCUMENTS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def numbered(frame: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows from 0 in ``order``, range by range rather than in one task."""
    ranges = frame.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = written(ranges, "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranges.groupBy("range")
        .count()
        .select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return (
        ranges.withColumn("place", place)
        .join(before, "range")
        .withColumn(name, F.col("before") + F.col("place"))
        .drop("range", "place", "before")
    )


def apportion(parties: DataFrame, group: str, party: str) -> DataFrame:
    """Seats of each party by the highest quotients ``votes / 1, votes / 3, votes / 5 ...``.

    ``parties`` has ``group``, ``party``, ``votes`` and ``seats``, the seats to give out in
    the party's group. Returns ``group``, ``party`` and ``quota``. Equal quotients go to the
    lower party first.
    """
    parties = parties.select(
        F.col(group).alias("group"), F.col(party).alias("party"), "votes", "seats"
    )
    sums = parties.groupBy("group").agg(
        F.sum("votes").cast("double").alias("all_votes"), F.count("*").alias("n")
    )
    # Rounding votes to seats misses the total by at most half a seat for each party, so
    # the true quota lies between the roundings for n / 2 seats fewer and n / 2 more.
    share = F.col("votes") / F.nullif("all_votes", F.lit(0.0))
    low = F.floor(share * (F.col("seats") - F.col("n") / 2) + 0.5) - 1
    high = F.floor(share * (F.col("seats") + F.col("n") / 2) + 0.5) + 1
    bounded = written(
        parties.join(sums, "group").select(
            *("group", "party", "votes", "seats"),
            F.greatest(F.coalesce(low, F.lit(0)), F.lit(0)).alias("sure"),
            F.coalesce(high, F.lit(0)).alias("most"),
        ),
        "quotas",
    )
    open_seats = bounded.groupBy("group").agg((F.max("seats") - F.sum("sure")).alias("open"))
    seat = F.explode(F.sequence(F.col("sure") + 1, F.col("most")))
    rivals = (
        bounded.where("most > sure and votes > 0")
        .select("group", "party", "votes", seat.alias("seat"))
        .select("group", "party", (F.col("votes") / (2 * F.col("seat") - 1)).alias("quotient"))
    )
    ranked = numbered(rivals, [F.asc("group"), F.desc("quotient"), F.asc("party")], "number")
    won = (
        ranked.join(ranked.groupBy("group").agg(F.min("number").alias("first")), "group")
        .join(open_seats, "group")
        .where("number - first < open")
        .groupBy("group", "party")
        .agg(F.count("*").alias("won"))
    )
    return bounded.join(won, ["group", "party"], "left").select(
        F.col("group").alias(group),
        F.col("party").alias(party),
        (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"),
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add ``number`` (place by name) and ``target`` to sources and their ``source_size``.

    The level of words per unit of weight rises until the sources below their limit take
    up what the others cannot give. Each round reads two sums.
    """
    order = [F.asc_nulls_last("source")]
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")
    )
    sources = written(numbered(sizes, order, "number").withColumn("weight", weight), "sources")
    limit = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        before = level
        full = limit < F.col("weight") * level
        given, weighing = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)),
        ).first()
        level = (total - given) / weighing if weighing else before
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(float(level)))
    return sources.select("source", "number", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_documents: int = SHARD_DOCUMENTS,
    seed: int = 1,
) -> DataFrame:
    """How many words the mix takes of every document; see the module's description.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Returns ``doc_id``, ``source``,
    ``size`` and ``source_size`` in words, the source's ``target``, and ``taken``, with
    repeats counted.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(documents.select("doc_id", "source", size.alias("size")), "sizes")
    shards = sized.count() // shard_documents + 1
    targets = written(
        source_targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats
        ),
        "targets",
    )
    blocks = round((targets.agg(F.sum("source_size")).first()[0] or 0) / block_words)
    source_quotas = apportion(
        targets.select(
            F.lit(0).alias("mix"),
            "number",
            F.col("target").alias("votes"),
            F.lit(blocks).cast("long").alias("seats"),
        ),
        "mix",
        "number",
    )
    same_source = F.col("source").eqNullSafe(F.col("its_source"))
    named = targets.withColumnRenamed("source", "its_source")
    dealt = sized.join(named, same_source).select(
        *("doc_id", "source", "size", "source_size", "target", "number"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)).alias("shard"),
    )
    cells = written(
        dealt.groupBy("number", "shard").agg(F.sum("size").alias("cell_size")), "cells"
    )
    quotas = apportion(
        cells.join(source_quotas, "number").select(
            "number", "shard", F.col("cell_size").alias("votes"), F.col("quota").alias("seats")
        ),
        "number",
        "shard",
    )
    words = F.least(F.col("quota") * block_words, F.col("cell_size") * max_repeats)
    rounds = F.expr("words div nullif(cell_size, 0)")
    served = cells.join(quotas, ["number", "shard"]).select(
        *("number", "shard", "cell_size"), words.alias("words")
    ).select(
        *("number", "shard", F.coalesce(rounds, F.lit(0)).alias("rounds")),
        (F.col("words") - F.coalesce(rounds, F.lit(0)) * F.col("cell_size")).alias("rest"),
    )
    order = [F.xxhash64("doc_id", F.lit(seed + 1)), F.col("doc_id"), F.col("size")]
    until = Window.partitionBy("number", "shard").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = dealt.withColumn("stop", F.sum("size").over(until)).join(served, ["number", "shard"])
    again = F.greatest(
        F.least("stop", "rest") - (F.col("stop") - F.col("size")), F.lit(0).cast("long")
    )
    return placed.select(
        *("doc_id", "source", "size", "source_size", "target"),
        (F.col("rounds") * F.col("size") + again).alias("taken"),
    )
