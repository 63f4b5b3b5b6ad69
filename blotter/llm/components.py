"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it is connected to.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with repeats.
    Returns ``node`` and ``component``, one row per node of a link between two
    different nodes. Each round points all neighbours of a node at its smallest
    neighbour, first the larger ones, then the smaller ones; rounds go on until
    nothing changes, which takes about the logarithm of the longest path. Minimums
    are aggregated before the shuffle and joined back, so a node with very many
    links is not gathered in one place.
    """
    edges = written(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(low, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(
            large.join(low, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u <> v")
            .distinct(),
            "links",
        )
    centers = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.toDF("node", "component").union(centers)


def _digest(edges: DataFrame) -> tuple:
    """A value that changes when the set of edges does."""
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
