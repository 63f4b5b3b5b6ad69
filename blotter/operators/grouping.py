"""Relational building blocks shared by the analyses.

Each helper returns a lazy DataFrame built from Spark's own operators, so
Catalyst can prune columns, push filters to the scan and plan partial
(map-side) aggregation. Partial aggregation matters for skew: a key holding a
third of all rows is reduced to one row per task before the shuffle, so a hot
district or address never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_by(df: DataFrame, keys, name: str = "num_of_crime") -> DataFrame:
    """Row count per distinct key tuple; NULL keys form their own groups."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def rank_within(
    partition,
    order: Sequence[Column],
) -> Column:
    """``row_number()`` within ``partition`` by ``order`` (1, 2, ...)."""
    return F.row_number().over(Window.partitionBy(*_cols(partition)).orderBy(*order))


def top_n_per_group(
    df: DataFrame,
    partition,
    order: Sequence[Column],
    n: int,
    rank_name: str = "the_rank",
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n by ``order``.

    ``order`` must end in a tie-break that makes it total, so ties never
    produce more than ``n`` rows and results are repeatable. Spark plans this
    as a window group limit: each task keeps only its own top ``n`` per group
    before the shuffle, so a hot group does not reach one task whole.
    """
    ranked = df.withColumn(rank_name, rank_within(partition, order))
    return ranked.where(F.col(rank_name) <= F.lit(int(n)))


def share_of_group(
    df: DataFrame,
    parent,
    count_col: str,
    total_name: str,
    share_name: str,
    null_parent_has_total: bool = True,
) -> DataFrame:
    """Add the parent group's total of ``count_col`` and this row's share of it.

    The total is a window sum over already aggregated rows, so the detail
    table is scanned once (a join of two aggregates would scan it twice).
    With ``null_parent_has_total=False`` a NULL parent gets a NULL total and
    share, as an equi-join of detail to totals would give.
    """
    parents = _cols(parent)
    total = F.sum(F.col(count_col)).over(Window.partitionBy(*parents))
    if not null_parent_has_total:
        known = reduce(lambda a, b: a & b, [p.isNotNull() for p in parents])
        total = F.when(known, total)
    return df.withColumn(total_name, total.cast("long")).withColumn(
        share_name, F.col(count_col) / F.col(total_name)
    )


def _first_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return (
        df.withColumn("__copy_rank", F.row_number().over(w))
        .where(F.col("__copy_rank") == 1)
        .drop("__copy_rank")
    )


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows equal in ``key`` and ``order_col`` must be identical copies, so the
    choice among them does not matter. One hash shuffle on ``key``, which no
    de-duplication can avoid; Spark keeps only each task's first copy per key
    before that shuffle (a partial window group limit), so even a key with
    many copies sends one row per task.
    """
    return _first_per_key(df, key, F.col(order_col).desc())


def earliest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``."""
    return _first_per_key(df, key, F.col(order_col).asc())
