"""Joins against small reference tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``large`` with a side expected to be small.

    The small side is materialized once with ``checkpoint()`` (into the
    cluster's checkpoint folder), so counting it and joining it do not
    compute it twice when it is itself a query, such as a top-k list. If it
    is within ``row_limit`` rows it is broadcast, so the large side is joined
    in place without a shuffle, whatever its key skew. Beyond the limit the
    join is left to Spark's sort-merge plan, where adaptive execution splits
    skewed partitions.
    """
    small = small.checkpoint()
    if small.count() <= row_limit:
        small = F.broadcast(small)
    return large.join(small, on, how)
