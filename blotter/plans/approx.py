"""Approximate analyses with bounded memory per task.

- Distinct addresses per district: HyperLogLog++ sketches
  (``approx_count_distinct``), merged across tasks; memory per group is fixed
  by the requested relative error, not by the number of addresses.
- Delay quantiles per year: Greenwald-Khanna style summaries
  (``percentile_approx``) with rank error at most ``1 / accuracy``.
- Heavy-hitter addresses: a frequent-items pass (bounded counters per task)
  proposes candidates, then one more pass counts exactly those candidates and
  the total, so returned counts are exact and no qualifying address is
  missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.plans.temporal import with_delay

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of quantile summaries: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000
# Smallest share the frequent-items pass supports (its support is share / 2
# and Spark requires at least 1e-4), which also caps candidates at 10,000.
MIN_SHARE = 2e-4


def approx_distinct_addresses_by_district(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per district label: exact row count and estimated distinct addresses."""
    return df.groupBy(F.col("pd_district").alias("district")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_addresses"),
    )


def approx_report_delay_quantiles(
    df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per occurrence year: row count and approximate p50, p90, p99 of delay hours."""
    d = with_delay(df)
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("the_year").agg(F.count(F.lit(1)).alias("reports"), q.alias("__q"))
    return agg.select(
        "the_year",
        "reports",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    ).orderBy("the_year")


def approx_top_addresses(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``share`` of the rows with an address.

    The frequent-items pass runs with support ``share / 2``: it returns every
    address above that support (it may return some below), at most about
    ``2 / share`` of them, which is the only thing brought to the driver.
    A second pass tags each row as one of those candidates or "other" and
    counts per tag, which gives exact candidate counts and the total ``N`` in
    one aggregate of at most ``2 / share + 1`` groups.
    """
    if not MIN_SHARE <= share < 1:
        raise ValueError(f"share must be at least {MIN_SHARE} and below 1")
    addresses = df.where(F.col("address").isNotNull()).select("address")
    found = addresses.stat.freqItems(["address"], support=share / 2).first()
    candidates = [a for a in (found[0] if found else []) if a is not None]
    tagged = addresses.select(
        F.when(F.col("address").isin(candidates), F.col("address")).alias("address")
    )
    per_tag = tagged.groupBy("address").agg(F.count(F.lit(1)).alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy())
    return (
        per_tag.withColumn("__total", total)
        .where(
            F.col("address").isNotNull()
            & (F.col("approx_count") >= F.lit(share) * F.col("__total"))
        )
        .select("address", "approx_count")
        .orderBy(F.desc("approx_count"), F.asc("address"))
    )
