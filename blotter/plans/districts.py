"""District analyses: hour-by-category profiles, peaks, hotspots, arrest rates.

Districts are given either as a list of labels, matched exactly, or as a
DataFrame with a ``district`` column, such as the result of
``counts.top_districts``; the DataFrame form is joined with a left semi join
so the busiest districts are computed rather than typed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.keys import hour_text, year_text
from blotter.operators.grouping import count_by, top_n_per_group
from blotter.operators.joins import join_small

DEFAULT_DISTRICTS = ("SOUTHERN", "MISSION", "NORTHERN")
ARREST_OUTCOMES = ("ARREST, BOOKED", "ARREST, CITED")


def in_districts(df: DataFrame, districts: Sequence[str] | DataFrame) -> DataFrame:
    """Rows whose ``pd_district`` is one of ``districts`` (exact match).

    A list becomes an IN filter that reaches the Parquet scan. A DataFrame of
    districts (such as a top-k list) is joined with a left semi join; after a
    size check it is broadcast, so the reports are filtered in place without
    a shuffle.
    """
    if isinstance(districts, DataFrame):
        chosen = districts.select(F.col("district").alias("__chosen"))
        return join_small(df, chosen, df["pd_district"] == chosen["__chosen"], "left_semi")
    return df.where(F.col("pd_district").isin(list(districts)))


def district_hour_category_counts(
    df: DataFrame, districts: Sequence[str] | DataFrame = DEFAULT_DISTRICTS
) -> DataFrame:
    """Rows per (hour text, district, category) in the chosen districts, all dates."""
    return count_by(
        in_districts(df, districts),
        [
            hour_text("time").alias("the_hour"),
            F.col("pd_district").alias("district"),
            "category",
        ],
    ).orderBy("district", "the_hour")


DISTRICT_HOUR_CATEGORY_COUNTS_SQL = """
SELECT left(time, 2) AS the_hour, pd_district AS district, category, count(*) AS num_of_crime
FROM incident_reports
WHERE pd_district IN ('SOUTHERN', 'MISSION', 'NORTHERN')
GROUP BY 1, 2, 3
ORDER BY district, the_hour NULLS FIRST
"""


def top_categories_by_hour(
    df: DataFrame,
    districts: Sequence[str] | DataFrame = DEFAULT_DISTRICTS,
    k: int = 5,
) -> DataFrame:
    """The ``k`` most frequent categories per (district, hour); one scan.

    District is part of the window key, so a filter on one district (see
    ``district_profile``) reaches the scan instead of ranking all of them.
    """
    counts = count_by(
        in_districts(df, districts),
        [
            hour_text("time").alias("the_hour"),
            F.col("pd_district").alias("district"),
            "category",
        ],
    )
    return top_n_per_group(
        counts,
        ["district", "the_hour"],
        [F.desc("num_of_crime"), F.asc_nulls_last("category")],
        k,
    )


TOP_CATEGORIES_BY_HOUR_SQL = """
WITH c AS (
  SELECT left(time, 2) AS the_hour, pd_district AS district, category, count(*) AS num_of_crime
  FROM incident_reports
  WHERE pd_district IN ('SOUTHERN', 'MISSION', 'NORTHERN')
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY district, the_hour ORDER BY num_of_crime DESC, category ASC NULLS LAST
  ) AS INTEGER) AS the_rank
  FROM c
)
SELECT * FROM r WHERE the_rank <= 5
"""


def district_profile(df: DataFrame, district: str = "SOUTHERN", k: int = 5) -> DataFrame:
    """One district's top ``k`` categories for each hour of day."""
    return top_categories_by_hour(df, [district], k).orderBy("the_hour", "the_rank")


DISTRICT_PROFILE_SQL = TOP_CATEGORIES_BY_HOUR_SQL.replace(
    "IN ('SOUTHERN', 'MISSION', 'NORTHERN')", "= 'SOUTHERN'"
).rstrip() + "\nORDER BY the_hour NULLS FIRST, the_rank\n"


def district_hour_peak(df: DataFrame) -> DataFrame:
    """Each district's busiest hour text (ties to the smaller hour) and its total.

    Both the peak and the total come from one window over the small
    per-(district, hour) aggregate.
    """
    counts = count_by(
        df.where(F.col("time").isNotNull()),
        [F.col("pd_district").alias("district"), hour_text("time").alias("the_hour")],
    )
    by_district = Window.partitionBy("district")
    ranked = counts.withColumn(
        "__rank",
        F.row_number().over(by_district.orderBy(F.desc("num_of_crime"), F.asc("the_hour"))),
    ).withColumn("district_total", F.sum("num_of_crime").over(by_district).cast("long"))
    return ranked.where(F.col("__rank") == 1).select(
        "district",
        F.col("the_hour").alias("peak_hour"),
        F.col("num_of_crime").alias("peak_count"),
        "district_total",
    )


DISTRICT_HOUR_PEAK_SQL = """
WITH c AS (
  SELECT pd_district AS district, left(time, 2) AS the_hour, count(*) AS n
  FROM incident_reports WHERE time IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY n DESC, the_hour) AS rk,
         CAST(sum(n) OVER (PARTITION BY district) AS BIGINT) AS district_total
  FROM c
)
SELECT district, the_hour AS peak_hour, n AS peak_count, district_total FROM r WHERE rk = 1
"""


def address_hotspots(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most rows in each district.

    The (district, address) aggregate is partial before its shuffle, so one
    address holding a large share of all rows costs one row per task; the
    ranking keeps only each task's top ``k`` per district before its shuffle.
    """
    counts = count_by(
        df.where(F.col("address").isNotNull()),
        [F.col("pd_district").alias("district"), "address"],
    )
    return top_n_per_group(
        counts, "district", [F.desc("num_of_crime"), F.asc("address")], k
    )


ADDRESS_HOTSPOTS_SQL = """
WITH c AS (
  SELECT pd_district AS district, address, count(*) AS num_of_crime
  FROM incident_reports WHERE address IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY district ORDER BY num_of_crime DESC, address
  ) AS INTEGER) AS the_rank
  FROM c
)
SELECT * FROM r WHERE the_rank <= 10
"""


def arrest_rate_by_district_year(
    df: DataFrame, outcomes: Sequence[str] = ARREST_OUTCOMES
) -> DataFrame:
    """Share of rows ending in an arrest outcome per (district, year text)."""
    is_arrest = F.col("resolution").isin(list(outcomes))
    agg = df.groupBy(
        F.col("pd_district").alias("district"), year_text("date").alias("the_year")
    ).agg(
        F.count(F.lit(1)).alias("num_of_crime"),
        F.count(F.when(is_arrest, 1)).alias("arrests"),
    )
    return agg.withColumn("arrest_rate", F.col("arrests") / F.col("num_of_crime"))


ARREST_RATE_BY_DISTRICT_YEAR_SQL = """
SELECT pd_district AS district, right(date, 4) AS the_year, count(*) AS num_of_crime,
       count(*) FILTER (WHERE resolution IN ('ARREST, BOOKED', 'ARREST, CITED')) AS arrests,
       count(*) FILTER (WHERE resolution IN ('ARREST, BOOKED', 'ARREST, CITED')) / count(*)
         AS arrest_rate
FROM incident_reports
GROUP BY 1, 2
"""
