"""Reports inside the flagged central market zone, and their yearly trends.

The zone has no geometry here: two precomputed flag columns mark membership,
and a row is in the zone when either flag reads as the number 1. Bad flag
text is simply not set and never raises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.keys import in_zone, year_text
from blotter.operators.grouping import count_by

ZONE_FLAGS = ("zone_a", "zone_b")
TREND_CATEGORIES = ("DRUG/NARCOTIC", "LARCENY/THEFT", "ASSAULT")

# The flag test in DuckDB: trimmed plain decimal text equal to 1.
ZONE_FLAG_SQL = """(
  coalesce(regexp_full_match(trim(zone_a, E' \\t\\n\\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
           AND TRY_CAST(trim(zone_a, E' \\t\\n\\r') AS DOUBLE) = 1, false)
  OR coalesce(regexp_full_match(trim(zone_b, E' \\t\\n\\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
           AND TRY_CAST(trim(zone_b, E' \\t\\n\\r') AS DOUBLE) = 1, false)
)"""


def zone_incidents(df: DataFrame, flags: Sequence[str] = ZONE_FLAGS) -> DataFrame:
    """Every row with at least one zone flag set, once, unchanged."""
    return df.where(in_zone(flags))


ZONE_INCIDENTS_SQL = f"SELECT * FROM incident_reports WHERE {ZONE_FLAG_SQL}"


def zone_year_category_counts(df: DataFrame, flags: Sequence[str] = ZONE_FLAGS) -> DataFrame:
    """Zone rows per (year text, category), all years."""
    return count_by(
        zone_incidents(df, flags), [year_text("date").alias("the_year"), "category"]
    ).orderBy(F.desc("num_of_crime"), "the_year", "category")


ZONE_YEAR_CATEGORY_COUNTS_SQL = f"""
SELECT right(date, 4) AS the_year, category, count(*) AS num_of_crime
FROM incident_reports WHERE {ZONE_FLAG_SQL}
GROUP BY 1, 2
ORDER BY num_of_crime DESC, the_year NULLS FIRST, category NULLS FIRST
"""


def zone_yearly_totals(df: DataFrame, flags: Sequence[str] = ZONE_FLAGS) -> DataFrame:
    """Zone rows per year text (NULL year included)."""
    return count_by(zone_incidents(df, flags), year_text("date").alias("the_year")).orderBy(
        "the_year"
    )


ZONE_YEARLY_TOTALS_SQL = f"""
SELECT right(date, 4) AS the_year, count(*) AS num_of_crime
FROM incident_reports WHERE {ZONE_FLAG_SQL}
GROUP BY 1 ORDER BY the_year NULLS FIRST
"""


def zone_category_trends(
    df: DataFrame,
    categories: Sequence[str] = TREND_CATEGORIES,
    flags: Sequence[str] = ZONE_FLAGS,
) -> DataFrame:
    """Yearly zone series for the chosen categories, in category and year order."""
    chosen = zone_incidents(df, flags).where(F.col("category").isin(list(categories)))
    return count_by(chosen, [year_text("date").alias("the_year"), "category"]).orderBy(
        "category", "the_year"
    )


ZONE_CATEGORY_TRENDS_SQL = f"""
SELECT right(date, 4) AS the_year, category, count(*) AS num_of_crime
FROM incident_reports
WHERE {ZONE_FLAG_SQL} AND category IN ('DRUG/NARCOTIC', 'LARCENY/THEFT', 'ASSAULT')
GROUP BY 1, 2
ORDER BY category, the_year NULLS FIRST
"""


def zone_share_of_city_by_year(
    df: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Per year text: all rows, zone rows and the zone's share, in one aggregate."""
    agg = df.groupBy(year_text("date").alias("the_year")).agg(
        F.count(F.lit(1)).alias("city_total"),
        F.count(F.when(in_zone(flags), 1)).alias("zone_total"),
    )
    return agg.withColumn("zone_share", F.col("zone_total") / F.col("city_total")).orderBy(
        "the_year"
    )


ZONE_SHARE_OF_CITY_BY_YEAR_SQL = f"""
SELECT right(date, 4) AS the_year, count(*) AS city_total,
       count(*) FILTER (WHERE {ZONE_FLAG_SQL}) AS zone_total,
       count(*) FILTER (WHERE {ZONE_FLAG_SQL}) / count(*) AS zone_share
FROM incident_reports GROUP BY 1 ORDER BY the_year NULLS FIRST
"""
