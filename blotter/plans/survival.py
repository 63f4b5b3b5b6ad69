"""How long offenses of each category stay unresolved.

Reports that are not resolved yet count as long as they have been watched (the product-limit
estimate), so a category does not look quick because its slow cases are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import loose_date
from blotter.functions.keys import _col

UNRESOLVED = "NONE"


def is_unresolved(resolution="resolution"):
    """True for a missing resolution and for ``NONE`` in any letter case."""
    text = _col(resolution)
    return text.isNull() | (F.upper(text) == F.lit(UNRESOLVED))


def days_to_resolution(reports: DataFrame) -> DataFrame:
    """``category``, ``days`` watched and whether they ended in a ``resolved`` report.

    One row per report, described by its latest copy. It is resolved when the first copy
    with an outcome arrives, and watched until the last arrival of any report otherwise.
    Reports without a real date, or dated after that day (in UTC), are left out. Each
    task reduces the copies that it has of a report before the shuffle.
    """
    arrival = F.when(~is_unresolved(), F.col("ingested_at"))
    watched = reports.groupBy("pd_id").agg(
        F.max_by(F.struct("category", "date"), "ingested_at").alias("latest"),
        F.min(arrival).alias("resolved_at"),
    )
    last = reports.agg(F.max("ingested_at").alias("last_arrival"))
    until = F.coalesce("resolved_at", "last_arrival")
    end_day = F.floor(F.unix_micros(until) / F.lit(86_400_000_000)).cast("int")
    return (
        watched.join(F.broadcast(last))
        .select(
            "latest.category",
            (end_day - F.unix_date(loose_date("latest.date"))).alias("days"),
            F.col("resolved_at").isNotNull().alias("resolved"),
        )
        .where("days >= 0")
    )


def time_to_resolution(reports: DataFrame) -> DataFrame:
    """Share of each category's reports still unresolved after so many days.

    One row per category and number of days at which any were resolved: ``at_risk`` were
    watched at least that long, ``resolved`` were resolved on that day.
    """
    per_day = (
        days_to_resolution(reports)
        .groupBy("category", "days")
        .agg(F.count("*").alias("ended"), F.count_if("resolved").alias("resolved"))
    )
    longest_first = Window.partitionBy("category").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("category").orderBy("days")
    return (
        per_day.withColumn("at_risk", F.sum("ended").over(longest_first))
        .where("resolved > 0")
        .select(
            *("category", "days", "at_risk", "resolved"),
            F.product(1 - F.col("resolved") / F.col("at_risk"))
            .over(shortest_first)
            .alias("unresolved_share"),
        )
    )


#: The same result over a view called ``incident_reports``.
TIME_TO_RESOLUTION_SQL = """
WITH watched AS (
    SELECT pd_id, arg_max(struct_pack(c := category, d := date), ingested_at) AS latest,
        min(ingested_at) FILTER (resolution IS NOT NULL AND upper(resolution) <> 'NONE') AS resolved_at
    FROM incident_reports GROUP BY pd_id
), dated AS (
    SELECT latest.c AS category, resolved_at IS NOT NULL AS resolved,
        CAST(coalesce(resolved_at, (SELECT max(ingested_at) FROM incident_reports)) AS DATE)
        - CAST(CASE WHEN regexp_full_match(latest.d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               THEN try_strptime(latest.d, '%m/%d/%Y') END AS DATE) AS days
    FROM watched
), per_day AS (
    SELECT category, days, count(*) AS ended, count(*) FILTER (resolved) AS resolved
    FROM dated WHERE days >= 0 GROUP BY ALL
), risks AS (
    SELECT category, days, resolved,
        sum(ended) OVER (PARTITION BY category ORDER BY days DESC) AS at_risk
    FROM per_day
)
SELECT category, CAST(days AS INT) AS days, CAST(at_risk AS BIGINT) AS at_risk, resolved,
    product(1 - resolved / at_risk) OVER (PARTITION BY category ORDER BY days) AS unresolved_share
FROM risks WHERE resolved > 0
"""
