"""How offenses were resolved: shares per category, leaders, changes.

``pct`` is a fraction from 0 to 1. A NULL category matches no category total,
so its total and share are NULL (the result of joining detail rows to
totals); the shares are computed with a window over the aggregate instead of
that join so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.keys import year_text
from blotter.operators.grouping import count_by, share_of_group, top_n_per_group

ARREST_OUTCOMES = ("ARREST, BOOKED", "ARREST, CITED")
UNRESOLVED = "NONE"


def resolution_shares(df: DataFrame) -> DataFrame:
    """Each (category, resolution) pair's share of its category."""
    counts = count_by(df, ["category", "resolution"], "count_num")
    return share_of_group(
        counts, "category", "count_num", "count_total", "pct", null_parent_has_total=False
    )


def rank_resolutions(shares: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest rows of a ``resolution_shares`` table per category."""
    return top_n_per_group(
        shares,
        "category",
        [F.desc_nulls_last("pct"), F.asc_nulls_last("resolution")],
        k,
    )


def top_resolutions(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest shares per category (NULL share last, ties by label)."""
    return rank_resolutions(resolution_shares(df), k)


def _leaders(df: DataFrame, measure: str, k: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last("category")).limit(k)


def top_arrest_categories(
    df: DataFrame,
    outcomes: Sequence[str] = ARREST_OUTCOMES,
    within_top: int | None = 3,
    k: int = 5,
) -> DataFrame:
    """Categories with the highest combined arrest share.

    With ``within_top`` set, only arrest outcomes ranking in their category's
    top ``within_top`` shares count; an arrest outcome ranked lower is
    ignored. ``total_pct`` is the summed counts over the category total, so
    it does not depend on the order doubles are added in. With
    ``within_top=None`` every arrest outcome counts.
    """
    if within_top is None:
        return top_arrest_categories_all_outcomes(df, outcomes, k)
    return arrest_leaders(top_resolutions(df, within_top), outcomes, k)


def arrest_leaders(
    ranked: DataFrame, outcomes: Sequence[str] = ARREST_OUTCOMES, k: int = 5
) -> DataFrame:
    """Arrest leaders from already ranked resolution rows (``rank_resolutions``)."""
    kept = ranked.where(F.col("resolution").isin(list(outcomes)))
    per_category = kept.groupBy("category").agg(
        (F.sum("count_num") / F.max("count_total")).alias("total_pct")
    )
    return _leaders(per_category, "total_pct", k)


def top_arrest_categories_all_outcomes(
    df: DataFrame, outcomes: Sequence[str] = ARREST_OUTCOMES, k: int = 5
) -> DataFrame:
    """Categories with the highest arrest share, every arrest outcome counted.

    One aggregate per category; categories without an arrest are absent and
    the NULL category gets a NULL share.
    """
    agg = df.groupBy("category").agg(
        F.count(F.when(F.col("resolution").isin(list(outcomes)), 1)).alias("__hits"),
        F.count(F.lit(1)).alias("__rows"),
    )
    shares = agg.where(F.col("__hits") > 0).select(
        "category",
        F.when(F.col("category").isNotNull(), F.col("__hits") / F.col("__rows")).alias(
            "total_pct"
        ),
    )
    return _leaders(shares, "total_pct", k)


TOP_ARREST_CATEGORIES_ALL_OUTCOMES_SQL = """
WITH a AS (
  SELECT category,
         count(*) FILTER (WHERE resolution IN ('ARREST, BOOKED', 'ARREST, CITED')) AS hits,
         count(*) AS n
  FROM incident_reports GROUP BY category
)
SELECT category, CASE WHEN category IS NOT NULL THEN hits / n END AS total_pct
FROM a WHERE hits > 0
ORDER BY total_pct DESC NULLS LAST, category ASC NULLS LAST
LIMIT 5
"""


def top_unresolved_categories(
    df: DataFrame,
    outcome: str = UNRESOLVED,
    within_top: int | None = 3,
    k: int = 5,
) -> DataFrame:
    """Categories with the highest unresolved share.

    With ``within_top`` set, a category counts only where the unresolved
    outcome ranks in its top ``within_top`` shares.
    """
    if within_top is None:
        return top_unresolved_categories_all_outcomes(df, outcome, k)
    return unresolved_leaders(top_resolutions(df, within_top), outcome, k)


def unresolved_leaders(ranked: DataFrame, outcome: str = UNRESOLVED, k: int = 5) -> DataFrame:
    """Unresolved leaders from already ranked resolution rows."""
    kept = ranked.where(F.col("resolution") == F.lit(outcome))
    return _leaders(kept.select("category", "pct"), "pct", k)


def top_unresolved_categories_all_outcomes(
    df: DataFrame, outcome: str = UNRESOLVED, k: int = 5
) -> DataFrame:
    """Categories with the highest unresolved share, no top-three cut."""
    agg = df.groupBy("category").agg(
        F.count(F.when(F.col("resolution") == F.lit(outcome), 1)).alias("__hits"),
        F.count(F.lit(1)).alias("__rows"),
    )
    shares = agg.where(F.col("__hits") > 0).select(
        "category",
        F.when(F.col("category").isNotNull(), F.col("__hits") / F.col("__rows")).alias("pct"),
    )
    return _leaders(shares, "pct", k)


TOP_UNRESOLVED_CATEGORIES_ALL_OUTCOMES_SQL = """
WITH a AS (
  SELECT category, count(*) FILTER (WHERE resolution = 'NONE') AS hits, count(*) AS n
  FROM incident_reports GROUP BY category
)
SELECT category, CASE WHEN category IS NOT NULL THEN hits / n END AS pct
FROM a WHERE hits > 0
ORDER BY pct DESC NULLS LAST, category ASC NULLS LAST
LIMIT 5
"""


def resolution_changes(df: DataFrame) -> DataFrame:
    """Report ids whose stored copies hold more than one resolution value.

    NULL counts as a value. "More than one value" is tested with min, max and
    a NULL count instead of a distinct count, which would duplicate every row
    before the shuffle. The earliest and latest copies' values come from
    ``min_by``/``max_by`` in the same aggregate.
    """
    res = F.col("resolution")
    agg = df.groupBy("pd_id").agg(
        F.min_by(res, F.col("ingested_at")).alias("first_resolution"),
        F.max_by(res, F.col("ingested_at")).alias("last_resolution"),
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.min(res).alias("__lo"),
        F.max(res).alias("__hi"),
        F.count(res).alias("__known"),
    )
    changed = (F.col("__lo") != F.col("__hi")) | (
        (F.col("__known") > 0) & (F.col("__known") < F.col("copies"))
    )
    return agg.where(changed).select(
        "pd_id", "first_resolution", "last_resolution", "copies", "first_at", "last_at"
    )


RESOLUTION_CHANGES_SQL = """
WITH o AS (
  SELECT pd_id, resolution, ingested_at,
         row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at) AS rn_first,
         row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) AS rn_last
  FROM incident_reports
)
SELECT pd_id,
       max(resolution) FILTER (WHERE rn_first = 1) AS first_resolution,
       max(resolution) FILTER (WHERE rn_last = 1) AS last_resolution,
       count(*) AS copies, min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM o GROUP BY pd_id
HAVING count(DISTINCT resolution) + max(CASE WHEN resolution IS NULL THEN 1 ELSE 0 END) > 1
"""


def category_arrest_trend(
    df: DataFrame, outcomes: Sequence[str] = ARREST_OUTCOMES
) -> DataFrame:
    """Yearly arrest share per category, to follow enforcement over time.

    Only rows whose year text (last four characters of ``date``) is four
    digits count. One aggregate per (category, year): rows, arrests and their
    ratio.
    """
    year = year_text("date")
    agg = (
        df.where(year.rlike("^[0-9]{4}$"))
        .groupBy("category", year.alias("the_year"))
        .agg(
            F.count(F.lit(1)).alias("num_of_crime"),
            F.count(F.when(F.col("resolution").isin(list(outcomes)), 1)).alias("arrests"),
        )
    )
    return agg.withColumn("arrest_share", F.col("arrests") / F.col("num_of_crime")).orderBy(
        F.asc_nulls_last("category"), "the_year"
    )


CATEGORY_ARREST_TREND_SQL = """
SELECT category, right(date, 4) AS the_year, count(*) AS num_of_crime,
       count(*) FILTER (WHERE resolution IN ('ARREST, BOOKED', 'ARREST, CITED')) AS arrests,
       count(*) FILTER (WHERE resolution IN ('ARREST, BOOKED', 'ARREST, CITED')) / count(*)
         AS arrest_share
FROM incident_reports
WHERE regexp_full_match(right(date, 4), '[0-9]{4}')
GROUP BY 1, 2
ORDER BY category NULLS LAST, the_year
"""


def unresolved_backlog_by_month(df: DataFrame, outcome: str = UNRESOLVED) -> DataFrame:
    """Reports received and still unresolved at the end of each month, as known then.

    A report counts with the latest copy that had arrived by the end of the month (UTC).
    Each report adds its changes to the months in which copies of it arrived; running
    totals over the months, those without arrivals included, give the backlog.
    """
    day = F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")
    copies = df.groupBy("pd_id", month.alias("the_month")).agg(
        F.max_by("resolution", "ingested_at").eqNullSafe(outcome).cast("long").alias("open")
    )
    earlier = Window.partitionBy("pd_id").orderBy("the_month")
    changes = (
        copies.select(
            "the_month",
            (F.row_number().over(earlier) == 1).cast("long").alias("received"),
            (F.col("open") - F.lag("open", 1, 0).over(earlier)).alias("unresolved"),
        )
        .groupBy("the_month")
        .agg(F.sum("received").alias("received"), F.sum("unresolved").alias("unresolved"))
    )
    # One row per month: the running totals need no partitioning.
    in_time = Window.orderBy("the_month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    last_alike = F.coalesce(F.add_months(F.lead("the_month").over(in_time), -1), "the_month")
    return (
        changes.select(
            *("the_month", last_alike.alias("last_alike")),
            F.sum("received").over(so_far).alias("received"),
            F.sum("unresolved").over(so_far).alias("unresolved"),
        )
        # A month without arrivals ends as the one before it did.
        .select(
            F.explode(
                F.sequence("the_month", "last_alike", F.expr("INTERVAL 1 MONTH"))
            ).alias("the_month"),
            *("received", "unresolved"),
        )
        .withColumn("unresolved_share", F.col("unresolved") / F.col("received"))
        .orderBy("the_month")
    )
