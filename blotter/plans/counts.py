"""Counts by category, district and year, and shares of those counts.

Labels are grouped exactly as stored: case and white space matter, ``'NA'`` is
an ordinary label and NULL is its own group. Every stored row counts,
including exact repeats and re-deliveries of a report, because the feed is
counted as delivered (see ``plans.quality`` for de-duplicated views).

Each function has a DuckDB statement beside it that states the same result
over a view named ``incident_reports`` (and ``police_districts``); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.keys import year_text
from blotter.operators.grouping import count_by, share_of_group, top_n_per_group

# ---------------------------------------------------------------- categories


def category_counts(df: DataFrame) -> DataFrame:
    """Rows per category; counts sum to the input row count."""
    return count_by(df, "category", "count").orderBy(
        F.desc("count"), F.asc_nulls_last("category")
    )


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS count
FROM incident_reports
GROUP BY category
ORDER BY count DESC, category ASC NULLS LAST
"""


def yearly_category_counts(df: DataFrame) -> DataFrame:
    """Rows per (year text, category) over all years."""
    return count_by(df, [year_text("date").alias("the_year"), "category"]).orderBy(
        F.asc_nulls_first("the_year"), F.desc("num_of_crime")
    )


YEARLY_CATEGORY_COUNTS_SQL = """
SELECT right(date, 4) AS the_year, category, count(*) AS num_of_crime
FROM incident_reports
GROUP BY 1, 2
ORDER BY the_year ASC NULLS FIRST, num_of_crime DESC
"""


def category_rank_by_year(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading categories of each year, ranked 1..k."""
    counts = count_by(df, [year_text("date").alias("the_year"), "category"])
    return top_n_per_group(
        counts,
        "the_year",
        [F.desc("num_of_crime"), F.asc_nulls_last("category")],
        k,
    )


CATEGORY_RANK_BY_YEAR_SQL = """
WITH c AS (
  SELECT right(date, 4) AS the_year, category, count(*) AS num_of_crime
  FROM incident_reports GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY the_year ORDER BY num_of_crime DESC, category ASC NULLS LAST
  ) AS INTEGER) AS the_rank
  FROM c
)
SELECT the_year, category, num_of_crime, the_rank FROM r WHERE the_rank <= 5
"""


def year_over_year_category_change(df: DataFrame) -> DataFrame:
    """Each category's yearly count against the numerically previous year.

    Only rows whose year text is four digits count. ``prev_num`` is NULL when
    the category has no row in the previous year (a gap year is not skipped
    over). The lag runs over the small per-(category, year) aggregate.
    """
    year = year_text("date")
    counts = count_by(
        df.where(year.rlike("^[0-9]{4}$")),
        ["category", year.alias("the_year")],
    )
    w = Window.partitionBy("category").orderBy(F.col("the_year").cast("int"))
    prev_year = F.lag(F.col("the_year").cast("int")).over(w)
    prev_num = F.when(
        prev_year == F.col("the_year").cast("int") - 1,
        F.lag("num_of_crime").over(w),
    )
    out = counts.withColumn("prev_num", prev_num)
    change = F.col("num_of_crime") - F.col("prev_num")
    return out.select(
        "category",
        "the_year",
        "num_of_crime",
        "prev_num",
        change.alias("change"),
        (change / F.col("prev_num")).alias("pct_change"),
    )


YEAR_OVER_YEAR_CATEGORY_CHANGE_SQL = """
WITH c AS (
  SELECT category, right(date, 4) AS the_year, count(*) AS num_of_crime
  FROM incident_reports
  WHERE regexp_full_match(right(date, 4), '[0-9]{4}')
  GROUP BY 1, 2
)
SELECT a.category, a.the_year, a.num_of_crime, b.num_of_crime AS prev_num,
       a.num_of_crime - b.num_of_crime AS change,
       (a.num_of_crime - b.num_of_crime) / b.num_of_crime AS pct_change
FROM c a LEFT JOIN c b
  ON a.category IS NOT DISTINCT FROM b.category
 AND CAST(b.the_year AS INTEGER) = CAST(a.the_year AS INTEGER) - 1
"""

# ----------------------------------------------------------------- districts


def district_counts(df: DataFrame) -> DataFrame:
    """Rows per district label, ``'NA'`` and NULL included."""
    return count_by(df, F.col("pd_district").alias("district")).orderBy(
        F.desc("num_of_crime"), F.asc_nulls_last("district")
    )


DISTRICT_COUNTS_SQL = """
SELECT pd_district AS district, count(*) AS num_of_crime
FROM incident_reports
GROUP BY pd_district
ORDER BY num_of_crime DESC, district ASC NULLS LAST
"""


def known_district_counts(df: DataFrame, unknown: str = "NA") -> DataFrame:
    """District counts without the unknown label and without NULL.

    The filter sits below the aggregate, so it reaches the Parquet scan.
    """
    known = df.where(F.col("pd_district") != F.lit(unknown))
    return count_by(known, F.col("pd_district").alias("district")).orderBy(
        F.desc("num_of_crime"), F.asc("district")
    )


KNOWN_DISTRICT_COUNTS_SQL = """
SELECT pd_district AS district, count(*) AS num_of_crime
FROM incident_reports
WHERE pd_district <> 'NA'
GROUP BY pd_district
ORDER BY num_of_crime DESC, district
"""


def top_districts(df: DataFrame, k: int = 3, unknown: str = "NA") -> DataFrame:
    """The ``k`` busiest known districts; ties broken by label."""
    return known_district_counts(df, unknown).limit(k)


TOP_DISTRICTS_SQL = KNOWN_DISTRICT_COUNTS_SQL.rstrip() + "\nLIMIT 3\n"


def district_counts_with_zero_fill(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Count for every active district in the reference list, 0 when none.

    Reports are aggregated per label first (partial aggregation absorbs the
    skew of busy districts), then joined to the list; both sides are then
    small and adaptive execution broadcasts one of them.
    """
    counts = count_by(df, F.col("pd_district").alias("label"))
    active = districts.where(F.col("active")).select("district_id", "district")
    joined = active.join(counts, active["district"] == counts["label"], "left")
    return joined.select(
        "district_id",
        "district",
        F.coalesce(F.col("num_of_crime"), F.lit(0).cast("long")).alias("num_of_crime"),
    ).orderBy(F.desc("num_of_crime"), F.asc("district"))


DISTRICT_COUNTS_WITH_ZERO_FILL_SQL = """
SELECT d.district_id, d.district, coalesce(c.n, 0) AS num_of_crime
FROM police_districts d
LEFT JOIN (
  SELECT pd_district, count(*) AS n FROM incident_reports GROUP BY pd_district
) c ON c.pd_district = d.district
WHERE d.active
ORDER BY num_of_crime DESC, d.district
"""


def unknown_label_audit(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Report labels matching no active district, NULL included, with counts."""
    counts = count_by(df, F.col("pd_district").alias("label"))
    active = districts.where(F.col("active")).select(F.col("district").alias("label"))
    return counts.join(active, "label", "left_anti").orderBy(
        F.desc("num_of_crime"), F.asc_nulls_last("label")
    )


UNKNOWN_LABEL_AUDIT_SQL = """
SELECT pd_district AS label, count(*) AS num_of_crime
FROM incident_reports r
WHERE NOT EXISTS (
  SELECT 1 FROM police_districts d WHERE d.active AND d.district = r.pd_district
)
GROUP BY pd_district
ORDER BY num_of_crime DESC, label ASC NULLS LAST
"""


def district_yearly_counts(df: DataFrame) -> DataFrame:
    """Rows per (district, year) with the share of that year's citywide total."""
    counts = count_by(
        df, [F.col("pd_district").alias("district"), year_text("date").alias("the_year")]
    )
    return share_of_group(counts, "the_year", "num_of_crime", "year_total", "share").orderBy(
        F.asc_nulls_first("the_year"), F.desc("num_of_crime")
    )


DISTRICT_YEARLY_COUNTS_SQL = """
WITH c AS (
  SELECT pd_district AS district, right(date, 4) AS the_year, count(*) AS num_of_crime
  FROM incident_reports GROUP BY 1, 2
)
SELECT district, the_year, num_of_crime,
       CAST(sum(num_of_crime) OVER (PARTITION BY the_year) AS BIGINT) AS year_total,
       num_of_crime / CAST(sum(num_of_crime) OVER (PARTITION BY the_year) AS BIGINT) AS share
FROM c
ORDER BY the_year NULLS FIRST, num_of_crime DESC
"""


def category_share_by_district(df: DataFrame) -> DataFrame:
    """Each category's share of the rows in its district (NULL district included)."""
    counts = count_by(df, [F.col("pd_district").alias("district"), "category"])
    return share_of_group(counts, "district", "num_of_crime", "district_total", "share")


CATEGORY_SHARE_BY_DISTRICT_SQL = """
WITH c AS (
  SELECT pd_district AS district, category, count(*) AS num_of_crime
  FROM incident_reports GROUP BY 1, 2
)
SELECT district, category, num_of_crime,
       CAST(sum(num_of_crime) OVER (PARTITION BY district) AS BIGINT) AS district_total,
       num_of_crime / CAST(sum(num_of_crime) OVER (PARTITION BY district) AS BIGINT) AS share
FROM c
"""

# ----------------------------------------------------------------- incidents


def offenses_per_incident(df: DataFrame) -> DataFrame:
    """How many incidents hold 1, 2, 3, ... distinct offenses (report ids).

    Spark plans the distinct count as two aggregation levels: the
    (incident, report id) pairs are de-duplicated with a partial aggregate
    before their shuffle, then counted per incident with another partial
    aggregate; every shuffle carries at most one row per key and task. A
    small aggregate per count follows.
    """
    per_incident = df.groupBy("incident_num").agg(F.count_distinct("pd_id").alias("offenses"))
    return (
        per_incident.groupBy("offenses")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy("offenses")
    )


OFFENSES_PER_INCIDENT_SQL = """
WITH i AS (
  SELECT incident_num, count(DISTINCT pd_id) AS offenses
  FROM incident_reports GROUP BY incident_num
)
SELECT offenses, count(*) AS incidents FROM i GROUP BY offenses ORDER BY offenses
"""


def category_pairs_in_incidents(df: DataFrame) -> DataFrame:
    """Categories that occur together in one incident, with the strength of the link.

    ``lift`` compares the incidents that hold both with what independent categories
    would give. Incidents are first counted by their set of categories, so pairs are
    made once per distinct set and not once per incident.
    """
    held = df.where(F.col("category").isNotNull()).groupBy("incident_num")
    sets = (
        held.agg(F.array_sort(F.collect_set("category")).alias("held"))
        .groupBy("held")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    singles = (
        sets.select(F.explode("held").alias("category"), "n")
        .groupBy("category")
        .agg(F.sum("n").alias("n"))
    )
    later = F.slice("held", F.col("at") + 2, F.size("held"))
    pairs = (
        sets.select("held", "n", F.posexplode("held").alias("at", "category_a"))
        .select("n", "category_a", F.explode(later).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("n").alias("incidents"))
    )
    total = sets.agg(F.sum("n").cast("double")).scalar()
    return (
        pairs.join(singles.toDF("category_a", "incidents_a"), "category_a")
        .join(singles.toDF("category_b", "incidents_b"), "category_b")
        .select("category_a", "category_b", "incidents", "incidents_a", "incidents_b")
        .withColumn(
            "lift", F.col("incidents") / F.col("incidents_a") * total / F.col("incidents_b")
        )
    )
