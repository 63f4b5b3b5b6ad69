"""Recent offenses per district and category beside earlier periods, with subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import loose_date
from blotter.functions.keys import clean_label
from blotter.operators.grouping import latest_per_key

LAST_DAY = dt.date(2018, 5, 15)
UNKNOWN_DISTRICT = "NA"


def periods(last_day: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """First and last day of each compared period.

    Four weeks are compared with the four before them and with those that began on the same
    weekday a year ago.
    """
    def weeks(days_ago: int) -> tuple[dt.date, dt.date]:
        end = last_day - dt.timedelta(days_ago)
        return end - dt.timedelta(27), end

    leap_day = (last_day.month, last_day.day) == (2, 29)
    year_ago = last_day.replace(year=last_day.year - 1, day=28 if leap_day else last_day.day)
    return {
        "last_28": weeks(0),
        "prior_28": weeks(28),
        "year_ago_28": weeks(364),
        "year_to_date": (last_day.replace(month=1, day=1), last_day),
        "last_year_to_date": (year_ago.replace(month=1, day=1), year_ago),
    }


def period_comparison(reports: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Reports of each period per district and category, per district, per category, in all.

    Reports count as their latest copy says. In totals the column summed over is NULL; they
    include reports with an unknown label, which has no row of its own. One scan feeds all
    levels, and each task sums up its own rows of every level before the shuffle.
    """
    columns = ("pd_id", "pd_district", "category", "date", "ingested_at")
    compared = periods(last_day)
    inside = {
        name: F.col("day").between(F.lit(first), F.lit(last))
        for name, (first, last) in compared.items()
    }
    district = clean_label("pd_district")
    dated = (
        latest_per_key(reports.select(*columns), "pd_id", "ingested_at")
        .select(
            F.when(district != F.lit(UNKNOWN_DISTRICT), district).alias("district"),
            clean_label("category").alias("category"),
            loose_date("date").alias("day"),
        )
        .where(F.greatest(*(F.coalesce(x, F.lit(False)) for x in inside.values())))
    )
    return (
        dated.cube("district", "category")
        .agg(
            *(F.count_if(x).alias(name) for name, x in inside.items()),
            F.grouping("district").alias("all_districts"),
            F.grouping("category").alias("all_categories"),
        )
        .where("(all_districts = 1 or district is not null)")
        .where("(all_categories = 1 or category is not null)")
        .select("district", "category", *compared)
    )


#: The report for the default day, over a view called ``incident_reports``.
PERIOD_COMPARISON_SQL = """
WITH latest AS (
    SELECT nullif(nullif(upper(trim(pd_district, E' \\t\\n\\r')), ''), 'NA') AS district,
        nullif(upper(trim(category, E' \\t\\n\\r')), '') AS category,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS day
    FROM (SELECT * FROM incident_reports
          QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1)
), levels AS (
    SELECT district, category,
        count(*) FILTER (day BETWEEN '2018-04-18' AND '2018-05-15') AS last_28,
        count(*) FILTER (day BETWEEN '2018-03-21' AND '2018-04-17') AS prior_28,
        count(*) FILTER (day BETWEEN '2017-04-19' AND '2017-05-16') AS year_ago_28,
        count(*) FILTER (day BETWEEN '2018-01-01' AND '2018-05-15') AS year_to_date,
        count(*) FILTER (day BETWEEN '2017-01-01' AND '2017-05-15') AS last_year_to_date,
        grouping(district) AS all_districts, grouping(category) AS all_categories
    FROM latest GROUP BY CUBE (district, category)
)
SELECT * EXCLUDE (all_districts, all_categories) FROM levels
WHERE (all_districts = 1 OR district IS NOT NULL) AND (all_categories = 1 OR category IS NOT NULL)
    AND greatest(last_28, prior_28, year_ago_28, year_to_date, last_year_to_date) > 0
"""
