"""Counts over time: by month, hour of day, weekday, and reporting delay.

Year, month and hour keys are text slices of the stored strings (see
``functions.keys``); weekday and delay analyses parse strictly (see
``functions.dates``). Periods without rows have no row: nothing is
zero-filled, and a partial month counts as a whole one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import (
    loose_date,
    occurrence_epoch_seconds,
    padded_date,
    two_digit_year_stamp,
    weekday_name,
)
from blotter.functions.keys import hour_text, month_text, year_month_text, year_text
from blotter.operators.grouping import count_by, latest_per_key

DEFAULT_YEARS = ("2015", "2016", "2017", "2018")
DEFAULT_DATES = ("12/15/2015", "12/15/2016", "12/15/2017")

# Hours after which a report counts as late (thirty days).
LATE_AFTER_HOURS = 720


def monthly_counts(df: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Rows per (year, month) text slice for the selected years."""
    keyed = df.where(year_text("date").isin(list(years)))
    return count_by(
        keyed,
        [
            year_text("date").alias("the_year"),
            month_text("date").alias("the_month"),
            year_month_text("date").alias("the_year_month"),
        ],
    ).orderBy("the_year_month")


MONTHLY_COUNTS_SQL = """
SELECT right(date, 4) AS the_year, left(date, 2) AS the_month,
       right(date, 4) || '-' || left(date, 2) AS the_year_month,
       count(*) AS num_of_crime
FROM incident_reports
WHERE right(date, 4) IN ('2015', '2016', '2017', '2018')
GROUP BY 1, 2, 3
ORDER BY the_year_month
"""


def mean_over_periods(
    counts: DataFrame, key: str, period: str, measure: str = "num_of_crime"
) -> DataFrame:
    """Sum of ``measure`` per ``key``, the periods present, and the rounded mean.

    The mean divides by the periods that have rows, not by all periods, and
    rounds halves away from zero.
    """
    agg = counts.groupBy(key).agg(
        F.sum(measure).cast("long").alias(measure),
        F.count(period).alias(f"count_of_{period.removeprefix('the_')}"),
    )
    periods = f"count_of_{period.removeprefix('the_')}"
    return agg.withColumn(
        "avg_crime", F.round(F.col(measure) / F.col(periods), 0).cast("double")
    )


def monthly_average(df: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Mean rows per calendar month over the selected years having that month."""
    return mean_over_periods(monthly_counts(df, years), "the_month", "the_year").orderBy(
        "the_month"
    )


MONTHLY_AVERAGE_SQL = """
WITH m AS (
  SELECT right(date, 4) AS the_year, left(date, 2) AS the_month, count(*) AS n
  FROM incident_reports
  WHERE right(date, 4) IN ('2015', '2016', '2017', '2018')
  GROUP BY 1, 2
)
SELECT the_month, CAST(sum(n) AS BIGINT) AS num_of_crime, count(the_year) AS count_of_year,
       round(sum(n) / count(the_year), 0) AS avg_crime
FROM m GROUP BY the_month ORDER BY the_month
"""


def monthly_counts_deduplicated(
    df: DataFrame, years: Sequence[str] = DEFAULT_YEARS
) -> DataFrame:
    """Monthly counts over the latest copy of each report id."""
    latest = latest_per_key(
        df.select("pd_id", "ingested_at", "date"), "pd_id", "ingested_at"
    )
    return monthly_counts(latest, years)


MONTHLY_COUNTS_DEDUPLICATED_SQL = """
WITH latest AS (
  SELECT * FROM incident_reports
  QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
)
SELECT right(date, 4) AS the_year, left(date, 2) AS the_month,
       right(date, 4) || '-' || left(date, 2) AS the_year_month,
       count(*) AS num_of_crime
FROM latest
WHERE right(date, 4) IN ('2015', '2016', '2017', '2018')
GROUP BY 1, 2, 3
ORDER BY the_year_month
"""


def district_month_counts(df: DataFrame) -> DataFrame:
    """Rows per (district label, year text, month text)."""
    return count_by(
        df,
        [
            F.col("pd_district").alias("district"),
            year_text("date").alias("the_year"),
            month_text("date").alias("the_month"),
        ],
    ).orderBy("district", "the_year", "the_month")


DISTRICT_MONTH_COUNTS_SQL = """
SELECT pd_district AS district, right(date, 4) AS the_year, left(date, 2) AS the_month,
       count(*) AS num_of_crime
FROM incident_reports
GROUP BY 1, 2, 3
ORDER BY district NULLS FIRST, the_year NULLS FIRST, the_month NULLS FIRST
"""

# ---------------------------------------------------------------------- hours


def _on_dates(df: DataFrame, dates: Sequence[str]) -> DataFrame:
    # A plain IN on a stored column: pushed into the Parquet scan.
    return df.where(F.col("date").isin(list(dates)))


def hourly_counts_by_date(
    df: DataFrame, dates: Sequence[str] = DEFAULT_DATES
) -> DataFrame:
    """Rows per (hour text, date) on the selected dates."""
    return count_by(_on_dates(df, dates), [hour_text("time").alias("the_hour"), "date"]).orderBy(
        "date", "the_hour"
    )


HOURLY_COUNTS_BY_DATE_SQL = """
SELECT left(time, 2) AS the_hour, date, count(*) AS num_of_crime
FROM incident_reports
WHERE date IN ('12/15/2015', '12/15/2016', '12/15/2017')
GROUP BY 1, 2
ORDER BY date, the_hour NULLS FIRST
"""


def hourly_totals(df: DataFrame, dates: Sequence[str] = DEFAULT_DATES) -> DataFrame:
    """Rows per hour text summed over the selected dates (a total, not a mean)."""
    return count_by(_on_dates(df, dates), hour_text("time").alias("the_hour")).orderBy(
        "the_hour"
    )


HOURLY_TOTALS_SQL = """
SELECT left(time, 2) AS the_hour, count(*) AS num_of_crime
FROM incident_reports
WHERE date IN ('12/15/2015', '12/15/2016', '12/15/2017')
GROUP BY 1
ORDER BY the_hour NULLS FIRST
"""


def hourly_category_counts(
    df: DataFrame, dates: Sequence[str] = DEFAULT_DATES
) -> DataFrame:
    """Rows per (hour text, category) on the selected dates."""
    return count_by(
        _on_dates(df, dates), [hour_text("time").alias("the_hour"), "category"]
    ).orderBy("the_hour", F.desc("num_of_crime"))


HOURLY_CATEGORY_COUNTS_SQL = """
SELECT left(time, 2) AS the_hour, category, count(*) AS num_of_crime
FROM incident_reports
WHERE date IN ('12/15/2015', '12/15/2016', '12/15/2017')
GROUP BY 1, 2
ORDER BY the_hour NULLS FIRST, num_of_crime DESC
"""


def hourly_counts_all_dates(df: DataFrame) -> DataFrame:
    """Rows per hour text over the whole history, NULL hour first."""
    return count_by(df, hour_text("time").alias("the_hour")).orderBy(
        F.asc_nulls_first("the_hour")
    )


HOURLY_COUNTS_ALL_DATES_SQL = """
SELECT left(time, 2) AS the_hour, count(*) AS num_of_crime
FROM incident_reports
GROUP BY 1
ORDER BY the_hour NULLS FIRST
"""


def district_hourly_counts(df: DataFrame) -> DataFrame:
    """Rows per (district label, hour text) over all dates."""
    return count_by(
        df, [F.col("pd_district").alias("district"), hour_text("time").alias("the_hour")]
    ).orderBy("district", "the_hour")


DISTRICT_HOURLY_COUNTS_SQL = """
SELECT pd_district AS district, left(time, 2) AS the_hour, count(*) AS num_of_crime
FROM incident_reports
GROUP BY 1, 2
ORDER BY district NULLS FIRST, the_hour NULLS FIRST
"""


def weekday_hour_counts(df: DataFrame) -> DataFrame:
    """Rows per (weekday name, hour) of the parsed two-digit-year occurrence."""
    at = two_digit_year_stamp("occurred_on")
    parsed = df.select(at.alias("occurred_at")).where(F.col("occurred_at").isNotNull())
    return count_by(
        parsed,
        [
            weekday_name("occurred_at").alias("occurred_weekday"),
            F.hour("occurred_at").alias("occurred_hour"),
        ],
    )


WEEKDAY_HOUR_COUNTS_SQL = """
WITH p AS (
  SELECT try_strptime(substr(occurred_on, 1, 6) || '20' || substr(occurred_on, 7),
                      '%m/%d/%Y %H:%M') AS occurred_at
  FROM incident_reports
  WHERE regexp_full_match(occurred_on, '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
)
SELECT dayname(occurred_at) AS occurred_weekday,
       CAST(hour(occurred_at) AS INTEGER) AS occurred_hour,
       count(*) AS num_of_crime
FROM p WHERE occurred_at IS NOT NULL
GROUP BY 1, 2
"""

# ---------------------------------------------------------------------- delay


def delay_micros():
    """Exact delay from occurrence (UTC) to arrival in microseconds (long)."""
    return F.unix_micros(F.col("ingested_at")) - occurrence_epoch_seconds(
        "date", "time"
    ) * F.lit(1_000_000)


def with_delay(df: DataFrame) -> DataFrame:
    """Rows with a strictly valid occurrence, plus ``the_year`` and delays.

    ``delay_us`` is exact; ``delay_hours`` is that value over 3.6e9.
    """
    return (
        df.select(
            F.year(padded_date("date")).alias("the_year"),
            delay_micros().alias("delay_us"),
        )
        .where(F.col("delay_us").isNotNull())
        .withColumn("delay_hours", F.col("delay_us") / F.lit(3_600_000_000.0))
    )


def report_delay_by_year(df: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Delay statistics (hours) per year of occurrence.

    The mean is the exact sum of microsecond delays (as a decimal, so it
    cannot overflow) over the count, so it does not depend on the order in
    which partial sums are merged.
    """
    d = with_delay(df)
    agg = d.groupBy("the_year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("delay_hours").alias("min_delay"),
        F.sum(F.col("delay_us").cast("decimal(38,0)")).alias("__sum_us"),
        F.max("delay_hours").alias("max_delay"),
        F.count(F.when(F.col("delay_hours") > F.lit(float(late_after_hours)), 1)).alias(
            "late_reports"
        ),
    )
    mean = F.col("__sum_us").cast("double") / F.col("reports") / F.lit(3_600_000_000.0)
    return agg.select(
        "the_year",
        "reports",
        "min_delay",
        mean.alias("mean_delay"),
        "max_delay",
        "late_reports",
    ).orderBy("the_year")


VALID_OCCURRENCE_SQL = """
  regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]')
  AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
"""

REPORT_DELAY_BY_YEAR_SQL = f"""
WITH d AS (
  SELECT CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS the_year,
         epoch_us(ingested_at) - epoch_us(strptime(date || ' ' || time, '%m/%d/%Y %H:%M'))
           AS delay_us
  FROM incident_reports
  WHERE {VALID_OCCURRENCE_SQL}
)
SELECT the_year, count(*) AS reports,
       min(delay_us / CAST(3600000000 AS DOUBLE)) AS min_delay,
       CAST(sum(delay_us) AS DOUBLE) / count(*) / CAST(3600000000 AS DOUBLE) AS mean_delay,
       max(delay_us / CAST(3600000000 AS DOUBLE)) AS max_delay,
       count(*) FILTER (WHERE delay_us / CAST(3600000000 AS DOUBLE) > 720) AS late_reports
FROM d GROUP BY the_year ORDER BY the_year
"""


def busiest_days(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` calendar days with the most rows, and the mean of all days with rows.

    Spikes on single days (holiday shopping days, events) stand out against
    ``mean_per_day``; ties go to the earlier day. ``1/2/2016`` and ``01/02/2016`` are one
    day; rows whose date does not parse are left out. The window for the mean holds one
    row per calendar day.
    """
    days = df.select(loose_date("date").alias("date")).where(F.col("date").isNotNull())
    per_day = count_by(days, "date").withColumn(
        "mean_per_day", F.avg("num_of_crime").over(Window.partitionBy())
    )
    return per_day.orderBy(F.desc("num_of_crime"), F.asc("date")).limit(k)


BUSIEST_DAYS_SQL = """
WITH d AS (
  SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date
  FROM incident_reports WHERE regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
SELECT date, count(*) AS num_of_crime, avg(count(*)) OVER () AS mean_per_day
FROM d WHERE date IS NOT NULL
GROUP BY date
ORDER BY num_of_crime DESC, date
LIMIT 10
"""


def district_weekday_counts(df: DataFrame) -> DataFrame:
    """Rows per district label and weekday of the parsed occurrence stamp.

    The weekday comes from ``occurred_on`` read strictly as ``MM/dd/yy HH:mm``
    (year 20yy); rows where it does not parse are left out.
    """
    at = two_digit_year_stamp("occurred_on")
    parsed = df.select(F.col("pd_district").alias("district"), at.alias("occurred_at")).where(
        F.col("occurred_at").isNotNull()
    )
    return count_by(
        parsed, ["district", weekday_name("occurred_at").alias("occurred_weekday")]
    ).orderBy("district", F.desc("num_of_crime"))


DISTRICT_WEEKDAY_COUNTS_SQL = """
WITH p AS (
  SELECT pd_district AS district,
         try_strptime(substr(occurred_on, 1, 6) || '20' || substr(occurred_on, 7),
                      '%m/%d/%Y %H:%M') AS occurred_at
  FROM incident_reports
  WHERE regexp_full_match(occurred_on, '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
)
SELECT district, dayname(occurred_at) AS occurred_weekday, count(*) AS num_of_crime
FROM p WHERE occurred_at IS NOT NULL
GROUP BY 1, 2
ORDER BY district NULLS FIRST, num_of_crime DESC
"""
