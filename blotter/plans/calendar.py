"""Calendar columns derived from the feed's date and time text.

Four derivations, each a whole-table projection that keeps one output row per
input row (repeats included) and never fails on bad text:

- ``with_datetime_parts``: wall-clock timestamp, date, hour and weekday from
  the two-digit-year ``occurred_on`` text.
- ``with_month_label``: typed date and a ``yyyy/MM`` label from ``date``,
  accepting unpadded month and day.
- ``with_sliced_year_month``: year and month strings cut by position.
- ``with_typed_year_month``: typed date and integer year and month from the
  strict zero-padded ``date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import (
    loose_date,
    padded_date,
    two_digit_year_stamp,
    weekday_name,
)


def with_datetime_parts(df: DataFrame, col: str = "occurred_on") -> DataFrame:
    """Date, local timestamp, hour and weekday of ``MM/dd/yy HH:mm`` text (year 20yy)."""
    at = two_digit_year_stamp(col)
    return df.select("pd_id", "ingested_at", col, at.alias("occurred_at")).select(
        "pd_id",
        "ingested_at",
        col,
        F.to_date("occurred_at").alias("occurred_date"),
        "occurred_at",
        F.hour("occurred_at").alias("occurred_hour"),
        weekday_name("occurred_at").alias("occurred_weekday"),
    )


WITH_DATETIME_PARTS_SQL = """
WITH p AS (
  SELECT pd_id, ingested_at, occurred_on,
         CASE WHEN regexp_full_match(occurred_on,
                   '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(occurred_on, 1, 6) || '20' || substr(occurred_on, 7),
                                '%m/%d/%Y %H:%M') END AS occurred_at
  FROM incident_reports
)
SELECT pd_id, ingested_at, occurred_on, CAST(occurred_at AS DATE) AS occurred_date,
       occurred_at, CAST(hour(occurred_at) AS INTEGER) AS occurred_hour,
       dayname(occurred_at) AS occurred_weekday
FROM p
"""


def with_month_label(df: DataFrame) -> DataFrame:
    """Typed date from ``M/d/yyyy`` text and its ``yyyy/MM`` label."""
    parsed = loose_date("date")
    return df.select("pd_id", "ingested_at", "date", parsed.alias("parsed_date")).withColumn(
        "month_year", F.date_format("parsed_date", "yyyy/MM")
    )


WITH_MONTH_LABEL_SQL = """
WITH p AS (
  SELECT pd_id, ingested_at, date,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS parsed_date
  FROM incident_reports
)
SELECT pd_id, ingested_at, date, parsed_date, strftime(parsed_date, '%Y/%m') AS month_year
FROM p
"""


def with_sliced_year_month(df: DataFrame) -> DataFrame:
    """Year text from the 7th character on and month text from the first two."""
    return df.select(
        "pd_id",
        "ingested_at",
        "date",
        F.substr(F.col("date"), F.lit(7)).alias("the_year"),
        F.substr(F.col("date"), F.lit(1), F.lit(2)).alias("the_month"),
    )


WITH_SLICED_YEAR_MONTH_SQL = """
SELECT pd_id, ingested_at, date, substr(date, 7) AS the_year, substr(date, 1, 2) AS the_month
FROM incident_reports
"""


def with_typed_year_month(df: DataFrame) -> DataFrame:
    """Typed date from strict ``MM/dd/yyyy`` text, then integer year and month."""
    return df.select("pd_id", "ingested_at", "date", padded_date("date").alias("parsed_date")).select(
        "pd_id",
        "ingested_at",
        "date",
        "parsed_date",
        F.year("parsed_date").alias("the_year"),
        F.month("parsed_date").alias("the_month"),
    )


WITH_TYPED_YEAR_MONTH_SQL = """
WITH p AS (
  SELECT pd_id, ingested_at, date,
         CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS parsed_date
  FROM incident_reports
)
SELECT pd_id, ingested_at, date, parsed_date,
       CAST(year(parsed_date) AS INTEGER) AS the_year,
       CAST(month(parsed_date) AS INTEGER) AS the_month
FROM p
"""
