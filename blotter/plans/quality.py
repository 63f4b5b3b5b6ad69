"""Data quality: collapsing repeated reports and quarantining invalid rows.

The feed can deliver a report more than once: exact copies, and later
re-deliveries of the same report id that may carry a changed resolution.
``latest_incident_reports`` keeps the latest copy of each report id.
``quarantine_invalid_reports`` lists rows failing validation, with reasons,
and its job splits the feed into a clean table and a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import padded_date, valid_time
from blotter.operators.grouping import latest_per_key


def latest_incident_reports(df: DataFrame) -> DataFrame:
    """One row per report id: the copy with the greatest ``ingested_at``."""
    return latest_per_key(df, "pd_id", "ingested_at")


LATEST_INCIDENT_REPORTS_SQL = """
SELECT * FROM incident_reports
QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
"""

# Validation checks, in the order their names are reported.
CHECK_NAMES = ("bad_date", "bad_time", "no_category", "no_district")


def failed_checks(unknown_district: str = "NA") -> Column:
    """Array of the names of the checks a row fails, in ``CHECK_NAMES`` order."""
    district = F.col("pd_district")
    checks = [
        ("bad_date", padded_date("date").isNull()),
        ("bad_time", ~valid_time("time")),
        ("no_category", F.col("category").isNull()),
        ("no_district", district.isNull() | (district == F.lit(unknown_district))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda name: name.isNotNull())


def with_reasons(df: DataFrame, unknown_district: str = "NA") -> DataFrame:
    """All columns plus ``reasons`` (empty for valid rows)."""
    return df.withColumn("reasons", failed_checks(unknown_district))


def quarantine_invalid_reports(df: DataFrame, unknown_district: str = "NA") -> DataFrame:
    """``pd_id``, ``ingested_at`` and ``reasons`` of every row failing a check."""
    return (
        with_reasons(df, unknown_district)
        .where(F.size("reasons") > 0)
        .select("pd_id", "ingested_at", "reasons")
    )


QUARANTINE_INVALID_REPORTS_SQL = """
WITH r AS (
  SELECT pd_id, ingested_at, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                           AND try_strptime(date, '%m/%d/%Y') IS NOT NULL, false)
         THEN 'bad_date' END,
    CASE WHEN NOT coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]'), false)
         THEN 'bad_time' END,
    CASE WHEN category IS NULL THEN 'no_category' END,
    CASE WHEN pd_district IS NULL OR pd_district = 'NA' THEN 'no_district' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM incident_reports
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def split_valid_reports(
    df: DataFrame, clean_path: str, quarantine_path: str, unknown_district: str = "NA"
) -> DataFrame:
    """Write passing rows to ``clean_path`` and failing rows to ``quarantine_path``.

    The quarantine keeps every column plus ``reasons``. Each output takes one scan of the
    reports, which applies the checks where it reads and shuffles nothing. Both outputs are
    Parquet and replace any earlier output at their paths. Returns the quarantine listing.
    """
    checked = with_reasons(df, unknown_district)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
        clean_path
    )
    spark = df.sparkSession
    return spark.read.parquet(quarantine_path).select("pd_id", "ingested_at", "reasons")
