"""A summary of current reports, kept up to date as load windows arrive.

The summary counts reports, and arrests among them, per year, month, district and
category. A report counts once, as its latest copy describes it; a later copy with another
date takes it out of its old year and adds it to the new one. Each refresh reads and
rewrites only the years that its window touches:

- ``arrivals`` logs the copies of every window. Two of its columns, read for the reports
  that arrive, name the years in which earlier copies stood.
- ``reports`` holds the current copies and ``summary`` their counts, both partitioned by
  year. A refresh writes new versions of the touched years and leaves the others alone.
- ``versions`` says which version of each year is valid. Its one small file is written
  last and publishes the refresh as a whole: readers see the years before or after it,
  and a stopped refresh leaves nothing but versions that no one reads.

So a stopped refresh is simply run again, and one that had finished changes nothing when
it runs again, because the latest copies stay the same. Superseded versions stay in the
folder. Folder names cannot tell an empty year from a missing one, so both share a
partition and the stored column ``year_text`` tells them apart.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blotter.functions.keys import month_text, year_text
from blotter.operators.grouping import latest_per_key
from blotter.plans.resolutions import ARREST_OUTCOMES
from blotter.schema import YEAR_PARTITION

NO_YEAR = "none"
REPORT_SCHEMA = (
    "pd_id long, ingested_at timestamp, year_text string, the_month string, "
    "district string, category string, arrested boolean"
)
SUMMARY_SCHEMA = (
    "year_text string, the_month string, district string, category string, "
    "num_of_crime long, arrests long"
)
_STORED = f", version string, {YEAR_PARTITION} string"


def _described(reports: DataFrame) -> DataFrame:
    """What the summary needs of each stored copy, and the partition of its year."""
    year = year_text("date")
    return reports.select(
        "pd_id",
        "ingested_at",
        year.alias("year_text"),
        month_text("date").alias("the_month"),
        F.col("pd_district").alias("district"),
        "category",
        F.coalesce(F.col("resolution").isin(*ARREST_OUTCOMES), F.lit(False)).alias("arrested"),
        F.when(year != F.lit(""), year).otherwise(F.lit(NO_YEAR)).alias(YEAR_PARTITION),
    )


def valid_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The valid version of each year's partition; empty before the first refresh."""
    try:
        published = spark.read.parquet(f"{path}/versions")
    except AnalysisException:
        return {}
    newest = Window.partitionBy(YEAR_PARTITION).orderBy(F.desc("number"))
    rows = published.withColumn("place", F.row_number().over(newest)).where("place = 1")
    return {row[YEAR_PARTITION]: row["version"] for row in rows.collect()}


def _read_years(
    spark: SparkSession, path: str, schema: str, versions: dict[str, str]
) -> DataFrame:
    """The given versions of the given years; Spark lists and reads no other partition."""
    stored = schema + _STORED
    if not versions:
        return spark.createDataFrame([], stored)
    wanted: dict[str, list[str]] = {}
    for year, version in versions.items():
        wanted.setdefault(version, []).append(year)

    def part(version: str) -> Column:
        years = F.col(YEAR_PARTITION).isin(wanted[version])
        return (F.col("version") == F.lit(version)) & years

    folders = [f"{path}/version={version}" for version in wanted]
    table = spark.read.schema(stored).option("basePath", path).parquet(*folders)
    return table.where(reduce(lambda a, b: a | b, map(part, wanted)))


def refresh_summary(
    reports: DataFrame, path: str, since: dt.datetime, until: dt.datetime
) -> list[str]:
    """Bring the summary at ``path`` up to date with ``since < ingested_at <= until``.

    Returns the years that were read and rewritten.
    """
    spark = reports.sparkSession
    version = uuid.uuid4().hex
    inside = (F.col("ingested_at") > F.lit(since)) & (F.col("ingested_at") <= F.lit(until))
    arriving = latest_per_key(_described(reports.where(inside)), "pd_id", "ingested_at")
    arriving.write.parquet(f"{path}/arrivals/version={version}")

    log = spark.read.schema(REPORT_SCHEMA + _STORED).parquet(f"{path}/arrivals")
    arrived = log.where(F.col("version") == version)
    rows = (
        log.select("pd_id", YEAR_PARTITION)
        .join(arrived.select("pd_id"), "pd_id", "left_semi")
        .select(YEAR_PARTITION)
        .distinct()
        .collect()
    )
    touched = sorted(row[YEAR_PARTITION] for row in rows)
    if not touched:
        return []
    versions = valid_versions(spark, path)
    before = {year: versions[year] for year in touched if year in versions}
    current = _read_years(spark, f"{path}/reports", REPORT_SCHEMA, before)
    _write_years(
        latest_per_key(current.unionByName(arrived).drop("version"), "pd_id", "ingested_at"),
        f"{path}/reports/version={version}",
    )
    after = dict.fromkeys(touched, version)
    _write_years(
        _read_years(spark, f"{path}/reports", REPORT_SCHEMA, after)
        .groupBy(YEAR_PARTITION, "year_text", "the_month", "district", "category")
        .agg(
            F.count("*").alias("num_of_crime"),
            F.count_if("arrested").alias("arrests"),
        ),
        f"{path}/summary/version={version}",
    )
    number = _refreshes(spark, path) + 1
    spark.createDataFrame(
        [(number, year, version) for year in touched],
        f"number long, {YEAR_PARTITION} string, version string",
    ).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return touched


def _refreshes(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(f"{path}/versions").agg(F.max("number")).first()[0]
    except AnalysisException:
        return 0


def _write_years(rows: DataFrame, path: str) -> None:
    rebalanced = rows.hint("rebalance", F.col(YEAR_PARTITION))
    rebalanced.write.partitionBy(YEAR_PARTITION).parquet(path)


def read_summary(spark: SparkSession, path: str, years: Sequence[str] | None = None) -> DataFrame:
    """The summary as last published, of all years or of some."""
    versions = valid_versions(spark, path)
    if years is not None:
        versions = {year: versions[year] for year in years if year in versions}
    return _read_years(spark, f"{path}/summary", SUMMARY_SCHEMA, versions).select(
        F.col("year_text").alias("the_year"),
        *("the_month", "district", "category", "num_of_crime", "arrests"),
    )


def summarize_in_windows(
    reports: DataFrame, path: str, limits: Sequence[dt.datetime]
) -> DataFrame:
    """Refresh the summary window by window between ``limits`` and read it."""
    for since, until in zip(limits, limits[1:], strict=False):
        refresh_summary(reports, path, since, until)
    return read_summary(reports.sparkSession, path)


#: The whole summary at once, over a view called ``incident_reports``.
YEARLY_SUMMARY_SQL = """
SELECT right(date, 4) AS the_year, left(date, 2) AS the_month, pd_district AS district, category,
    count(*) AS num_of_crime,
    count(*) FILTER (resolution IN ('ARREST, BOOKED', 'ARREST, CITED')) AS arrests
FROM (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
)
GROUP BY ALL
"""
