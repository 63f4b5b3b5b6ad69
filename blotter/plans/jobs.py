"""Jobs: groups of analyses that write their tables and chart series.

Each job scans the incident table once. It writes its finest-grained
aggregate first and derives everything else from that written table, which
is tiny next to the input, so later steps neither rescan the reports nor
carry their lineage. Every output replaces earlier output at its path, so a
job can be rerun after a failure. ``full_analysis_run`` stages the raw
inputs, runs every job, and records each finished step in a run log so a
restarted run skips what already finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blotter.functions.keys import hour_text
from blotter.operators.grouping import count_by, top_n_per_group
from blotter.plans import counts, quality, resolutions, temporal, zones
from blotter.sources.csv_lines import as_incident_reports
from blotter.sources.sinks import CSV_EXACT, export_series
from blotter.sources.staging import (
    read_staged_csv,
    read_staged_incidents,
    stage_incident_csv,
    stage_incidents_by_year,
)
from blotter.schema import INCIDENT_COLUMNS


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _sum_counts(df: DataFrame, keys, measure: str = "num_of_crime") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))


def district_report(df: DataFrame, out: str, unknown: str = "NA", k: int = 3) -> DataFrame:
    """District counts (all labels), the known-district chart series, the top ``k``.

    Writes ``district_counts`` and exports ``known_district_series`` ordered by
    count. Returns the known districts with ``is_top`` marking the busiest
    ``k`` (ties by label).
    """
    all_counts = write_table(counts.district_counts(df), f"{out}/district_counts")
    known = all_counts.where(F.col("district") != F.lit(unknown))
    order = [F.desc("num_of_crime"), F.asc("district")]
    export_series(known, "district", "num_of_crime", f"{out}/known_district_series", order)
    top = known.orderBy(*order).limit(k).select("district", F.lit(True).alias("is_top"))
    # ``top`` holds at most k rows, so broadcasting it is bounded.
    return (
        known.join(F.broadcast(top), "district", "left")
        .select("district", "num_of_crime", F.coalesce("is_top", F.lit(False)).alias("is_top"))
        .orderBy(*order)
    )


def monthly_report(
    df: DataFrame, out: str, years: Sequence[str] = temporal.DEFAULT_YEARS
) -> DataFrame:
    """Monthly counts and the mean per calendar month, with both chart series.

    Writes ``monthly_counts`` and exports ``monthly_series`` (year-month,
    count) and ``monthly_average_series`` (month, mean). Returns the means.
    """
    monthly = write_table(temporal.monthly_counts(df, years), f"{out}/monthly_counts")
    export_series(monthly, "the_year_month", "num_of_crime", f"{out}/monthly_series")
    average = temporal.mean_over_periods(monthly, "the_month", "the_year").orderBy("the_month")
    export_series(average, "the_month", "avg_crime", f"{out}/monthly_average_series")
    return average


def hourly_report(
    df: DataFrame, out: str, dates: Sequence[str] = temporal.DEFAULT_DATES
) -> DataFrame:
    """Counts per hour and date, per hour and category, and totals per hour.

    One scan writes the (hour, date, category) counts for the chosen dates;
    the three results are sums over that table. Returns the hourly totals.
    """
    chosen = df.where(F.col("date").isin(list(dates)))
    base = write_table(
        count_by(chosen, [hour_text("time").alias("the_hour"), "date", "category"]),
        f"{out}/hour_date_category_counts",
    )
    by_date = _sum_counts(base, ["the_hour", "date"]).orderBy("date", "the_hour")
    write_table(by_date, f"{out}/hourly_counts_by_date")
    by_category = _sum_counts(base, ["the_hour", "category"]).orderBy(
        "the_hour", F.desc("num_of_crime")
    )
    write_table(by_category, f"{out}/hourly_category_counts")
    totals = _sum_counts(base, ["the_hour"]).orderBy("the_hour")
    export_series(totals, "the_hour", "num_of_crime", f"{out}/hourly_totals_series")
    return totals


def patrol_allocation_report(
    df: DataFrame, out: str, k_districts: int = 3, k: int = 5, unknown: str = "NA"
) -> DataFrame:
    """Top categories per hour in the busiest districts, found from the data.

    One scan writes the (hour, district, category) counts for all districts;
    the busiest ``k_districts`` known districts and their profiles come from
    that table. Writes one profile per chosen district (partitioned by
    district) and returns the profiles.
    """
    base = write_table(
        count_by(
            df,
            [
                hour_text("time").alias("the_hour"),
                F.col("pd_district").alias("district"),
                "category",
            ],
        ),
        f"{out}/district_hour_category_counts",
    )
    busiest = (
        _sum_counts(base.where(F.col("district") != F.lit(unknown)), ["district"])
        .orderBy(F.desc("num_of_crime"), F.asc("district"))
        .limit(k_districts)
        .select("district")
    )
    # At most k_districts rows: a bounded broadcast.
    chosen = base.join(F.broadcast(busiest), "district", "left_semi")
    profiles = top_n_per_group(
        chosen,
        ["district", "the_hour"],
        [F.desc("num_of_crime"), F.asc_nulls_last("category")],
        k,
    )
    profiles.write.mode("overwrite").partitionBy("district").parquet(f"{out}/district_profiles")
    # With the schema given, a label such as 101 stays a string.
    written = df.sparkSession.read.schema(profiles.schema).parquet(f"{out}/district_profiles")
    return written.select(
        "the_hour", "district", "category", "num_of_crime", "the_rank"
    ).orderBy("district", "the_hour", "the_rank")


def resolution_report(
    df: DataFrame,
    out: str,
    k: int = 3,
    within_top: int = 3,
    leaders: int = 5,
) -> DataFrame:
    """Resolution shares, top ``k`` per category, arrest and unresolved leaders.

    Writes ``resolution_shares``, ``top_arrest_categories`` and
    ``top_unresolved_categories``; returns the top ``k`` per category.
    """
    shares = write_table(resolutions.resolution_shares(df), f"{out}/resolution_shares")
    ranked = resolutions.rank_resolutions(shares, within_top)
    write_table(
        resolutions.arrest_leaders(ranked, resolutions.ARREST_OUTCOMES, leaders),
        f"{out}/top_arrest_categories",
    )
    write_table(
        resolutions.unresolved_leaders(ranked, resolutions.UNRESOLVED, leaders),
        f"{out}/top_unresolved_categories",
    )
    return resolutions.rank_resolutions(shares, k)


def zone_report(
    df: DataFrame, out: str, categories: Sequence[str] = zones.TREND_CATEGORIES
) -> DataFrame:
    """Zone counts per year and category, trend series, yearly totals.

    Writes ``zone_year_category_counts``, exports one yearly series per listed
    category (``category_trend_series/category=<c>``, in year order) and the
    yearly totals series. Returns the yearly totals.
    """
    per_year = write_table(
        zones.zone_year_category_counts(df), f"{out}/zone_year_category_counts"
    )
    trends = (
        per_year.where(F.col("category").isin(list(categories)))
        .select("category", "the_year", "num_of_crime")
        .orderBy("category", "the_year")
    )
    (
        trends.write.mode("overwrite")
        .options(**CSV_EXACT)
        .partitionBy("category")
        .csv(f"{out}/category_trend_series")
    )
    totals = _sum_counts(per_year, ["the_year"]).orderBy("the_year")
    export_series(totals, "the_year", "num_of_crime", f"{out}/yearly_totals_series")
    return totals


# ----------------------------------------------------------------- full run

RUN_LOG = "_runs"
LAST_STEP = "validation"


def _current_run(spark: SparkSession, out: str) -> tuple[int, set[str]]:
    """The run to go on with and its finished steps; a new one once the last is complete."""
    try:
        log = spark.read.parquet(f"{out}/{RUN_LOG}")
    except AnalysisException:
        return 1, set()
    run = log.agg(F.max("run")).first()[0]
    # A handful of rows: one per step.
    steps = {row["step"] for row in log.where(F.col("run") == run).select("step").collect()}
    return (run + 1, set()) if LAST_STEP in steps else (run, steps)


def _record_step(spark: SparkSession, out: str, run: int, step: str) -> None:
    row = spark.createDataFrame(
        [(run, step, dt.datetime.now(dt.timezone.utc))],
        "run int, step string, finished_at timestamp",
    )
    row.coalesce(1).write.mode("append").parquet(f"{out}/{RUN_LOG}")


def full_analysis_run(spark: SparkSession, lines: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Stage both inputs, then run every job over them; restartable.

    Steps: stage the CSV export lines (quarantining bad lines), stage the
    report feed by year, then run the district, monthly, hourly, patrol,
    resolution and zone jobs and the validation split over the union of both
    staged tables. Each finished step is appended to ``<out>/_runs``. A call after
    an interrupted run goes on with it: it skips the logged steps and redoes the
    interrupted one, whose outputs it replaces. A call after a complete run starts a
    new one, which stages and reports the inputs as they are then. Returns the log of
    the run.
    """
    number, done = _current_run(spark, out)
    staged_csv = f"{out}/staged/csv_exports"
    staged_feed = f"{out}/staged/reports"

    def reports(years=None) -> DataFrame:
        # ``years`` prunes year partitions; jobs pass it only when their own
        # filters already keep just those years.
        feed_rows = read_staged_incidents(spark, staged_feed, years).select(*INCIDENT_COLUMNS)
        csv_rows = as_incident_reports(read_staged_csv(spark, staged_csv, years))
        return feed_rows.unionByName(csv_rows)

    monthly_years = list(temporal.DEFAULT_YEARS)
    hourly_years = sorted({d[-4:] for d in temporal.DEFAULT_DATES})

    steps = [
        ("stage_csv", lambda: stage_incident_csv(lines, staged_csv, f"{out}/quarantine/csv_lines")),
        ("stage_feed", lambda: stage_incidents_by_year(feed, staged_feed)),
        ("district_report", lambda: district_report(reports(), f"{out}/reports/district")),
        (
            "monthly_report",
            lambda: monthly_report(reports(monthly_years), f"{out}/reports/monthly"),
        ),
        (
            "hourly_report",
            lambda: hourly_report(reports(hourly_years), f"{out}/reports/hourly"),
        ),
        ("patrol_report", lambda: patrol_allocation_report(reports(), f"{out}/reports/patrol")),
        ("resolution_report", lambda: resolution_report(reports(), f"{out}/reports/resolution")),
        ("zone_report", lambda: zone_report(reports(), f"{out}/reports/zone")),
        (
            LAST_STEP,
            lambda: quality.split_valid_reports(
                reports(), f"{out}/reports/clean", f"{out}/quarantine/reports"
            ),
        ),
    ]
    for name, run in steps:
        if name in done:
            continue
        result = run()
        if result is not None and name.endswith("report"):
            # The jobs return their headline result lazily; write it beside
            # the job's other outputs so the step's work is complete.
            write_table(result, f"{out}/reports/{name.removesuffix('_report')}/result")
        _record_step(spark, out, number, name)
    log = spark.read.parquet(f"{out}/{RUN_LOG}").where(F.col("run") == number)
    return log.select("step", "finished_at").orderBy("finished_at")
