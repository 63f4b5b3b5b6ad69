"""Report jobs write what they promise, in order, and the full run restarts."""

import os

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import counts, jobs, resolutions, temporal, zones
from blotter.sources.sinks import export_series, read_series


@pytest.fixture(scope="module")
def reports(spark, odd_dir):
    return catalog.incidents(spark, odd_dir).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def read_csv_in_order(spark, path, schema):
    """Read an exported CSV series back, part files in name order."""
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    out = []
    for p in parts:
        out += rows(read_series(spark, f"{path}/{p}", schema))
    return out


def test_exported_series_reads_back_in_x_order(spark, reports, tmp_path):
    monthly = temporal.monthly_counts(reports)
    export_series(monthly, "the_year_month", "num_of_crime", str(tmp_path / "s"))
    export_series(monthly, "the_year_month", "num_of_crime", str(tmp_path / "s"))  # replaces
    back = read_csv_in_order(spark, str(tmp_path / "s"), "the_year_month string, num_of_crime bigint")
    assert back == rows(monthly.select("the_year_month", "num_of_crime"))


def test_district_report_outputs(spark, reports, tmp_path):
    out = str(tmp_path)
    result = jobs.district_report(reports, out)
    known = rows(counts.known_district_counts(reports))
    assert [(d, n) for d, n, _ in rows(result)] == known
    assert [d for d, _, top in rows(result) if top] == [d for d, _ in known[:3]]
    written = spark.read.parquet(f"{out}/district_counts")
    assert sorted(rows(written), key=repr) == sorted(rows(counts.district_counts(reports)), key=repr)
    series = read_csv_in_order(spark, f"{out}/known_district_series", "district string, n bigint")
    assert series == known


def test_monthly_and_hourly_reports(spark, reports, tmp_path):
    out = str(tmp_path)
    avg = jobs.monthly_report(reports, f"{out}/m")
    assert rows(avg) == rows(temporal.monthly_average(reports))
    totals = jobs.hourly_report(reports, f"{out}/h")
    assert rows(totals) == rows(temporal.hourly_totals(reports))
    by_date = spark.read.parquet(f"{out}/h/hourly_counts_by_date")
    assert sorted(rows(by_date), key=repr) == sorted(
        rows(temporal.hourly_counts_by_date(reports)), key=repr
    )


def test_patrol_resolution_and_zone_reports(spark, reports, tmp_path):
    out = str(tmp_path)
    profiles = jobs.patrol_allocation_report(reports, f"{out}/p")
    busiest = counts.top_districts(reports)
    from blotter.plans import districts

    want = districts.top_categories_by_hour(reports, busiest).orderBy(
        "district", "the_hour", "the_rank"
    )
    assert rows(profiles) == rows(want)
    top = jobs.resolution_report(reports, f"{out}/r")
    assert sorted(rows(top), key=repr) == sorted(rows(resolutions.top_resolutions(reports)), key=repr)
    leaders = spark.read.parquet(f"{out}/r/top_arrest_categories").orderBy(
        F.desc("total_pct"), "category"
    )
    assert rows(leaders) == rows(resolutions.top_arrest_categories(reports))
    totals = jobs.zone_report(reports, f"{out}/z")
    assert rows(totals) == rows(zones.zone_yearly_totals(reports))
    trend_dirs = sorted(os.listdir(f"{out}/z/category_trend_series"))
    assert len([d for d in trend_dirs if d.startswith("category=")]) == 3


def test_full_run_sees_new_reports(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    lines, feed = catalog.csv_lines(spark, odd_dir), catalog.incidents(spark, odd_dir)
    log = jobs.full_analysis_run(spark, lines, feed, out)
    steps = [r["step"] for r in log.collect()]
    assert len(steps) == len(set(steps)) == 9
    # The feed grows; the next run stages and reports what is there then.
    feed = feed.union(feed.orderBy("pd_id").limit(40))
    again = jobs.full_analysis_run(spark, lines, feed, out)
    assert again.count() == 9
    staged = spark.read.parquet(f"{out}/staged/reports")
    assert staged.count() == feed.count()
    # Year-pruned inputs give the same monthly and hourly results as the
    # whole staged union would.
    from blotter.sources.csv_lines import as_incident_reports
    from blotter.sources.staging import read_staged_csv, read_staged_incidents
    from blotter.schema import INCIDENT_COLUMNS

    union = read_staged_incidents(spark, f"{out}/staged/reports").select(
        *INCIDENT_COLUMNS
    ).unionByName(as_incident_reports(read_staged_csv(spark, f"{out}/staged/csv_exports")))
    monthly = spark.read.parquet(f"{out}/reports/monthly/result")
    assert sorted(rows(monthly)) == sorted(rows(temporal.monthly_average(union)))
    hourly = spark.read.parquet(f"{out}/reports/hourly/result")
    assert sorted(rows(hourly), key=repr) == sorted(rows(temporal.hourly_totals(union)), key=repr)
