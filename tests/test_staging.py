"""Staged tables round-trip, prune by year, and increments survive restarts."""

import datetime as dt

import pytest

from rows import edge_reports

from pyspark.sql import functions as F

from blotter.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.staging import (
    read_incremental_stage,
    read_staged_incidents,
    stage_incident_increment,
    stage_incidents_by_year,
)
from rows import report

T0 = dt.datetime(2020, 1, 1)


def feed(spark):
    rows = [
        report(101, T0, date="01/02/2016", category="A"),
        report(101, T0, date="01/02/2016", category="A"),  # exact repeat
        report(101, T0 + dt.timedelta(days=2), date="01/02/2016", category="B"),
        report(201, T0 + dt.timedelta(days=1), date="", category="C"),
        report(301, T0 + dt.timedelta(days=3), date=None, category="D"),
        report(401, T0 + dt.timedelta(days=4), date="1/2/16", category="E"),
    ]
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def keyed(df):
    return sorted(
        (tuple(r) for r in df.select(*INCIDENT_COLUMNS, "the_year").collect()),
        key=lambda t: (t[0], t[-2], t[2]),
    )


def test_stage_by_year_round_trips_every_copy(spark, tmp_path):
    df = feed(spark)
    path = str(tmp_path / "staged")
    stage_incidents_by_year(df, path)
    back = stage_incidents_by_year(df, path)  # a rerun replaces
    expected = df.withColumn("the_year", F.right("date", F.lit(4)))
    assert keyed(back) == keyed(expected)
    years = {r["the_year"] for r in back.collect()}
    assert years == {"2016", "", None, "2/16"}
    only = read_staged_incidents(spark, path, years=["2016"])
    assert only.count() == 3


def test_increment_windows_restart_without_loss_or_doubles(spark, tmp_path):
    df = feed(spark)
    path = str(tmp_path / "inc")
    cut = T0 + dt.timedelta(days=1, hours=12)
    first = stage_incident_increment(df, path, dt.datetime(2000, 1, 1), cut)
    assert first.count() == 3
    # The same window again, as after a restart: nothing is doubled.
    stage_incident_increment(df, path, dt.datetime(2000, 1, 1), cut)
    stage_incident_increment(df, path, cut, dt.datetime(2100, 1, 1))
    staged = read_incremental_stage(spark, path)
    expected = df.withColumn("the_year", F.right("date", F.lit(4)))
    assert keyed(staged) == keyed(expected)


def test_year_reads_prune_partitions(spark, tmp_path):
    path = str(tmp_path / "staged")
    stage_incidents_by_year(feed(spark), path)
    df = read_staged_incidents(spark, path, years=["2016"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [" in scan and "2016" in scan.split("PartitionFilters:")[1]
    assert {r["the_year"] for r in df.collect()} == {"2016"}


def test_a_load_window_run_again_takes_rows_that_came_meanwhile(spark, tmp_path):
    path, reports = str(tmp_path), edge_reports(spark)
    since, until = dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)
    stage_incident_increment(reports.where("pd_id < 500"), path, since, until)
    stage_incident_increment(reports, path, since, until)
    assert read_incremental_stage(spark, path).count() == reports.count()
    with pytest.raises(ValueError, match="overlaps"):
        stage_incident_increment(reports, path, since, dt.datetime(2050, 1, 1))
