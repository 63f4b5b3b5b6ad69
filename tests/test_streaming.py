"""Feed streams: results match the batch analyses, whatever the batch split,
and a restart from saved progress neither loses nor repeats rows."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.operators.grouping import earliest_per_key
from blotter.plans import counts
from blotter.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.session import STATE_STORE_KEY
from blotter.sources.staging import read_staged_incidents
from blotter.streaming import feed as streams
from rows import report

T0 = dt.datetime(2018, 6, 1)


def arrivals(spark):
    """Made-up arrivals: repeats, a re-delivery in the same file, a late report."""
    rows = [
        report(101, T0, category="A", date="05/30/2018", time="10:00", pd_district="X"),
        report(101, T0, category="A", date="05/30/2018", time="10:00", pd_district="X"),
        report(201, T0 + dt.timedelta(hours=1), category="B", date="05/31/2018", time="23:00"),
        report(201, T0 + dt.timedelta(hours=2), category="B2", date="05/31/2018", time="23:00"),
        report(301, T0 + dt.timedelta(days=1), category=None, date="01/01/2018", time="00:00"),
        report(101, T0 + dt.timedelta(days=2), category="A3", date="05/30/2018", time="10:00"),
        report(401, T0 + dt.timedelta(days=3), category="A", date="bad", time="10:00"),
        report(501, T0 + dt.timedelta(days=4), category="C", date="06/04/2018", time="07:00"),
    ]
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def land(df, folder, cuts):
    """Write the arrivals as one file per arrival window, oldest first."""
    bounds = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df.where((F.col("ingested_at") > lo) & (F.col("ingested_at") <= hi))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/land/{i:03d}")


def stream_of(spark, folder):
    return streams.read_feed_stream(spark, f"{folder}/land/*", max_files_per_trigger=1)


CUTS = [T0 + dt.timedelta(hours=1, minutes=30), T0 + dt.timedelta(days=2, hours=1)]


@pytest.fixture()
def landed(spark, tmp_path):
    df = arrivals(spark)
    land(df, str(tmp_path), CUTS)
    return df, str(tmp_path)


def test_running_counts_equal_batch_counts(spark, landed):
    df, folder = landed
    q = streams.start_category_counts(stream_of(spark, folder), f"{folder}/t", f"{folder}/c")
    streams.drain(q)
    got = sorted((r["category"] or "", r["count"]) for r in spark.read.parquet(f"{folder}/t").collect())
    want = sorted((r["category"] or "", r["count"]) for r in counts.category_counts(df).collect())
    assert got == want


@pytest.fixture()
def table_of_files(spark, tmp_path):
    """The arrivals as a table that is a folder of files, with another table beside it."""
    df = arrivals(spark)
    df.repartition(3, "pd_id").write.parquet(f"{tmp_path}/incident_reports.parquet")
    df.write.parquet(f"{tmp_path}/incident_reports_old.parquet")
    return df, str(tmp_path)


def test_counts_read_a_table_of_several_files(spark, table_of_files):
    df, folder = table_of_files
    got = catalog.streaming_category_counts(spark, folder).collect()
    assert set(map(tuple, got)) == set(map(tuple, counts.category_counts(df).collect()))
    assert catalog.streaming_stage_reports(spark, folder).count() == df.count()


def test_hourly_windows_read_a_table_of_several_files(spark, table_of_files):
    _, folder = table_of_files
    # The watermark ends a week before the latest report: only windows before it close.
    old = report(601, T0 - dt.timedelta(days=30), date="05/02/2018", time="00:00", pd_district="X")
    more = spark.createDataFrame([old, old], INCIDENT_SCHEMA)
    more.write.mode("append").parquet(f"{folder}/incident_reports.parquet")
    got = catalog.streaming_hourly_district_windows(spark, folder).collect()
    assert [(r["district"], r["num_of_crime"]) for r in got] == [("X", 2)]


def test_late_alerts_read_a_table_of_several_files(spark, table_of_files):
    _, folder = table_of_files
    got = catalog.streaming_late_report_alerts(spark, folder).select("pd_id", "delay_hours")
    assert list(map(tuple, got.collect())) == [(301, 152 * 24.0)]


@pytest.mark.parametrize(
    ("name", "rows_after"),
    [
        ("streaming_hourly_district_windows", 1),
        ("streaming_late_report_alerts", 1),
        ("streaming_category_counts", 1),
        ("streaming_report_dedup", 3),
        ("streaming_stage_reports", 3),
    ],
)
def test_a_feed_without_files_gives_no_rows_and_later_files_count(
    spark, tmp_path, name, rows_after
):
    table = tmp_path / "incident_reports.parquet"
    table.mkdir()
    run = getattr(catalog, name)
    before = run(spark, str(tmp_path))
    assert before.count() == 0
    old = report(601, T0 - dt.timedelta(days=30), date="05/02/2018", time="00:00", pd_district="X")
    late = report(701, T0, date="01/01/2018", time="00:00")
    new = report(801, T0, date="06/01/2018", time="00:00")
    rows = spark.createDataFrame([old, late, new], INCIDENT_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(str(table))
    after = run(spark, str(tmp_path))
    assert after.count() == rows_after and after.dtypes == before.dtypes


def test_dedup_reads_a_table_of_several_files_and_keeps_its_state_on_disk(spark, table_of_files):
    df, folder = table_of_files
    own = spark.conf.get(STATE_STORE_KEY)
    on_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE_KEY, on_heap)
    try:
        got = catalog.streaming_report_dedup(spark, folder)
        assert spark.conf.get(STATE_STORE_KEY) == on_heap
    finally:
        spark.conf.set(STATE_STORE_KEY, own)
    want = earliest_per_key(df, "pd_id", "ingested_at")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    state = Path(catalog.output_folder(spark, "streaming_report_dedup", folder), "checkpoint/state")
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))


def test_dedup_keeps_earliest_copy_across_and_within_batches(spark, landed):
    df, folder = landed
    q = streams.start_report_dedup(stream_of(spark, folder), f"{folder}/t", f"{folder}/c")
    streams.drain(q)
    got = streams.read_first_arrivals(spark, f"{folder}/t")
    want = earliest_per_key(df, "pd_id", "ingested_at")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_restart_with_new_files_neither_loses_nor_repeats(spark, tmp_path):
    df = arrivals(spark)
    folder = str(tmp_path)
    early = df.where(F.col("ingested_at") <= CUTS[0])
    early.coalesce(1).write.parquet(f"{folder}/land/000")
    for start in (streams.start_stage_reports, streams.start_report_dedup):
        streams.drain(start(stream_of(spark, folder), f"{folder}/{start.__name__}", f"{folder}/c-{start.__name__}"))
    rest = df.where(F.col("ingested_at") > CUTS[0])
    rest.coalesce(1).write.parquet(f"{folder}/land/001")
    for start in (streams.start_stage_reports, streams.start_report_dedup):
        # Restarted from saved progress, twice: the second run finds nothing new.
        for _ in range(2):
            streams.drain(start(stream_of(spark, folder), f"{folder}/{start.__name__}", f"{folder}/c-{start.__name__}"))
    staged = read_staged_incidents(spark, f"{folder}/start_stage_reports")
    assert sorted(map(tuple, staged.select(*INCIDENT_COLUMNS).collect())) == sorted(
        map(tuple, df.collect())
    )
    firsts = streams.read_first_arrivals(spark, f"{folder}/start_report_dedup")
    assert firsts.count() == df.select("pd_id").distinct().count() == 5


def test_late_alerts_and_closed_windows(spark, landed):
    df, folder = landed
    streams.drain(streams.start_late_report_alerts(stream_of(spark, folder), f"{folder}/a", f"{folder}/ca"))
    late = {r["pd_id"] for r in spark.read.parquet(f"{folder}/a").collect()}
    assert late == {301}
    streams.drain(
        streams.start_hourly_district_windows(stream_of(spark, folder), f"{folder}/w", f"{folder}/cw")
    )
    windows = spark.read.parquet(f"{folder}/w").collect()
    assert all(r["num_of_crime"] >= 1 for r in windows)
    assert all(
        (r["window_end"] - r["window_start"]) == dt.timedelta(hours=1) for r in windows
    )


@pytest.mark.parametrize("files", [1, 4])
def test_hourly_windows_count_the_same_in_one_file_and_in_many(spark, tmp_path, files):
    folder, day = str(tmp_path), dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)
    arrivals = [  # occurred, minutes until it arrived, district
        ("10:05", 5, "X"),
        ("10:50", 10, "X"),
        ("10:50", 40, "Y"),
        ("14:00", 5, "X"),
        ("16:30", 10, "X"),
        ("10:15", 405, "X"),  # beyond the allowance
        ("18:00", 10, "X"),
        ("23:00", -290, "X"),  # a mistyped time after the arrival
    ]
    rows_ = []
    for k, (time, delay, district) in enumerate(arrivals):
        hour, minute = map(int, time.split(":"))
        arrived = day + dt.timedelta(hours=hour, minutes=minute + delay)
        rows_.append(
            report(100 * k + 1001, arrived, date="06/01/2018", time=time, pd_district=district)
        )
    size = -(-len(rows_) // files)
    for i in range(files):
        part = spark.createDataFrame(rows_[i * size : (i + 1) * size], INCIDENT_SCHEMA)
        part.coalesce(1).write.parquet(f"{folder}/land/{i:03d}")
    streams.drain(
        streams.start_hourly_district_windows(
            stream_of(spark, folder), f"{folder}/w", f"{folder}/cw", lateness="2 hours"
        )
    )
    got = spark.read.parquet(f"{folder}/w").selectExpr("hour(window_start)", "district", "num_of_crime")
    # The watermark ends at 16:00; the windows of 16:00 and 18:00 are still open.
    assert set(map(tuple, got.collect())) == {(10, "X", 2), (10, "Y", 1), (14, "X", 1)}
