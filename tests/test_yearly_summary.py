"""The yearly summary: moved reports, untouched years, stops and reruns."""

import datetime as dt

import pytest

from blotter.plans import yearly_summary
from blotter.schema import INCIDENT_SCHEMA
from rows import report

START = dt.datetime(2019, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


# Made up for the test: report 101 moves from 2015 to 2016 and its arrest is taken back, 201
# is delivered again unchanged, 301 is the only report of 2014 and leaves it.
COPIES = [
    report(101, day(1), date="01/02/2015", pd_district="PARK", category="A", resolution="ARREST, CITED"),
    report(201, day(1), date="05/02/2017", pd_district="PARK", category="A", resolution="NONE"),
    report(301, day(2), date="03/04/2014", pd_district=None, category="B", resolution=None),
    report(401, day(2), date=None, pd_district="PARK", category="B", resolution="ARREST, BOOKED"),
    report(501, day(2), date="", pd_district="PARK", category="B", resolution=None),
    report(101, day(11), date="01/02/2016", pd_district="PARK", category="A", resolution="NONE"),
    report(301, day(12), date="03/04/2015", pd_district=None, category="B", resolution=None),
    report(201, day(21), date="05/02/2017", pd_district="PARK", category="A", resolution="NONE"),
]
FIRST = [
    (None, None, "PARK", "B", 1, 1),
    ("", "", "PARK", "B", 1, 0),
    ("2014", "03", None, "B", 1, 0),
    ("2015", "01", "PARK", "A", 1, 1),
    ("2017", "05", "PARK", "A", 1, 0),
]
SECOND = FIRST[:2] + [
    ("2015", "03", None, "B", 1, 0),
    ("2016", "01", "PARK", "A", 1, 0),
    ("2017", "05", "PARK", "A", 1, 0),
]


@pytest.fixture
def copies(spark):
    return spark.createDataFrame(COPIES, INCIDENT_SCHEMA)


def summary(spark, path, years=None):
    rows = yearly_summary.read_summary(spark, path, years).collect()
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, str(r)))


def test_moved_reports_leave_their_old_year_and_other_years_stay_as_they_are(spark, copies, tmp_path):
    path = str(tmp_path / "summary")
    touched = yearly_summary.refresh_summary(copies, path, day(0), day(10))
    assert touched == ["2014", "2015", "2017", "none"]
    assert summary(spark, path) == FIRST
    before = yearly_summary.valid_versions(spark, path)

    touched = yearly_summary.refresh_summary(copies, path, day(10), day(20))
    assert touched == ["2014", "2015", "2016"]
    assert summary(spark, path) == SECOND
    assert summary(spark, path, ["2014", "2017"]) == SECOND[-1:]
    after = yearly_summary.valid_versions(spark, path)
    assert after["2017"] == before["2017"] and after["2015"] != before["2015"]
    written = {p.parent.name for p in (tmp_path / "summary" / "reports" / f"version={after['2015']}").glob("*/*.parquet")}
    assert written == {"the_year=2015", "the_year=2016"}
    read = yearly_summary._read_years(
        spark, f"{path}/reports", yearly_summary.REPORT_SCHEMA, {"2017": after["2017"]}
    )
    assert "PartitionFilters: [" in read._jdf.queryExecution().toString()


def test_finished_windows_run_again_and_stopped_ones_resume(spark, copies, tmp_path, monkeypatch):
    path = str(tmp_path / "summary")
    limits = [day(0), day(10), day(20), day(30)]
    yearly_summary.refresh_summary(copies, path, *limits[:2])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    # The stop comes after the new versions are written, before they are published.
    monkeypatch.setattr(yearly_summary, "_refreshes", stop)
    with pytest.raises(RuntimeError):
        yearly_summary.refresh_summary(copies, path, *limits[1:3])
    monkeypatch.undo()
    assert summary(spark, path) == FIRST
    yearly_summary.summarize_in_windows(copies, path, limits)
    assert summary(spark, path) == SECOND
    yearly_summary.summarize_in_windows(copies, path, limits)
    assert summary(spark, path) == SECOND


def test_window_limits_do_not_matter(spark, copies, tmp_path):
    for name, limits in {"one": [0, 99], "many": [0, 1, 2, 11, 12, 50, 99]}.items():
        path = str(tmp_path / name)
        yearly_summary.summarize_in_windows(copies, path, [day(n) for n in limits])
        assert summary(spark, path) == SECOND
