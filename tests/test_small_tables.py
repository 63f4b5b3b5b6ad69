"""Counting analyses on one small table made up for the tests, checked by hand."""

import datetime as dt

import pytest

from blotter.plans import counts, districts, quality, resolutions, spatial, temporal, zones
from blotter.schema import INCIDENT_SCHEMA
from rows import report

FIRST, LATER = dt.datetime(2016, 6, 1, 12), dt.datetime(2016, 6, 2, 12)

FIELDS = ("pd_id", "category", "date", "time", "pd_district", "resolution", "address", "zone_a", "ingested_at")
# Report 1 is delivered again with another outcome; report 2 arrives twice, unchanged.
ROWS = [
    (1, "THEFT", "05/31/2016", "12:00", "PARK", "NONE", "1 A ST", "1", FIRST),
    (1, "THEFT", "05/31/2016", "12:00", "PARK", "ARREST, BOOKED", "1 A ST", "1", LATER),
    (2, "THEFT", "12/15/2015", "18:30", "PARK", "NONE", "1 A ST", None, FIRST),
    (2, "THEFT", "12/15/2015", "18:30", "PARK", "NONE", "1 A ST", None, FIRST),
    (3, "FRAUD", "12/15/2016", "18:45", "PARK", "ARREST, CITED", "2 B ST", "\t1", FIRST),
    (4, "FRAUD", "12/15/2016", "18:59", "SOUTHERN", "NONE", "3 C ST", "0", FIRST),
    (5, None, "13/45/2016", "25:10", "NA", None, None, "x", FIRST),
]


@pytest.fixture(scope="module")
def reports(spark):
    rows = []
    for values in ROWS:
        named = dict(zip(FIELDS, values, strict=True))
        rows.append(report(named.pop("pd_id"), named.pop("ingested_at"), **named, x="-122.405", y="37.775"))
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def found(frame, *columns):
    return {tuple(row[c] for c in columns) for row in frame.collect()}


def test_categories_by_year(reports):
    ranks = found(counts.category_rank_by_year(reports), "the_year", "category", "the_rank")
    assert {("2015", "THEFT", 1), ("2016", "FRAUD", 1), ("2016", "THEFT", 2), ("2016", None, 3)} == ranks
    change = counts.year_over_year_category_change(reports)
    assert ("THEFT", "2016", 2, 0) in {
        (r["category"], r["the_year"], r["num_of_crime"], r["change"]) for r in change.collect()
    }
    shares = found(counts.category_share_by_district(reports), "district", "category", "num_of_crime")
    assert shares == {("PARK", "THEFT", 4), ("PARK", "FRAUD", 1), ("SOUTHERN", "FRAUD", 1), ("NA", None, 1)}


def test_months(reports):
    months = found(temporal.monthly_counts(reports), "the_year_month", "num_of_crime")
    assert months == {("2015-12", 2), ("2016-05", 2), ("2016-12", 2), ("2016-13", 1)}
    single = found(temporal.monthly_counts_deduplicated(reports), "the_year_month", "num_of_crime")
    assert single == {("2015-12", 1), ("2016-05", 1), ("2016-12", 2), ("2016-13", 1)}
    by_district = temporal.district_month_counts(reports)
    assert ("PARK", 2) in {
        (r["district"], r["num_of_crime"]) for r in by_district.where("the_year = '2015'").collect()
    }


def test_hours(reports):
    by_date = temporal.hourly_counts_by_date(reports, ["12/15/2015", "12/15/2016"])
    assert sorted(r["num_of_crime"] for r in by_date.collect()) == [2, 2]
    by_category = temporal.hourly_category_counts(reports, ["12/15/2015", "12/15/2016"])
    assert found(by_category, "the_hour", "category", "num_of_crime") == {("18", "THEFT", 2), ("18", "FRAUD", 2)}
    in_park = districts.district_hour_category_counts(reports, ["PARK"])
    assert found(in_park, "the_hour", "category", "num_of_crime") == {
        ("12", "THEFT", 2), ("18", "THEFT", 2), ("18", "FRAUD", 1)
    }


def test_outcomes_and_addresses(reports):
    rates = districts.arrest_rate_by_district_year(reports)
    values = {tuple(r)[:2]: tuple(r)[2:] for r in rates.collect()}
    assert values["PARK", "2016"][-1] == pytest.approx(2 / 3)
    assert values["PARK", "2015"][-1] == 0
    changed = resolutions.resolution_changes(reports).collect()
    assert [r["pd_id"] for r in changed] == [1]
    spots = districts.address_hotspots(reports)
    assert ("PARK", "1 A ST", 4) in found(spots, "district", "address", "num_of_crime")


def test_latest_copy_wins(reports):
    latest = {r["pd_id"]: r for r in quality.latest_incident_reports(reports).collect()}
    assert len(latest) == 5
    assert (latest[1]["resolution"], latest[1]["ingested_at"]) == ("ARREST, BOOKED", LATER)


def test_zone_and_grid(reports):
    inside = found(zones.zone_year_category_counts(reports), "the_year", "category", "num_of_crime")
    assert inside == {("2016", "THEFT", 2), ("2016", "FRAUD", 1)}
    grid = spatial.coordinate_grid_counts(reports).collect()
    assert [r["num_of_crime"] for r in grid] == [7]


def test_invalid_reports_are_listed_with_every_reason(reports):
    bad = quality.quarantine_invalid_reports(reports).collect()
    assert [(r["pd_id"], r["reasons"]) for r in bad] == [
        (5, ["bad_date", "bad_time", "no_category", "no_district"])
    ]
