"""Report history, filled-in places, grades and period totals on rows made up for the tests."""

import datetime as dt
import itertools

import pytest

from blotter.plans import comparison, history, locations
from blotter.schema import INCIDENT_SCHEMA, POLICE_DISTRICT_SCHEMA
from rows import report


def day(n):
    return dt.datetime(2019, 1, 1) + dt.timedelta(days=n)


def table(spark, rows):
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


# Report 1 changes, repeats, changes back and is delivered again unchanged.
COPIES = [
    report(1, day(1), resolution="NONE"),
    report(1, day(2), resolution="ARREST, CITED"),
    report(1, day(2), resolution="ARREST, CITED"),
    report(1, day(5), resolution="ARREST, CITED"),
    report(1, day(8), resolution="NONE"),
    report(1, day(9), resolution="NONE"),
    report(2, day(4), resolution=None),
    report(2, day(9), resolution=None),
]
STATES = [
    (1, day(1), day(2), "NONE"),
    (1, day(2), day(8), "ARREST, CITED"),
    (1, day(8), None, "NONE"),
    (2, day(4), None, None),
]


@pytest.mark.parametrize("limits", [[0, 99], [0, 2, 4, 8, 99], [0, 1, 5, 6, 7, 9, 10]])
def test_states_do_not_depend_on_windows_or_reruns(spark, tmp_path, limits):
    copies, path = table(spark, COPIES), str(tmp_path / "states")
    limits = [day(n) for n in limits]
    for _ in range(2):
        found = history.keep_history(copies, path, limits)
        rows = found.select("pd_id", "valid_from", "valid_to", "resolution").collect()
        assert sorted(map(tuple, rows), key=lambda r: r[:2]) == STATES
    history.add_window(copies, path, *limits[:2])
    assert history.read_history(spark, path).count() == len(STATES)


def test_a_window_does_not_depend_on_those_stored_before(spark, tmp_path):
    path, late = str(tmp_path / "states"), report(3, day(3), resolution="NONE")
    later = [report(3, day(8), resolution="NONE"), report(3, day(9), resolution=None)]
    history.keep_history(table(spark, later), path, [day(0), day(5), day(10)])
    # A copy turns up for the first window, which runs again; the second one does not.
    history.add_window(table(spark, [late, *later]), path, day(0), day(5))
    rows = history.read_history(spark, path).select("valid_from", "valid_to", "resolution")
    assert set(map(tuple, rows.collect())) == {(day(3), day(9), "NONE"), (day(9), None, None)}


def test_missing_places_come_from_the_same_address(spark):
    ids = itertools.count(1)

    def at(address, x, district):
        return report(next(ids), day(1), address=address, x=x, y="37.7", pd_district=district)

    rows = [
        at("A", "-122.5", "PARK"), at("A", "-122.4", "park "), at("A", "-122.4", "OLD"),
        at("A", None, "NA"), at("A", "-120.5", None),
        at("B", "-122.3", None), at("B", "-122.2", None), at("B", "x", None),
        at(None, "-122.1", "PARK"), at(None, None, None), at("C", None, None),
    ]
    districts = spark.createDataFrame(
        [(5, "PARK", None, 1, True), (7, "Old", None, None, False)], POLICE_DISTRICT_SCHEMA
    )
    found = {r[0]: tuple(r)[1:] for r in locations.repair_locations(table(spark, rows), districts).collect()}
    assert found[1] == (-122.5, 37.7, "stored", 5, "stored")
    assert found[4] == found[5] == (-122.4, 37.7, "address", 5, "address")
    assert found[8] == (-122.3, 37.7, "address", None, None)
    assert found[10] == found[11] == (None, None, None, None, None)
    assert len(found) == len(rows)


def test_grades_rank_cells_and_hours(spark):
    hours = ["9:05"] * 3 + ["09:30", "10:00", "25:00", None]
    rows = [report(k, day(1), x="-122.405", y="37.775", time=t) for k, t in enumerate(hours)]
    rows += rows[:2] + [report(99, day(1), x="-122.505", y="37.775", time="10:59")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in locations.safety_grades(table(spark, rows)).collect()}
    assert len(found) == 48
    # 45 of 48 rows have no offense, two have one and one has four.
    assert found[-12241, 3777, 9] == (4, 5) and found[-12241, 3777, 10] == (1, 5)
    assert found[-12251, 3777, 10] == (1, 5) and found[-12251, 3777, 9] == (0, 1)


def test_totals_hold_unknown_labels_without_rows_of_their_own(spark):
    dates = {"5/15/2018": "PARK", "04/18/2018": " park", "04/17/2018": "NA", "05/16/2017": "PARK",
             "05/15/2017": None, "12/31/2016": "PARK", "05/16/2018": "PARK"}
    rows = [report(k, day(1), date=d, pd_district=p, category="Theft") for k, (d, p) in enumerate(dates.items())]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in comparison.period_comparison(table(spark, rows)).collect()}
    park, city = (2, 0, 1, 2, 0), (2, 1, 2, 3, 1)
    assert found == {
        ("PARK", "THEFT"): park, ("PARK", None): park, (None, "THEFT"): city, (None, None): city,
    }
    assert comparison.periods(dt.date(2020, 2, 29))["last_year_to_date"][1] == dt.date(2019, 2, 28)
