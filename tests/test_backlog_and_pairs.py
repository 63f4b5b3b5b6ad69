"""The monthly backlog and the category pairs, on hand-built reports."""

import datetime as dt

import pytest

from blotter.plans.counts import category_pairs_in_incidents
from blotter.plans.resolutions import unresolved_backlog_by_month
from blotter.schema import INCIDENT_SCHEMA
from rows import report


def day(month, number):
    return dt.datetime(2018, month, number, tzinfo=dt.timezone.utc)


def test_backlog_shows_each_month_as_it_was_known_then(spark):
    # Made up for the test: no report arrives in March.
    rows = [
        report(101, day(1, 5), resolution="NONE"),
        report(101, day(1, 5), resolution="NONE"),
        report(201, day(1, 31), resolution=None),
        report(101, day(2, 1), resolution="ARREST, BOOKED"),
        report(301, day(2, 2), resolution="ARREST, BOOKED"),
        report(301, day(2, 3), resolution="NONE"),
        report(201, day(4, 1), resolution="NONE"),
        report(401, day(4, 30), resolution="none"),
    ]
    got = unresolved_backlog_by_month(spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2018, 1, 1), 2, 1, 0.5),
        (dt.date(2018, 2, 1), 3, 1, pytest.approx(1 / 3)),
        (dt.date(2018, 3, 1), 3, 1, pytest.approx(1 / 3)),
        (dt.date(2018, 4, 1), 4, 2, 0.5),
    ]


def test_pairs_count_incidents_once(spark):
    held = {1: ["B", "A", "A", None], 2: ["A", "B", "a"], 3: ["A"], 4: [None], 5: ["C"]}
    rows = [
        report(100 * number + k, day(1, 1), incident_num=number, category=category)
        for number, categories in held.items()
        for k, category in enumerate(categories)
    ]
    got = category_pairs_in_incidents(spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()
    assert {tuple(r)[:5]: r["lift"] for r in got} == {
        ("A", "B", 2, 3, 2): pytest.approx(2 * 4 / (3 * 2)),
        ("A", "a", 1, 3, 1): pytest.approx(1 * 4 / (3 * 1)),
        ("B", "a", 1, 2, 1): pytest.approx(1 * 4 / (2 * 1)),
    }


def test_no_reports_give_no_rows(spark):
    empty = spark.createDataFrame([], INCIDENT_SCHEMA)
    assert unresolved_backlog_by_month(empty).count() == 0
    assert category_pairs_in_incidents(empty).count() == 0
