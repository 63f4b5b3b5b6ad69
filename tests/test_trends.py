"""Forecasts, time to resolution and trend breaks on small tables made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from blotter import catalog
from blotter.plans import forecast, survival, trend_breaks
from blotter.schema import INCIDENT_SCHEMA, POLICE_DISTRICT_SCHEMA
from rows import report

NOON = dt.datetime(2016, 1, 11, 12)


def test_forecast_beats_last_years_month_and_ignores_the_year_itself(spark, data_root):
    folder = f"{data_root}/sf0.01"
    reports, districts = catalog.incidents(spark, folder), catalog.police_districts(spark, folder)
    found = {(r["district_id"], r["the_month"].month): r
             for r in forecast.district_monthly_forecast(reports, districts).collect()}
    assert len(found) == 12 * districts.where("active").count()
    last = forecast.monthly_district_counts(reports, districts).where("year = 2016").collect()
    last = {(r["district_id"], r["month"]): r["n"] for r in last}
    missed = sum(abs(r["forecast"] - r["num_of_crime"]) for r in found.values())
    assert missed < sum(abs(last.get(k, 0) - r["num_of_crime"]) for k, r in found.items())
    earlier = reports.where("not coalesce(right(date, 4) >= '2017', false)")
    again = forecast.district_monthly_forecast(earlier, districts).collect()
    for row in again:
        same = found[row["district_id"], row["the_month"].month]
        assert row["forecast"] == pytest.approx(same["forecast"]) and row["num_of_crime"] == 0


def test_forecast_without_history_is_zero(spark):
    districts = spark.createDataFrame(
        [(1, "PARK", None, 1, True), (2, "OLD", None, 1, False)], POLICE_DISTRICT_SCHEMA
    )
    rows = [report(1, NOON, date="03/05/2017", pd_district="PARK")]
    found = forecast.district_monthly_forecast(spark.createDataFrame(rows, INCIDENT_SCHEMA), districts)
    assert sorted((r["the_month"].month, r["num_of_crime"], r["forecast"]) for r in found.collect()) == [
        (month, int(month == 3), 0.0) for month in range(1, 13)
    ]


def test_time_to_resolution_matches_a_hand_calculation(spark):
    def copy(pd_id, day, resolution, date="01/01/2016", category="A"):
        return report(pd_id, NOON.replace(day=day), resolution=resolution, date=date, category=category)

    rows = [
        copy(1, 3, "ARREST, BOOKED"),
        copy(2, 3, "none"),
        copy(2, 6, "UNFOUNDED"),
        copy(2, 9, "NONE"),
        copy(3, 3, "LOCATED"),
        copy(4, 2, None),
        copy(5, 21, "NONE", "1/20/2016"),
        copy(6, 8, "LOCATED", "01/09/2016"),
        copy(7, 8, "LOCATED", "13/09/2016"),
        copy(8, 8, "NONE", category=None),
    ]
    # Days watched: 2, 5, 2 (resolved), 20 and 1 (not yet).
    expected = [("A", 2, 4, 2, 0.5), ("A", 5, 2, 1, 0.25)]
    for copies in (rows, rows + rows[:5]):
        found = survival.time_to_resolution(spark.createDataFrame(copies, INCIDENT_SCHEMA))
        assert sorted(map(tuple, found.collect())) == expected


def best_cut(counts, totals, penalty):
    """The best of all cuts, tried one by one."""
    def price(start, stop):
        k, n = sum(counts[start:stop]), sum(totals[start:stop])
        return penalty - 2 * sum(v * math.log(v / n) for v in (k, n - k) if v)

    months = len(counts)
    cuts = (
        (0, *breaks)
        for size in range(months)
        for breaks in itertools.combinations(range(1, months), size)
    )
    return min(
        cuts,
        key=lambda c: (round(sum(map(price, c, (*c[1:], months))), 6), len(c), c),
    )


def test_cuts_match_trying_them_all():
    chance = random.Random(9)
    for _ in range(60):
        totals = [chance.randint(1, 60) for _ in range(chance.randint(1, 9))]
        level = chance.random()
        counts = []
        for total in totals:
            level = chance.random() if chance.random() < 0.3 else level
            counts.append(round(total * level))
        penalty = chance.choice([0.5, 3, 20])
        found = trend_breaks.steady_periods(np.array(counts), np.array(totals), penalty)
        assert tuple(found) == best_cut(counts, totals, penalty)


def test_planted_break_is_found_and_steady_categories_have_none(spark):
    rows, ids = [], itertools.count(1)
    for month in range(1, 13):
        for category, n in (("RISING", 10 if month < 7 else 60), ("REST", 100), ("EVEN", 0)):
            n = n or (110 if month < 7 else 160) // 10
            rows += [report(next(ids), NOON, category=category, date=f"{month}/15/2015") for _ in range(n)]
    rows += rows[:99] + [report(next(ids), NOON, category="REST", date="15/15/2015")]
    found = trend_breaks.category_trend_breaks(spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()
    periods = {}
    for r in sorted(found, key=str):
        periods.setdefault(r["category"], []).append((r["from_month"].month, r["to_month"].month, r["num_of_crime"]))
    assert periods["RISING"] == [(1, 6, 60), (7, 12, 360)]
    assert periods["EVEN"] == [(1, 12, 162)]
