"""Near repeats, hotspots and the patrol plan on small tables made up for the tests."""

import datetime as dt
import itertools
import math
import random

import pytest

from blotter.functions.keys import flag_set
from blotter.plans import hotspots, near_repeats, patrol
from blotter.schema import INCIDENT_SCHEMA, POLICE_DISTRICT_SCHEMA
from duck_sql import compare, duck_connection
from rows import report

NOON = dt.datetime(2019, 1, 1, 12)


def place(pd_id, x, y, arrived=NOON, **values):
    return report(pd_id, arrived, x=str(x), y=str(y), **values)


def test_near_repeats_match_all_pairs(spark):
    chance = random.Random(6)
    spots = [(-122.4 + chance.uniform(0, 0.01), 37.99 + chance.uniform(0, 0.01)) for _ in range(25)]
    events = [(*chance.choice(spots), chance.randrange(17000, 17060)) for _ in range(300)]
    pairs = {}
    for (x, y, day), (u, v, other) in itertools.combinations(events, 2):
        a, b = math.radians(y), math.radians(v)
        half = math.sin((b - a) / 2) ** 2
        half += math.cos(a) * math.cos(b) * math.sin(math.radians(u - x) / 2) ** 2
        key = math.ceil(2 * 6371000 * math.asin(math.sqrt(half)) / 100), abs(day - other) // 7
        pairs[key] = pairs.get(key, 0) + 1
    frame = spark.createDataFrame(events, "lon double, lat double, day int")
    found = near_repeats.near_repeats(frame).collect()
    assert len(found) == 20
    total = sum(pairs.values())
    for ring, week, n, expected in found:
        assert n == pairs.get((ring, week), 0)
        same_ring = sum(v for (r, _), v in pairs.items() if r == ring)
        same_week = sum(v for (_, w), v in pairs.items() if w == week)
        assert expected == pytest.approx(same_ring * same_week / total)


def test_near_repeats_without_pairs_expect_nothing(spark):
    frame = spark.createDataFrame([(-122.4, 37.7, 17000)], "lon double, lat double, day int")
    assert {tuple(r)[2:] for r in near_repeats.near_repeats(frame).collect()} == {(0, None)}


def test_burglaries_count_once_per_incident_by_their_latest_copy(spark):
    later = NOON + dt.timedelta(days=1)
    rows = [
        place(102, -122.4, 37.7, category="BURGLARY", date="1/2/2016"),
        place(101, -122.41, 37.71, category="BURGLARY", date="01/02/2016"),
        place(201, -122.4, 37.7, category="BURGLARY", date="01/02/2016"),
        place(201, -122.4, 37.7, later, category="FRAUD", date="01/02/2016"),
        place(301, -120.5, 90.0, category="BURGLARY", date="01/02/2016"),
        place(401, -122.4, 37.7, category="BURGLARY", date="02/30/2016"),
    ]
    events = near_repeats.burglary_events(spark.createDataFrame(rows, INCIDENT_SCHEMA))
    assert [tuple(r) for r in events.collect()] == [(-122.41, 37.71, 16802)]


def cells(spark, counts):
    """Reports in the middle of grid cells, as many as given for each cell."""
    rows, ids = [], itertools.count(1)
    for (x, y), n in counts.items():
        rows += [place(next(ids), (x + 0.5) / 500, (y + 0.5) / 500) for _ in range(n)]
    return spark.createDataFrame(rows + rows[:50], INCIDENT_SCHEMA)


def test_planted_cluster_is_hot_and_random_points_are_not(spark):
    chance = random.Random(1)
    grid = {(x, y): chance.randint(1, 4) for x in range(-61220, -61200) for y in range(18860, 18880)}
    assert not hotspots.significant_hotspots(cells(spark, grid)).where("is_hot").count()
    middle = {(x, y) for x in range(-61212, -61209) for y in range(18869, 18872)}
    planted = hotspots.significant_hotspots(cells(spark, grid | dict.fromkeys(middle, 20)))
    hot = {(r["cell_x"], r["cell_y"]) for r in planted.where("is_hot").collect()}
    assert middle <= hot
    assert all(abs(x + 61211) <= 3 and abs(y - 18870) <= 3 for x, y in hot)


def test_equal_cells_and_tiny_cities_have_no_hotspots(spark):
    for counts in ({(-61200, 18860): 3, (-61190, 18860): 3}, {(-61200, 18860): 1, (-61199, 18860): 9}):
        found = hotspots.significant_hotspots(cells(spark, counts)).collect()
        assert [(r["z"], r["is_hot"]) for r in found] == [(None, False)] * 2


def test_hotspot_values_match_sql(spark, odd_dir):
    from blotter import catalog

    found = catalog.significant_hotspots(spark, odd_dir).drop("is_hot")
    assert compare(found, duck_connection(odd_dir), hotspots.HOTSPOT_Z_SQL) == []


def test_patrol_hours_give_the_greatest_worth(spark):
    districts = spark.createDataFrame(
        [(1, "A", None, 1, True), (2, "B", None, 1, True), (3, "C", None, 1, False)],
        POLICE_DISTRICT_SCHEMA,
    )
    times = {("A", "9:05"): 4, ("A", "10:00"): 2, ("B", "09:59"): 4, ("B", "24:00"): 9, ("C", "09:00"): 9}
    rows = [
        report(k, NOON, pd_district=district, time=time)
        for k, (district, time) in enumerate(k for k, n in times.items() for _ in range(n))
    ]
    reports = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    slots = {(1, 9): 4, (1, 10): 2, (2, 9): 4}

    def worth(hours):
        return sum(n / k for (n, h) in zip(slots.values(), hours, strict=True) for k in range(1, h + 1))

    for budget in (1, 2, 5, 6):
        plan = patrol.patrol_hours_plan(reports, districts, budget).collect()
        assert len(plan) == 48
        given = {(r["district_id"], r["the_hour"]): r["patrol_hours"] for r in plan}
        best = max(
            (h for h in itertools.product(range(budget + 1), repeat=3) if sum(h) == budget),
            key=lambda h: (round(worth(h), 9), h),
        )
        assert tuple(given[slot] for slot in slots) == best
        assert sum(given.values()) == budget
    nothing = patrol.patrol_hours_plan(reports.where("false"), districts)
    assert nothing.where("patrol_hours > 0 or num_of_crime > 0").count() == 0


def test_zone_flags_ignore_all_surrounding_white_space(spark):
    texts = ["1", " 1", "\t1", "\n1", "1\n", "1.0\r\n", "1\n1", "1.9", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "flag string")
    assert [r[0] for r in frame.select(flag_set("flag")).collect()] == [True] * 6 + [False] * 4
