"""Hand-built edge cases: NULL groups, ties, half-way means, malformed flags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import calendar, counts, districts, resolutions, temporal, zones
from rows import edge_reports


@pytest.fixture(scope="module")
def edge(spark):
    return edge_reports(spark).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_category_counts_keep_null_group_and_order(edge):
    rows = [tuple(r) for r in counts.category_counts(edge).collect()]
    assert rows == [("LARCENY/THEFT", 8), ("ASSAULT", 3), (None, 1)]


def test_unknown_district_and_null_are_dropped_together(edge):
    assert counts.district_counts(edge).count() == 6
    known = counts.known_district_counts(edge)
    assert known.count() == 4
    assert set(as_dict(known, "district", "num_of_crime")) == {
        "SOUTHERN",
        "MISSION",
        "NORTHERN",
        "PARK",
    }


def test_monthly_average_divides_by_years_present_and_rounds_half_up(edge):
    got = as_dict(temporal.monthly_average(edge), "the_month", "avg_crime")
    assert got == {"01": 2.0, "02": 1.0, "03": 1.0, "1/": 1.0, "12": 3.0}


def test_hourly_totals_are_not_zero_filled(edge):
    got = as_dict(temporal.hourly_totals(edge), "the_hour", "num_of_crime")
    assert got == {"00": 1, "12": 2, "18": 2}


def test_top_districts_ties_and_order(edge):
    rows = [tuple(r) for r in counts.top_districts(edge).collect()]
    assert rows == [("SOUTHERN", 4), ("MISSION", 3), ("PARK", 2)]


def test_resolution_shares_null_category_has_no_total(edge):
    shares = resolutions.resolution_shares(edge)
    assert shares.count() == 8
    null_row = shares.where(F.col("category").isNull()).collect()
    assert len(null_row) == 1
    assert null_row[0]["count_num"] == 1
    assert null_row[0]["count_total"] is None and null_row[0]["pct"] is None


def test_top_resolutions_rank_with_label_tiebreak(edge):
    top = resolutions.top_resolutions(edge)
    assert top.count() == 7

    def ranking(cat):
        rows = top.where(F.col("category") == cat).orderBy("the_rank").collect()
        return [r["resolution"] for r in rows]

    assert ranking("ASSAULT") == ["ARREST, BOOKED", "ARREST, CITED", None]
    assert ranking("LARCENY/THEFT") == ["NONE", "OTHER_A", "OTHER_B"]


def test_arrest_leaders_with_and_without_top_three_cut(edge):
    cut = [tuple(r) for r in resolutions.top_arrest_categories(edge).collect()]
    assert cut == [("ASSAULT", pytest.approx(2 / 3))]
    every = [tuple(r) for r in resolutions.top_arrest_categories(edge, within_top=None).collect()]
    assert every == [("ASSAULT", pytest.approx(2 / 3)), ("LARCENY/THEFT", pytest.approx(0.125))]


def test_unresolved_leaders_put_null_share_last(edge):
    rows = [tuple(r) for r in resolutions.top_unresolved_categories(edge).collect()]
    assert rows == [("LARCENY/THEFT", pytest.approx(0.375)), (None, None)]


def test_zone_flags_never_raise_and_match_numbers_equal_to_one(edge):
    ids = sorted(r["incident_num"] for r in zones.zone_incidents(edge).collect())
    assert ids == [1, 2, 3, 9, 12]


def test_zone_yearly_totals_reaggregate(edge):
    got = as_dict(zones.zone_yearly_totals(edge), "the_year", "num_of_crime")
    assert got == {"2015": 2, "2016": 3}
    assert sum(got.values()) == zones.zone_incidents(edge).count()


def test_district_profile_only_reads_one_district(edge):
    prof = districts.district_profile(edge, "MISSION", k=5).collect()
    assert {r["district"] for r in prof} == {"MISSION"}
    assert [r["the_rank"] for r in prof if r["the_hour"] == "18"] == [1]


def test_with_datetime_parts_unit_cases(spark):
    from rows import report

    stamps = ["01/02/16 09:05", "03/13/16 02:30", "01/02/99 00:00", "13/45/16 09:05", None]
    base = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame(
        [report(100 + i, base, occurred_on=s) for i, s in enumerate(stamps)],
        edge_reports(spark).schema,
    )
    got = {
        r["occurred_on"]: (r["occurred_date"], r["occurred_hour"], r["occurred_weekday"])
        for r in calendar.with_datetime_parts(df).collect()
    }
    assert got["01/02/16 09:05"] == (dt.date(2016, 1, 2), 9, "Saturday")
    assert got["03/13/16 02:30"] == (dt.date(2016, 3, 13), 2, "Sunday")
    assert got["01/02/99 00:00"] == (dt.date(2099, 1, 2), 0, "Friday")
    assert got["13/45/16 09:05"] == (None, None, None)
    assert got[None] == (None, None, None)


def test_date_recipes_strict_and_loose(spark):
    from rows import report

    dates = ["1/2/2016", "01/02/2016", "02/30/2015", "12/15/15", "2016-03-01", "", None]
    base = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame(
        [report(100 + i, base, date=d) for i, d in enumerate(dates)], edge_reports(spark).schema
    )
    loose = {r["date"]: r["month_year"] for r in calendar.with_month_label(df).collect()}
    assert loose["1/2/2016"] == "2016/01" and loose["01/02/2016"] == "2016/01"
    assert loose["02/30/2015"] is None and loose["12/15/15"] is None and loose["2016-03-01"] is None
    strict = {r["date"]: r["the_month"] for r in calendar.with_typed_year_month(df).collect()}
    assert strict["01/02/2016"] == 1 and strict["1/2/2016"] is None
    sliced = {
        r["date"]: (r["the_year"], r["the_month"])
        for r in calendar.with_sliced_year_month(df).collect()
    }
    assert sliced["1/2/2016"] == ("16", "1/") and sliced[""] == ("", "")


def test_zero_fill_and_unknown_label_audit(spark):
    from rows import report

    from blotter.schema import POLICE_DISTRICT_SCHEMA

    # Made-up reference list: two active districts and a retired one.
    listed = spark.createDataFrame(
        [(1, "SOUTHERN", "A", 9, True), (2, "QUIET", "B", 3, True), (3, "OLDTOWN", None, None, False)],
        POLICE_DISTRICT_SCHEMA,
    )
    base = dt.datetime(2020, 1, 1)
    labels = ["SOUTHERN", "SOUTHERN", " SOUTHERN", "Southern", "OLDTOWN", "NA", None]
    reports = spark.createDataFrame(
        [report(100 * (i + 1) + 1, base, pd_district=d) for i, d in enumerate(labels)],
        edge_reports(spark).schema,
    )
    filled = [tuple(r) for r in counts.district_counts_with_zero_fill(reports, listed).collect()]
    assert filled == [(1, "SOUTHERN", 2), (2, "QUIET", 0)]
    audit = {r["label"]: r["num_of_crime"] for r in counts.unknown_label_audit(reports, listed).collect()}
    assert audit == {" SOUTHERN": 1, "Southern": 1, "OLDTOWN": 1, "NA": 1, None: 1}


def test_preview_is_ordered_and_bounded(edge):
    from blotter.sources.sinks import preview_incidents

    rows = preview_incidents(edge, n=20).collect()
    assert len(rows) == 12
    assert [r["pd_id"] for r in rows] == sorted(r["pd_id"] for r in rows)
    assert [r["pd_id"] for r in preview_incidents(edge, n=3).collect()] == [101, 201, 301]


def test_resolution_shares_of_hand_built_rows(spark):
    from blotter.plans.resolutions import resolution_shares

    got = {(r["category"], r["resolution"]): r["pct"] for r in resolution_shares(edge_reports(spark)).collect()}
    assert got[("LARCENY/THEFT", "NONE")] == 3 / 8
    assert got[("ASSAULT", None)] == 1 / 3
    assert got[(None, "NONE")] is None


def test_busiest_days_join_spellings_of_a_date(spark):
    from blotter.plans.temporal import busiest_days

    dates = [("1/2/2016",), ("01/02/2016",), ("01/03/2016",), ("02/30/2016",), (None,)]
    got = busiest_days(spark.createDataFrame(dates, "date string"), k=1).collect()
    assert [(str(r["date"]), r["num_of_crime"], r["mean_per_day"]) for r in got] == [("2016-01-02", 2, 1.5)]


def test_times_with_a_line_break_are_not_valid(spark):
    from blotter.functions.dates import two_digit_year_stamp, valid_time

    table = spark.createDataFrame([("09:05\n", "01/02/16 09:05\n")], "t string, s string")
    assert tuple(table.select(valid_time("t"), two_digit_year_stamp("s")).first()) == (False, None)


def test_an_emptied_hotspot_gets_the_farthest_location(spark):
    from blotter.plans.spatial import _refill

    points = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (5.0, 0.0)], "px double, py double")
    assert _refill(points, [(0.5, 0.0)], 2) == [(0.5, 0.0), (5.0, 0.0)]
