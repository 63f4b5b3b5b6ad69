"""The curated table and the arrest model on small tables made up for the tests."""

import datetime as dt
import math

import pytest

from blotter import catalog
from blotter.plans import arrest_model, curation
from blotter.schema import INCIDENT_SCHEMA, POLICE_DISTRICT_SCHEMA
from rows import report

NOON = dt.datetime(2019, 1, 1, 12)
LATER = NOON + dt.timedelta(hours=1)


def test_reports_are_normalised_or_set_aside_with_a_reason(spark, tmp_path):
    good = {"date": "3/9/2016", "time": "9:05", "category": "\tstraße \n"}
    rows = [
        report(101, NOON, **good, pd_district="OLD", x="-122.4", y="37.7"),
        report(101, LATER, **good, pd_district=" Park\t", resolution=" ", x=" -122.4", y="37.7\n", zone_b="1.0\n"),
        report(201, NOON, **good, pd_district="NA", resolution="None", x="-122.4", y="90.0"),
        report(301, NOON, date="02/30/2016", time="10:00", category="A", descript="kept"),
        report(401, NOON, date="02/03/2016", time="25:10", category=" \n"),
        report(401, NOON, date="02/03/2016", time="25:10", category=" \n"),
    ]
    districts = spark.createDataFrame(
        [(9, "PARK", None, 1, True), (4, "park ", None, None, False)], POLICE_DISTRICT_SCHEMA
    )
    reports, out = spark.createDataFrame(rows, INCIDENT_SCHEMA), str(tmp_path)
    for _ in range(2):
        found = curation.curate_incidents(reports, districts, f"{out}/curated", f"{out}/bad")
        at = dt.datetime(2016, 3, 9, 9, 5)
        assert sorted(map(tuple, found.collect())) == [
            (101, 1, "STRASSE", None, 4, at, -122.4, 37.7, True),
            (201, 2, "STRASSE", "NONE", None, at, None, None, False),
        ]
        bad = spark.read.parquet(f"{out}/bad").orderBy("pd_id").collect()
        assert [(r["pd_id"], r["reason"]) for r in bad] == [(301, "no_time"), (401, "no_category,no_time")]
        assert bad[0]["descript"] == "kept" and bad[0]["date"] == "02/30/2016"


def test_arrest_scores_beat_the_constant_rate_without_the_scored_outcomes(spark, data_root, tmp_path):
    reports = catalog.incidents(spark, f"{data_root}/sf0.01")
    scores = arrest_model.predict_arrests(reports, f"{tmp_path}/a")
    found = {r["pd_id"]: r["arrest_probability"] for r in scores.collect()}
    scored = arrest_model.arrest_inputs(reports).where("the_year in ('2017', '2018')").collect()
    assert set(found) == {r["pd_id"] for r in scored} and all(0 < p < 1 for p in found.values())
    metrics = spark.read.parquet(f"{tmp_path}/a/metrics").first()
    known = [(found[r["pd_id"]], r["arrest"]) for r in scored if r["arrest"] is not None]
    loss = -sum(math.log(p if arrest else 1 - p) for p, arrest in known) / len(known)
    assert metrics["log_loss"] == pytest.approx(loss)
    assert loss < 0.8 * metrics["constant_log_loss"]
    hidden = reports.selectExpr(
        "* except (resolution)", "if(right(date, 4) in ('2017', '2018'), null, resolution) resolution"
    )
    again = arrest_model.predict_arrests(hidden, f"{tmp_path}/b").collect()
    assert all(r["arrest_probability"] == pytest.approx(found[r["pd_id"]], abs=1e-6) for r in again)


def test_arrests_without_anything_to_learn_from_get_one_score(spark, tmp_path):
    rows = [report(1, NOON, date="01/01/2017", category="A", resolution="NONE")]
    scores = arrest_model.predict_arrests(spark.createDataFrame(rows, INCIDENT_SCHEMA), str(tmp_path))
    assert [tuple(r) for r in scores.collect()] == [(1, 0.5)]
