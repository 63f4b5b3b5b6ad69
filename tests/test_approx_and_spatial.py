"""Approximate and iterative analyses checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import approx, spatial, temporal


@pytest.fixture(scope="module")
def reports(spark, data_root):
    return catalog.incidents(spark, f"{data_root}/odd").cache()


def test_distinct_addresses_within_five_percent(reports):
    est = {r["district"]: r for r in approx.approx_distinct_addresses_by_district(reports).collect()}
    exact = reports.groupBy(F.col("pd_district").alias("district")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("address").alias("d")
    )
    for r in exact.collect():
        got = est[r["district"]]
        assert got["reports"] == r["n"]
        assert abs(got["approx_addresses"] - r["d"]) <= 0.05 * r["d"]


def test_delay_quantiles_rank_error(reports):
    delays = temporal.with_delay(reports).toPandas()
    for r in approx.approx_report_delay_quantiles(reports).collect():
        values = sorted(delays.loc[delays.the_year == r["the_year"], "delay_hours"])
        n = len(values)
        assert r["reports"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            target = q * n
            assert below - 0.01 * n <= target <= at_most + 0.01 * n + 1


def test_top_addresses_are_exact_heavy_hitters(reports):
    got = {r["address"]: r["approx_count"] for r in approx.approx_top_addresses(reports).collect()}
    with_address = reports.where(F.col("address").isNotNull())
    n = with_address.count()
    exact = {r["address"]: r["count"] for r in with_address.groupBy("address").count().collect()}
    heavy = {a for a, c in exact.items() if c >= 0.01 * n}
    assert heavy <= set(got)
    for a, c in got.items():
        assert c >= 0.005 * n and abs(c - exact[a]) <= 0.001 * n


def test_hotspots_are_a_fixed_point(reports):
    result = spatial.hotspot_clusters(reports, k=8).collect()
    assert [r["cluster_id"] for r in result] == list(range(8))
    assert all(r["rows"] > 0 for r in result)
    points = spatial.city_points(reports).toPandas()
    assert sum(r["rows"] for r in result) == len(points)
    centers = [(r["center_x"], r["center_y"]) for r in result]

    def nearest(x, y):
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centers]
        return d.index(min(d))

    points["c"] = [nearest(x, y) for x, y in zip(points.px, points.py)]
    for r in result:
        members = points[points.c == r["cluster_id"]]
        assert len(members) == r["rows"]
        assert math.isclose(members.px.mean(), r["center_x"], abs_tol=1e-6)
        assert math.isclose(members.py.mean(), r["center_y"], abs_tol=1e-6)
