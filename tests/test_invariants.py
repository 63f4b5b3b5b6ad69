"""Laws the analyses must keep on real tables (odd rows included)."""

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import counts, districts, quality, resolutions, temporal, zones


@pytest.fixture(scope="module")
def reports(spark, odd_dir):
    return catalog.incidents(spark, odd_dir).cache()


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_sum_to_row_count(reports):
    n = reports.count()
    assert total(counts.category_counts(reports), "count") == n
    assert total(counts.district_counts(reports), "num_of_crime") == n
    assert total(counts.yearly_category_counts(reports), "num_of_crime") == n
    assert total(temporal.hourly_counts_all_dates(reports), "num_of_crime") == n
    assert total(temporal.district_hourly_counts(reports), "num_of_crime") == n


def test_shares_sum_to_one(reports):
    by_category = (
        resolutions.resolution_shares(reports)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("pct").alias("s"))
    )
    assert all(abs(r["s"] - 1) < 1e-9 for r in by_category.collect())
    by_year = counts.district_yearly_counts(reports).groupBy("the_year").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in by_year.collect())


def test_zone_totals_reconcile(reports):
    zone_rows = zones.zone_incidents(reports).count()
    assert total(zones.zone_yearly_totals(reports), "num_of_crime") == zone_rows
    assert total(zones.zone_share_of_city_by_year(reports), "zone_total") == zone_rows


def test_latest_copy_per_report_and_offense_distribution(reports):
    ids = reports.select("pd_id").distinct().count()
    assert quality.latest_incident_reports(reports).count() == ids
    dist = counts.offenses_per_incident(reports).collect()
    assert sum(r["offenses"] * r["incidents"] for r in dist) == ids


def test_peak_hour_is_a_maximum(reports):
    peaks = {r["district"]: r for r in districts.district_hour_peak(reports).collect()}
    hourly = temporal.district_hourly_counts(reports).where(F.col("the_hour").isNotNull())
    for r in hourly.collect():
        assert r["num_of_crime"] <= peaks[r["district"]]["peak_count"]
