"""Physical plans: one scan, pruned columns, pushed filters, no Python."""

import re

import pytest

from blotter import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    [
        "category_counts",
        "top_categories_by_hour",
        "district_profile",
        "resolution_shares",
        "top_resolutions",
        "top_arrest_categories",
        "zone_year_category_counts",
        "district_yearly_counts",
        "latest_incident_reports",
        "report_delay_by_year",
        "year_over_year_category_change",
    ],
)
def test_single_scan_and_no_python(spark, folder, name):
    plan = plan_of(getattr(catalog, name)(spark, folder))
    assert len(scans(plan)) == 1
    assert "Python" not in plan


def test_district_filter_reaches_the_scan(spark, folder):
    plan = plan_of(catalog.district_profile(spark, folder))
    (scan,) = scans(plan)
    assert "EqualTo(pd_district,SOUTHERN)" in scan
    assert re.search(r"ReadSchema: struct<category:string,time:string,pd_district:string>", scan)


def test_per_group_top_n_is_limited_before_the_shuffle(spark, folder):
    plan = plan_of(catalog.top_categories_by_hour(spark, folder))
    assert plan.count("WindowGroupLimit") == 2


def test_counts_read_only_their_column(spark, folder):
    (scan,) = scans(plan_of(catalog.known_district_counts(spark, folder)))
    assert "ReadSchema: struct<pd_district:string>" in scan
    assert "Not(EqualTo(pd_district,NA))" in scan
