"""Each analysis equals its DuckDB statement on the odd tables and at sf0.001."""

import os

import pytest

from blotter import catalog
from blotter.plans import (
    calendar,
    comparison,
    counts,
    curation,
    districts,
    history,
    locations,
    near_repeats,
    patrol,
    quality,
    resolutions,
    spatial,
    survival,
    temporal,
    yearly_summary,
    zones,
)
from blotter.sources import sinks
from duck_sql import compare, duck_connection

# Query name -> DuckDB statement of the same result.
CASES = {
    "category_counts": counts.CATEGORY_COUNTS_SQL,
    "district_counts": counts.DISTRICT_COUNTS_SQL,
    "known_district_counts": counts.KNOWN_DISTRICT_COUNTS_SQL,
    "top_districts": counts.TOP_DISTRICTS_SQL,
    "yearly_category_counts": counts.YEARLY_CATEGORY_COUNTS_SQL,
    "category_rank_by_year": counts.CATEGORY_RANK_BY_YEAR_SQL,
    "year_over_year_category_change": counts.YEAR_OVER_YEAR_CATEGORY_CHANGE_SQL,
    "district_counts_with_zero_fill": counts.DISTRICT_COUNTS_WITH_ZERO_FILL_SQL,
    "unknown_label_audit": counts.UNKNOWN_LABEL_AUDIT_SQL,
    "district_yearly_counts": counts.DISTRICT_YEARLY_COUNTS_SQL,
    "category_share_by_district": counts.CATEGORY_SHARE_BY_DISTRICT_SQL,
    "offenses_per_incident": counts.OFFENSES_PER_INCIDENT_SQL,
    "monthly_counts": temporal.MONTHLY_COUNTS_SQL,
    "monthly_average": temporal.MONTHLY_AVERAGE_SQL,
    "monthly_counts_deduplicated": temporal.MONTHLY_COUNTS_DEDUPLICATED_SQL,
    "district_month_counts": temporal.DISTRICT_MONTH_COUNTS_SQL,
    "hourly_counts_by_date": temporal.HOURLY_COUNTS_BY_DATE_SQL,
    "hourly_totals": temporal.HOURLY_TOTALS_SQL,
    "hourly_category_counts": temporal.HOURLY_CATEGORY_COUNTS_SQL,
    "hourly_counts_all_dates": temporal.HOURLY_COUNTS_ALL_DATES_SQL,
    "district_hourly_counts": temporal.DISTRICT_HOURLY_COUNTS_SQL,
    "weekday_hour_counts": temporal.WEEKDAY_HOUR_COUNTS_SQL,
    "report_delay_by_year": temporal.REPORT_DELAY_BY_YEAR_SQL,
    "district_hour_category_counts": districts.DISTRICT_HOUR_CATEGORY_COUNTS_SQL,
    "top_categories_by_hour": districts.TOP_CATEGORIES_BY_HOUR_SQL,
    "district_profile": districts.DISTRICT_PROFILE_SQL,
    "district_hour_peak": districts.DISTRICT_HOUR_PEAK_SQL,
    "address_hotspots": districts.ADDRESS_HOTSPOTS_SQL,
    "arrest_rate_by_district_year": districts.ARREST_RATE_BY_DISTRICT_YEAR_SQL,
    "top_arrest_categories_all_outcomes": resolutions.TOP_ARREST_CATEGORIES_ALL_OUTCOMES_SQL,
    "top_unresolved_categories_all_outcomes": (
        resolutions.TOP_UNRESOLVED_CATEGORIES_ALL_OUTCOMES_SQL
    ),
    "resolution_changes": resolutions.RESOLUTION_CHANGES_SQL,
    "zone_incidents": zones.ZONE_INCIDENTS_SQL,
    "zone_year_category_counts": zones.ZONE_YEAR_CATEGORY_COUNTS_SQL,
    "zone_yearly_totals": zones.ZONE_YEARLY_TOTALS_SQL,
    "zone_category_trends": zones.ZONE_CATEGORY_TRENDS_SQL,
    "zone_share_of_city_by_year": zones.ZONE_SHARE_OF_CITY_BY_YEAR_SQL,
    "with_datetime_parts": calendar.WITH_DATETIME_PARTS_SQL,
    "with_month_label": calendar.WITH_MONTH_LABEL_SQL,
    "with_sliced_year_month": calendar.WITH_SLICED_YEAR_MONTH_SQL,
    "with_typed_year_month": calendar.WITH_TYPED_YEAR_MONTH_SQL,
    "latest_incident_reports": quality.LATEST_INCIDENT_REPORTS_SQL,
    "quarantine_invalid_reports": quality.QUARANTINE_INVALID_REPORTS_SQL,
    "preview_incidents": sinks.PREVIEW_INCIDENTS_SQL,
    "coordinate_grid_counts": spatial.COORDINATE_GRID_COUNTS_SQL,
    "busiest_days": temporal.BUSIEST_DAYS_SQL,
    "category_arrest_trend": resolutions.CATEGORY_ARREST_TREND_SQL,
    "district_weekday_counts": temporal.DISTRICT_WEEKDAY_COUNTS_SQL,
    "yearly_summary_refresh": yearly_summary.YEARLY_SUMMARY_SQL,
    "near_repeat_burglaries": near_repeats.NEAR_REPEATS_SQL,
    "curated_incidents": curation.CURATED_INCIDENTS_SQL,
    "time_to_resolution": survival.TIME_TO_RESOLUTION_SQL,
    "patrol_hours_plan": patrol.PATROL_HOURS_SQL,
    "report_history": history.REPORT_HISTORY_SQL,
    "period_comparison_report": comparison.PERIOD_COMPARISON_SQL,
    "safety_grades": locations.SAFETY_GRADES_SQL,
    "location_repair": locations.LOCATION_REPAIR_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(catalog, name)(spark, path)
    assert compare(df, duck_connection(path), CASES[name]) == []
