"""Ready-to-run queries over a folder of stored tables.

Each function takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` (``incident_reports``, ``incident_csv_lines``,
``police_districts``), reads what it needs and returns a lazy DataFrame with
the analysis's default parameters. Jobs that also write outputs put them in a
folder under ``spark.checkpoint.dir`` named for the job and the input folder,
so a rerun over the same input replaces its own earlier output.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (
    approx,
    arrest_model,
    calendar,
    comparison,
    counts,
    curation,
    districts,
    forecast,
    history,
    hotspots,
    jobs,
    locations,
    model,
    near_repeats,
    patrol,
    quality,
    resolutions,
    spatial,
    survival,
    temporal,
    trend_breaks,
    yearly_summary,
    zones,
)
from blotter.sources import sinks, staging
from blotter.session import checkpoint_root
from blotter.streaming import feed as streams
from blotter.sources.tables import (
    read_csv_lines,
    read_incidents,
    read_police_districts,
    table_path,
)


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_incidents(spark, table_path(folder, "incident_reports"))


def police_districts(spark: SparkSession, folder: str) -> DataFrame:
    return read_police_districts(spark, table_path(folder, "police_districts"))


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv_lines(spark, table_path(folder, "incident_csv_lines"))


# Version of the output layout; a job whose outputs or stream state change
# shape gets a new folder instead of resuming an incompatible one.
OUTPUT_LAYOUT = "v3"


def output_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Stable output folder of ``job`` for the input ``folder``."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/blotter-outputs/{OUTPUT_LAYOUT}/{job}-{digest}"


# ------------------------------------------------------------------- counts


def category_counts(spark, folder):
    return counts.category_counts(incidents(spark, folder))


def district_counts(spark, folder):
    return counts.district_counts(incidents(spark, folder))


def known_district_counts(spark, folder):
    return counts.known_district_counts(incidents(spark, folder))


def top_districts(spark, folder):
    return counts.top_districts(incidents(spark, folder))


def yearly_category_counts(spark, folder):
    return counts.yearly_category_counts(incidents(spark, folder))


def category_rank_by_year(spark, folder):
    return counts.category_rank_by_year(incidents(spark, folder))


def year_over_year_category_change(spark, folder):
    return counts.year_over_year_category_change(incidents(spark, folder))


def district_counts_with_zero_fill(spark, folder):
    return counts.district_counts_with_zero_fill(
        incidents(spark, folder), police_districts(spark, folder)
    )


def unknown_label_audit(spark, folder):
    return counts.unknown_label_audit(incidents(spark, folder), police_districts(spark, folder))


def district_yearly_counts(spark, folder):
    return counts.district_yearly_counts(incidents(spark, folder))


def category_share_by_district(spark, folder):
    return counts.category_share_by_district(incidents(spark, folder))


def offenses_per_incident(spark, folder):
    return counts.offenses_per_incident(incidents(spark, folder))


# ----------------------------------------------------------------- temporal


def monthly_counts(spark, folder):
    return temporal.monthly_counts(incidents(spark, folder))


def monthly_average(spark, folder):
    return temporal.monthly_average(incidents(spark, folder))


def monthly_counts_deduplicated(spark, folder):
    return temporal.monthly_counts_deduplicated(incidents(spark, folder))


def district_month_counts(spark, folder):
    return temporal.district_month_counts(incidents(spark, folder))


def hourly_counts_by_date(spark, folder):
    return temporal.hourly_counts_by_date(incidents(spark, folder))


def hourly_totals(spark, folder):
    return temporal.hourly_totals(incidents(spark, folder))


def hourly_category_counts(spark, folder):
    return temporal.hourly_category_counts(incidents(spark, folder))


def hourly_counts_all_dates(spark, folder):
    return temporal.hourly_counts_all_dates(incidents(spark, folder))


def district_hourly_counts(spark, folder):
    return temporal.district_hourly_counts(incidents(spark, folder))


def weekday_hour_counts(spark, folder):
    return temporal.weekday_hour_counts(incidents(spark, folder))


def report_delay_by_year(spark, folder):
    return temporal.report_delay_by_year(incidents(spark, folder))


def busiest_days(spark, folder):
    return temporal.busiest_days(incidents(spark, folder))


def district_weekday_counts(spark, folder):
    return temporal.district_weekday_counts(incidents(spark, folder))


# ---------------------------------------------------------------- districts


def district_hour_category_counts(spark, folder):
    return districts.district_hour_category_counts(incidents(spark, folder))


def top_categories_by_hour(spark, folder):
    return districts.top_categories_by_hour(incidents(spark, folder))


def district_profile(spark, folder):
    return districts.district_profile(incidents(spark, folder))


def district_hour_peak(spark, folder):
    return districts.district_hour_peak(incidents(spark, folder))


def address_hotspots(spark, folder):
    return districts.address_hotspots(incidents(spark, folder))


def arrest_rate_by_district_year(spark, folder):
    return districts.arrest_rate_by_district_year(incidents(spark, folder))


# -------------------------------------------------------------- resolutions


def resolution_shares(spark, folder):
    return resolutions.resolution_shares(incidents(spark, folder))


def top_resolutions(spark, folder):
    return resolutions.top_resolutions(incidents(spark, folder))


def top_arrest_categories(spark, folder):
    return resolutions.top_arrest_categories(incidents(spark, folder))


def top_arrest_categories_all_outcomes(spark, folder):
    return resolutions.top_arrest_categories_all_outcomes(incidents(spark, folder))


def top_unresolved_categories(spark, folder):
    return resolutions.top_unresolved_categories(incidents(spark, folder))


def top_unresolved_categories_all_outcomes(spark, folder):
    return resolutions.top_unresolved_categories_all_outcomes(incidents(spark, folder))


def resolution_changes(spark, folder):
    return resolutions.resolution_changes(incidents(spark, folder))


def category_arrest_trend(spark, folder):
    return resolutions.category_arrest_trend(incidents(spark, folder))


def unresolved_backlog_by_month(spark, folder):
    return resolutions.unresolved_backlog_by_month(incidents(spark, folder))


def category_pairs_in_incidents(spark, folder):
    return counts.category_pairs_in_incidents(incidents(spark, folder))


# -------------------------------------------------------------------- zones


def zone_incidents(spark, folder):
    return zones.zone_incidents(incidents(spark, folder))


def zone_year_category_counts(spark, folder):
    return zones.zone_year_category_counts(incidents(spark, folder))


def zone_yearly_totals(spark, folder):
    return zones.zone_yearly_totals(incidents(spark, folder))


def zone_category_trends(spark, folder):
    return zones.zone_category_trends(incidents(spark, folder))


def zone_share_of_city_by_year(spark, folder):
    return zones.zone_share_of_city_by_year(incidents(spark, folder))


# ----------------------------------------------------------------- calendar


def with_datetime_parts(spark, folder):
    return calendar.with_datetime_parts(incidents(spark, folder))


def with_month_label(spark, folder):
    return calendar.with_month_label(incidents(spark, folder))


def with_sliced_year_month(spark, folder):
    return calendar.with_sliced_year_month(incidents(spark, folder))


def with_typed_year_month(spark, folder):
    return calendar.with_typed_year_month(incidents(spark, folder))


# ------------------------------------------------------------------ quality


def latest_incident_reports(spark, folder):
    return quality.latest_incident_reports(incidents(spark, folder))


def quarantine_invalid_reports(spark, folder):
    out = output_folder(spark, "quarantine_invalid_reports", folder)
    return quality.split_valid_reports(
        incidents(spark, folder), f"{out}/clean", f"{out}/quarantine"
    )


# ------------------------------------------------------ sources and sinks


def preview_incidents(spark, folder):
    return sinks.preview_incidents(incidents(spark, folder))


def export_chart_series(spark, folder):
    out = output_folder(spark, "export_chart_series", folder)
    return sinks.export_series(
        temporal.monthly_counts(incidents(spark, folder)),
        "the_year_month",
        "num_of_crime",
        f"{out}/monthly_series",
    )


def stage_incidents_by_year(spark, folder):
    out = output_folder(spark, "stage_incidents_by_year", folder)
    return staging.stage_incidents_by_year(incidents(spark, folder), f"{out}/staged")


# One load window covering every possible arrival time: the whole feed.
WHOLE_FEED_SINCE = dt.datetime(1900, 1, 1)
WHOLE_FEED_UNTIL = dt.datetime(2200, 1, 1)


def stage_incident_increment(spark, folder):
    out = output_folder(spark, "stage_incident_increment", folder)
    return staging.stage_incident_increment(
        incidents(spark, folder), f"{out}/staged", WHOLE_FEED_SINCE, WHOLE_FEED_UNTIL
    )


def stage_incident_csv(spark, folder):
    out = output_folder(spark, "stage_incident_csv", folder)
    return staging.stage_incident_csv(
        csv_lines(spark, folder), f"{out}/staged", f"{out}/quarantine"
    )


# --------------------------------------------------------------------- jobs


def district_report(spark, folder):
    out = output_folder(spark, "district_report", folder)
    return jobs.district_report(incidents(spark, folder), out)


def monthly_report(spark, folder):
    out = output_folder(spark, "monthly_report", folder)
    return jobs.monthly_report(incidents(spark, folder), out)


def hourly_report(spark, folder):
    out = output_folder(spark, "hourly_report", folder)
    return jobs.hourly_report(incidents(spark, folder), out)


def patrol_allocation_report(spark, folder):
    out = output_folder(spark, "patrol_allocation_report", folder)
    return jobs.patrol_allocation_report(incidents(spark, folder), out)


def resolution_report(spark, folder):
    out = output_folder(spark, "resolution_report", folder)
    return jobs.resolution_report(incidents(spark, folder), out)


def zone_report(spark, folder):
    out = output_folder(spark, "zone_report", folder)
    return jobs.zone_report(incidents(spark, folder), out)


def full_analysis_run(spark, folder):
    out = output_folder(spark, "full_analysis_run", folder)
    return jobs.full_analysis_run(
        spark, csv_lines(spark, folder), incidents(spark, folder), out
    )


# ---------------------------------------------------------------- streaming


def _run_stream(spark, name, folder, start, **kwargs) -> str:
    """Run a feed stream over the folder's report table to the end; return its table.

    The table may be one Parquet file or a folder of them. The file source takes a single
    file only through a pattern; this one matches nothing but the table itself.
    """
    out = output_folder(spark, name, folder)
    table = table_path(folder, "incident_reports").removesuffix(".parquet") + "[.]parquet"
    stream = streams.read_feed_stream(spark, table)
    streams.drain(start(stream, f"{out}/table", f"{out}/checkpoint", **kwargs))
    return f"{out}/table"


def streaming_category_counts(spark, folder):
    table = _run_stream(spark, "streaming_category_counts", folder, streams.start_category_counts)
    return spark.read.parquet(table)


def streaming_stage_reports(spark, folder):
    table = _run_stream(spark, "streaming_stage_reports", folder, streams.start_stage_reports)
    return staging.read_staged_incidents(spark, table)


def streaming_report_dedup(spark, folder):
    table = _run_stream(spark, "streaming_report_dedup", folder, streams.start_report_dedup)
    return streams.read_first_arrivals(spark, table)


def streaming_late_report_alerts(spark, folder):
    table = _run_stream(
        spark, "streaming_late_report_alerts", folder, streams.start_late_report_alerts
    )
    return spark.read.schema(streams.ALERT_SCHEMA).parquet(table)


def streaming_hourly_district_windows(spark, folder):
    table = _run_stream(
        spark, "streaming_hourly_district_windows", folder, streams.start_hourly_district_windows
    )
    return spark.read.schema(streams.WINDOW_SCHEMA).parquet(table)


# ------------------------------------------- approximate, spatial, model


def approx_distinct_addresses_by_district(spark, folder):
    return approx.approx_distinct_addresses_by_district(incidents(spark, folder))


def approx_report_delay_quantiles(spark, folder):
    return approx.approx_report_delay_quantiles(incidents(spark, folder))


def approx_top_addresses(spark, folder):
    return approx.approx_top_addresses(incidents(spark, folder))


def coordinate_grid_counts(spark, folder):
    return spatial.coordinate_grid_counts(incidents(spark, folder))


def hotspot_clusters(spark, folder):
    return spatial.hotspot_clusters(incidents(spark, folder))


def category_classifier(spark, folder):
    out = output_folder(spark, "category_classifier", folder)
    return model.category_classifier(incidents(spark, folder), out)


def arrest_prediction(spark, folder):
    out = output_folder(spark, "arrest_prediction", folder)
    return arrest_model.predict_arrests(incidents(spark, folder), out)


def near_repeat_burglaries(spark, folder):
    return near_repeats.near_repeats(near_repeats.burglary_events(incidents(spark, folder)))


def significant_hotspots(spark, folder):
    return hotspots.significant_hotspots(incidents(spark, folder))


# ------------------------------------------------ upkeep, planning, trends

# Arrival times between which the summary takes in the feed, window by window.
SUMMARY_WINDOWS = [
    WHOLE_FEED_SINCE,
    dt.datetime(2008, 1, 1),
    dt.datetime(2013, 1, 1),
    dt.datetime(2017, 1, 1),
    WHOLE_FEED_UNTIL,
]


def yearly_summary_refresh(spark, folder):
    out = output_folder(spark, "yearly_summary_refresh", folder)
    return yearly_summary.summarize_in_windows(incidents(spark, folder), out, SUMMARY_WINDOWS)


def curated_incidents(spark, folder):
    out = output_folder(spark, "curated_incidents", folder)
    return curation.curate_incidents(
        incidents(spark, folder),
        police_districts(spark, folder),
        f"{out}/curated",
        f"{out}/quarantine",
    )


def district_monthly_forecast(spark, folder):
    return forecast.district_monthly_forecast(
        incidents(spark, folder), police_districts(spark, folder)
    )


def patrol_hours_plan(spark, folder):
    return patrol.patrol_hours_plan(incidents(spark, folder), police_districts(spark, folder))


def time_to_resolution(spark, folder):
    return survival.time_to_resolution(incidents(spark, folder))


def category_trend_breaks(spark, folder):
    return trend_breaks.category_trend_breaks(incidents(spark, folder))


def report_history(spark, folder):
    out = output_folder(spark, "report_history", folder)
    return history.keep_history(incidents(spark, folder), f"{out}/states", SUMMARY_WINDOWS)


def period_comparison_report(spark, folder):
    return comparison.period_comparison(incidents(spark, folder))


def safety_grades(spark, folder):
    return locations.safety_grades(incidents(spark, folder))


def location_repair(spark, folder):
    return locations.repair_locations(incidents(spark, folder), police_districts(spark, folder))
