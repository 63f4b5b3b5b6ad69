"""Build the clean analysis table: one typed, normalised row per report.

Labels lose surrounding white space and differences of letter case, dates, times and
positions become typed values, and the district's label becomes its id. Reports that no
analysis can use, because they have no category or no real date and time, go to a
quarantine table with the reason, as they were stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import loose_date, wall_clock
from blotter.functions.keys import clean_label, coordinate, in_city_box, in_zone
from blotter.operators.grouping import latest_per_key
from blotter.operators.joins import join_small
from blotter.schema import INCIDENT_COLUMNS

CURATED_COLUMNS = (
    "pd_id",
    "incident_num",
    "category",
    "resolution",
    "district_id",
    "occurred_at",
    "longitude",
    "latitude",
    "in_zone",
)
_SOURCES = [c for c in INCIDENT_COLUMNS if c not in ("descript", "day_of_week", "address", "occurred_on")]


def district_ids(districts: DataFrame) -> DataFrame:
    """``district_id`` of each cleaned ``label``; the lowest where several districts share it."""
    return (
        districts.select(clean_label("district").alias("label"), "district_id")
        .where("label is not null")
        .groupBy("label")
        .agg(F.min("district_id").alias("district_id"))
    )


def normalised_reports(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Latest copy of each report in ``CURATED_COLUMNS``, with ``ingested_at`` and ``reason``.

    ``reason`` is NULL for a usable report, else ``no_category``, ``no_time`` or both with a
    comma. Of districts with the same label, the lowest id counts.
    """
    inside = in_city_box()
    typed = latest_per_key(reports.select(*_SOURCES), "pd_id", "ingested_at").select(
        *("pd_id", "incident_num", "ingested_at"),
        clean_label("category").alias("category"),
        clean_label("resolution").alias("resolution"),
        clean_label("pd_district").alias("label"),
        wall_clock(loose_date("date"), "time").alias("occurred_at"),
        F.when(inside, coordinate("x")).alias("longitude"),
        F.when(inside, coordinate("y")).alias("latitude"),
        in_zone().alias("in_zone"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("category").isNull(), F.lit("no_category")),
        F.when(F.col("occurred_at").isNull(), F.lit("no_time")),
    )
    return join_small(typed, district_ids(districts), "label", "left").select(
        *CURATED_COLUMNS, "ingested_at", F.when(reason != F.lit(""), reason).alias("reason")
    )


def curate_incidents(
    reports: DataFrame, districts: DataFrame, curated_path: str, quarantine_path: str
) -> DataFrame:
    """Write the curated table and the quarantine; return the curated table.

    Only the columns that the curated table needs are shuffled to find each report's
    latest copy. The quarantined reports, a small part, are then picked from the stored
    ones by id and arrival. A rerun replaces both tables.
    """
    checked = normalised_reports(reports, districts).checkpoint()
    usable = checked.where(F.col("reason").isNull()).select(*CURATED_COLUMNS)
    usable.write.mode("overwrite").parquet(curated_path)
    unusable = checked.where(F.col("reason").isNotNull()).select("pd_id", "ingested_at", "reason")
    stored = reports.select(*INCIDENT_COLUMNS)
    # Copies that arrived together are equal; one of them is kept.
    latest_per_key(
        join_small(stored, unusable, ["pd_id", "ingested_at"]), "pd_id", "ingested_at"
    ).select(*INCIDENT_COLUMNS, "reason").write.mode("overwrite").parquet(quarantine_path)
    return reports.sparkSession.read.schema(usable.schema).parquet(curated_path)


#: The curated table, over views called ``incident_reports`` and ``police_districts``.
CURATED_INCIDENTS_SQL = """
WITH latest AS (
    SELECT *, trim(x, E' \\t\\n\\r') AS tx, trim(y, E' \\t\\n\\r') AS ty,
        trim(zone_a, E' \\t\\n\\r') AS za, trim(zone_b, E' \\t\\n\\r') AS zb
    FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M') END AS occurred_at,
        CASE WHEN regexp_full_match(tx, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(tx AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(ty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(ty AS DOUBLE) END AS lat
    FROM latest
), placed AS (
    SELECT *, coalesce(lon BETWEEN -123 AND -122 AND lat BETWEEN 37 AND 38, false) AS inside
    FROM typed
)
SELECT pd_id, incident_num, nullif(upper(trim(category, E' \\t\\n\\r')), '') AS category,
    nullif(upper(trim(resolution, E' \\t\\n\\r')), '') AS resolution,
    (SELECT min(d.district_id) FROM police_districts d
        WHERE nullif(upper(trim(d.district, E' \\t\\n\\r')), '') = upper(trim(pd_district, E' \\t\\n\\r'))
    ) AS district_id,
    occurred_at, CASE WHEN inside THEN lon END AS longitude, CASE WHEN inside THEN lat END AS latitude,
    coalesce(regexp_full_match(za, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(za AS DOUBLE) = 1, false)
    OR coalesce(regexp_full_match(zb, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(zb AS DOUBLE) = 1, false)
    AS in_zone
FROM placed
WHERE nullif(upper(trim(category, E' \\t\\n\\r')), '') IS NOT NULL AND occurred_at IS NOT NULL
"""
