"""Safety grades by place and hour, and places filled in from reports at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import hour_of
from blotter.functions.keys import clean_label, coordinate, in_city_box
from blotter.operators.grouping import latest_per_key
from blotter.operators.joins import join_small
from blotter.plans.curation import district_ids

#: Cells per degree of longitude and latitude: about a kilometre each.
GRADE_CELLS = 100
GRADES = 5


def safety_grades(reports: DataFrame) -> DataFrame:
    """Grade every grid cell with reports at each hour of day, from 1 (safest) to 5.

    The grade tells how large a part of all cells and hours has fewer offenses. Places of
    equal counts are ranked as one row, so the ranking is as short as the list of counts.
    """
    latest = latest_per_key(
        reports.select("pd_id", "x", "y", "time", "ingested_at"), "pd_id", "ingested_at"
    )
    counts = (
        latest.where(in_city_box())
        .select(
            F.floor(coordinate("x") * GRADE_CELLS).alias("cell_x"),
            F.floor(coordinate("y") * GRADE_CELLS).alias("cell_y"),
            hour_of("time").alias("the_hour"),
        )
        .where("the_hour is not null")
        .groupBy("cell_x", "cell_y", "the_hour")
        .agg(F.count("*").alias("n"))
    )
    by_hour = counts.groupBy("cell_x", "cell_y").agg(
        F.map_from_entries(F.collect_list(F.struct("the_hour", "n"))).alias("hours")
    )
    cells = by_hour.select(
        "cell_x", "cell_y", "hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("the_hour")
    ).select(
        *("cell_x", "cell_y", "the_hour"),
        F.coalesce(F.try_element_at("hours", F.col("the_hour")), F.lit(0)).alias("num_of_crime"),
    ).checkpoint()
    fewer = Window.orderBy("num_of_crime").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grades = (
        cells.groupBy("num_of_crime")
        .agg(F.count("*").alias("rows"))
        .select(
            "num_of_crime",
            F.coalesce(F.sum("rows").over(fewer), F.lit(0)).alias("smaller"),
            F.sum("rows").over(every).alias("all_rows"),
        )
        .select(
            "num_of_crime", F.expr(f"cast(1 + ({GRADES} * smaller) div all_rows as int)").alias("grade")
        )
    )
    return cells.join(grades, "num_of_crime").select(
        "cell_x", "cell_y", "the_hour", "num_of_crime", "grade"
    )


#: The same grades over a view called ``incident_reports``.
SAFETY_GRADES_SQL = """
WITH latest AS (
    SELECT trim(x, E' \\t\\n\\r') AS tx, trim(y, E' \\t\\n\\r') AS ty, time FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
), placed AS (
    SELECT TRY_CAST(tx AS DOUBLE) AS lon, TRY_CAST(ty AS DOUBLE) AS lat,
        CAST(split_part(time, ':', 1) AS INT) AS the_hour
    FROM latest
    WHERE regexp_full_match(tx, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        AND regexp_full_match(ty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
), used AS (
    SELECT CAST(floor(100 * lon) AS BIGINT) AS cell_x, CAST(floor(100 * lat) AS BIGINT) AS cell_y,
        the_hour
    FROM placed WHERE lon BETWEEN -123 AND -122 AND lat BETWEEN 37 AND 38
), cells AS (
    SELECT c.cell_x, c.cell_y, CAST(h.hour AS INT) AS the_hour, count(u.the_hour) AS num_of_crime
    FROM (SELECT DISTINCT cell_x, cell_y FROM used) c CROSS JOIN range(24) h(hour)
    LEFT JOIN used u ON u.cell_x = c.cell_x AND u.cell_y = c.cell_y AND u.the_hour = h.hour
    GROUP BY ALL
)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY num_of_crime) - 1)) // count(*) OVER () AS INT) AS grade
FROM cells
"""


def _most_frequent(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Each address's most frequent ``value``; ties go to the smaller one.

    Counting comes first, so an address with very many reports is a few rows by then.
    """
    return (
        rows.where(F.col("address").isNotNull() & F.col(value).isNotNull())
        .groupBy("address", value)
        .agg(F.count("*").alias("n"))
        .groupBy("address")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(value).alias("value"))).alias("best"))
        .select("address", F.col("best.value").alias(name))
    )


def repair_locations(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Position and district of every report, filled in from its address where missing.

    ``position_source`` and ``district_source`` say ``stored`` or ``address``. Only stored
    values serve as source.
    """
    position = F.struct(coordinate("x").alias("longitude"), coordinate("y").alias("latitude"))
    latest = latest_per_key(
        reports.select("pd_id", "address", "x", "y", "pd_district", "ingested_at"),
        "pd_id",
        "ingested_at",
    ).select(
        *("pd_id", "address"),
        F.when(in_city_box(), position).alias("position"),
        clean_label("pd_district").alias("label"),
    )
    stored = (
        join_small(latest, district_ids(districts), "label", "left").drop("label").checkpoint()
    )
    known = _most_frequent(stored, "position", "usual_position").join(
        _most_frequent(stored, "district_id", "usual_district"), "address", "full"
    )

    def source(own: str, usual: str):
        return F.when(F.col(own).isNotNull(), F.lit("stored")).when(
            F.col(usual).isNotNull(), F.lit("address")
        )

    place = F.coalesce("position", "usual_position")
    return stored.join(known, "address", "left").select(
        "pd_id",
        place["longitude"].alias("longitude"),
        place["latitude"].alias("latitude"),
        source("position", "usual_position").alias("position_source"),
        F.coalesce("district_id", "usual_district").alias("district_id"),
        source("district_id", "usual_district").alias("district_source"),
    )


#: The same repair over views called ``incident_reports`` and ``police_districts``.
LOCATION_REPAIR_SQL = """
WITH latest AS (
    SELECT *, trim(x, E' \\t\\n\\r') AS tx, trim(y, E' \\t\\n\\r') AS ty FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
), typed AS (
    SELECT pd_id, address,
        CASE WHEN regexp_full_match(tx, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(tx AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(ty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(ty AS DOUBLE) END AS lat,
        (SELECT min(d.district_id) FROM police_districts d
            WHERE upper(trim(d.district, E' \\t\\n\\r')) = upper(trim(pd_district, E' \\t\\n\\r'))) AS district_id
    FROM latest
), stored AS (
    SELECT pd_id, address, district_id,
        lon BETWEEN -123 AND -122 AND lat BETWEEN 37 AND 38 AS placed, lon, lat FROM typed
), positions AS (
    SELECT address, lon, lat FROM stored WHERE placed AND address IS NOT NULL
    GROUP BY address, lon, lat
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, lon, lat) = 1
), areas AS (
    SELECT address, district_id FROM stored
    WHERE district_id IS NOT NULL AND address IS NOT NULL GROUP BY address, district_id
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, district_id) = 1
)
SELECT s.pd_id, CASE WHEN placed THEN s.lon ELSE p.lon END AS longitude,
    CASE WHEN placed THEN s.lat ELSE p.lat END AS latitude,
    CASE WHEN placed THEN 'stored' WHEN p.lon IS NOT NULL THEN 'address' END AS position_source,
    coalesce(s.district_id, a.district_id) AS district_id,
    CASE WHEN s.district_id IS NOT NULL THEN 'stored' WHEN a.district_id IS NOT NULL THEN 'address' END
    AS district_source
FROM stored s LEFT JOIN positions p ON p.address = s.address LEFT JOIN areas a ON a.address = s.address
"""
