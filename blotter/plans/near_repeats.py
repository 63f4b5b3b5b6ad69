"""Do offenses recur close to earlier ones, in place and time, more often than by chance?

Events are paired by the distance between them (rings of 100 metres) and the time between
their dates (whole weeks). If place and time had nothing to do with each other, a ring and
a week would share as many pairs as their totals suggest; more pairs than that are near
repeats.

Pairs of all events are never formed. Events at one place on one day are counted first.
Pairs close in place come from a join over neighbouring grid cells, pairs close in time
from the counts per day, and the number of all pairs from the number of events. An address
with a large share of all events is one place, so its pairs are multiplied, not listed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import loose_date
from blotter.functions.keys import coordinate, in_city_box
from blotter.operators.grouping import latest_per_key

EARTH_RADIUS = 6_371_000.0
RING_METRES = 100
RINGS = 5
WEEKS = 4
MAX_LATITUDE = 38.0


def burglary_events(reports: DataFrame, category: str = "BURGLARY") -> DataFrame:
    """One row per incident of ``category``: ``lon``, ``lat`` and the number of its ``day``.

    Reports count as their latest copy says. Those without a real date or a position in
    the city are left out; an incident takes place where its report with the lowest id does.
    """
    columns = ["pd_id", "incident_num", "category", "date", "x", "y", "ingested_at"]
    day = F.unix_date(loose_date("date"))
    return (
        latest_per_key(reports.select(*columns), "pd_id", "ingested_at")
        .where((F.col("category") == category) & in_city_box() & day.isNotNull())
        .groupBy("incident_num")
        .agg(
            F.min_by(
                F.struct(coordinate("x").alias("lon"), coordinate("y").alias("lat"), day.alias("day")),
                "pd_id",
            ).alias("event")
        )
        .select("event.*")
    )


def metres_between(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Great-circle distance; exactly 0 for equal positions."""
    a_lon, a_lat, b_lon, b_lat = (F.radians(c) for c in (lon, lat, other_lon, other_lat))
    half = F.pow(F.sin((b_lat - a_lat) / 2), 2.0) + F.cos(a_lat) * F.cos(b_lat) * F.pow(
        F.sin((b_lon - a_lon) / 2), 2.0
    )
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS)


def _with_cells(places: DataFrame, metres: float) -> DataFrame:
    """Add the grid cell of each place; places up to ``metres`` apart have touching cells."""
    height = math.degrees(metres / EARTH_RADIUS) * 1.001
    width = height / math.cos(math.radians(MAX_LATITUDE + height))
    return places.withColumn("cell_x", F.floor(F.col("lon") / width)).withColumn(
        "cell_y", F.floor(F.col("lat") / height)
    )


def _around(cell: str) -> Column:
    return F.explode(F.sequence(F.col(cell) - 1, F.col(cell) + 1)).alias(cell)


def near_repeats(events: DataFrame, rings: int = RINGS, weeks: int = WEEKS) -> DataFrame:
    """Pairs of events per ``ring`` and ``week``, and how many chance would give.

    Ring 0 is the same position, ring ``k`` up to ``k`` times 100 metres; week 0 is up to
    six days apart. One row per ring and week, whether or not there are pairs.
    """
    span = 7 * weeks
    # The few columns of events are read by three counts.
    spots = (
        _with_cells(events, RING_METRES * (rings - 1))
        .groupBy("cell_x", "cell_y", "lon", "lat", "day")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    ring = F.ceil(metres_between("lon", "lat", "b_lon", "b_lat") / RING_METRES).cast("int")
    with_itself = F.expr("n * (n - 1) div 2")

    # Close in place, any time apart: pairs of places.
    places = spots.groupBy("cell_x", "cell_y", "lon", "lat").agg(F.sum("n").alias("n"))
    around = places.select(_around("cell_x"), "cell_y", "lon", "lat", "n").select(
        "cell_x", _around("cell_y"), "lon", "lat", "n"
    )
    others = places.select(
        "cell_x", "cell_y", *(F.col(c).alias(f"b_{c}") for c in ("lon", "lat", "n"))
    )
    by_ring = (
        around.join(others, ["cell_x", "cell_y"])
        .where("lon < b_lon or (lon = b_lon and lat < b_lat)")
        .select(ring.alias("ring"), (F.col("n") * F.col("b_n")).alias("pairs"))
        .union(places.select(F.lit(0), with_itself))
        .where(F.col("ring") < rings)
        .groupBy("ring")
        .agg(F.sum("pairs").alias("ring_pairs"))
    )

    # Close in time, any distance: pairs of days.
    days = spots.groupBy("day").agg(F.sum("n").alias("n"))
    later = days.select(F.col("day").alias("b_day"), F.col("n").alias("b_n"))
    by_week = (
        days.select("day", "n", F.explode(F.sequence(F.lit(1), F.lit(span - 1))).alias("apart"))
        .withColumn("b_day", F.col("day") + F.col("apart"))
        .join(later, "b_day")
        .select(F.expr("apart div 7").cast("int").alias("week"), (F.col("n") * F.col("b_n")).alias("pairs"))
        .union(days.select(F.lit(0), with_itself))
        .groupBy("week")
        .agg(F.sum("pairs").alias("week_pairs"))
    )

    # Close in both: pairs of places and days, from cells and months that touch.
    era = F.floor(F.col("day") / span)
    timed = spots.withColumn("era", era)
    near = (
        timed.select(_around("cell_x"), "cell_y", "era", "lon", "lat", "day", "n")
        .select("cell_x", _around("cell_y"), "era", "lon", "lat", "day", "n")
        .withColumn("era", F.explode(F.array(F.col("era"), F.col("era") + 1)))
    )
    other_spots = timed.select(
        *("cell_x", "cell_y", "era"),
        *(F.col(c).alias(f"b_{c}") for c in ("lon", "lat", "day", "n")),
    )
    first = "day < b_day or (day = b_day and (lon < b_lon or (lon = b_lon and lat < b_lat)))"
    by_both = (
        near.join(other_spots, ["cell_x", "cell_y", "era"])
        .where(first)
        .select(
            ring.alias("ring"),
            F.expr("(b_day - day) div 7").cast("int").alias("week"),
            (F.col("n") * F.col("b_n")).alias("pairs"),
        )
        .union(spots.select(F.lit(0), F.lit(0), with_itself))
        .where((F.col("ring") < rings) & (F.col("week") < weeks))
        .groupBy("ring", "week")
        .agg(F.sum("pairs").alias("pairs"))
    )

    spark = events.sparkSession
    grid = spark.range(rings * weeks).select(
        F.expr(f"id div {weeks}").cast("int").alias("ring"), (F.col("id") % weeks).cast("int").alias("week")
    )
    total = spots.agg(F.sum("n").alias("n")).select(with_itself.alias("all_pairs"))
    expected = (
        F.coalesce("ring_pairs", F.lit(0)).cast("double")
        * F.coalesce("week_pairs", F.lit(0)).cast("double")
        / F.nullif("all_pairs", F.lit(0))
    )
    return (
        grid.join(by_both, ["ring", "week"], "left")
        .join(by_ring, "ring", "left")
        .join(by_week, "week", "left")
        .join(F.broadcast(total))
        .select("ring", "week", F.coalesce("pairs", F.lit(0)).alias("pairs"), expected.alias("expected"))
    )


#: The same result from all pairs of events, over a view called ``incident_reports``.
NEAR_REPEATS_SQL = """
WITH latest AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
), placed AS (
    SELECT pd_id, incident_num, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS day,
        TRY_CAST(trim(x, E' \\t\\n\\r') AS DOUBLE) AS lon, TRY_CAST(trim(y, E' \\t\\n\\r') AS DOUBLE) AS lat
    FROM latest
    WHERE category = 'BURGLARY' AND regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND regexp_full_match(trim(x, E' \\t\\n\\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        AND regexp_full_match(trim(y, E' \\t\\n\\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), events AS (
    SELECT * FROM placed
    WHERE day IS NOT NULL AND lon BETWEEN -123 AND -122 AND lat BETWEEN 37 AND 38
    QUALIFY row_number() OVER (PARTITION BY incident_num ORDER BY pd_id) = 1
), pairs AS (
    SELECT CAST(abs(a.day - b.day) // 7 AS INT) AS week, CAST(ceil(2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        )) / 100) AS INT) AS ring
    FROM events a JOIN events b ON a.pd_id < b.pd_id
)
SELECT CAST(r.ring AS INT) AS ring, CAST(w.week AS INT) AS week,
    (SELECT count(*) FROM pairs p WHERE p.ring = r.ring AND p.week = w.week) AS pairs,
    (SELECT count(*) FROM pairs p WHERE p.ring = r.ring)::DOUBLE
        * (SELECT count(*) FROM pairs p WHERE p.week = w.week)
        / nullif((SELECT count(*) FROM pairs), 0) AS expected
FROM range(5) r(ring), range(4) w(week)
"""
