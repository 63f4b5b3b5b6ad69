"""Find the parts of the city with more offenses around them than chance would explain.

The city is cut into grid cells. Each cell's neighbourhood is compared with what as many
cells drawn at random would hold (the Getis-Ord statistic). Square roots of the counts are
compared, so one extreme address cannot hide the rest, and the limit for a hotspot is
divided by the number of cells, because that many are tested at once.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.keys import coordinate, in_city_box
from blotter.operators.grouping import count_by, latest_per_key

#: Cells per degree of longitude and latitude.
CELLS_PER_DEGREE = 500
#: Chance of calling any cell hot although offenses are spread at random.
ERROR_RATE = 0.05


def count_cells(reports: DataFrame) -> DataFrame:
    """Reports per grid cell; each report counts once, where its latest copy puts it."""
    latest = latest_per_key(reports.select("pd_id", "x", "y", "ingested_at"), "pd_id", "ingested_at")
    cells = {
        name: F.floor(coordinate(c) * CELLS_PER_DEGREE).alias(name)
        for name, c in (("cell_x", "x"), ("cell_y", "y"))
    }
    return count_by(latest.where(in_city_box()).select(*cells.values()), list(cells))


def significant_hotspots(reports: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``z`` of every cell with reports and whether it ``is_hot``.

    ``z`` is NULL where a comparison is impossible: if all cells hold equally many reports
    or if a neighbourhood is the whole city.
    """
    cells = count_cells(reports).withColumn("v", F.sqrt("num_of_crime")).checkpoint()
    n, mean, spread, varied = cells.agg(
        F.count("*"),
        F.avg("v"),
        F.stddev_pop("v"),
        F.min("num_of_crime") < F.max("num_of_crime"),
    ).first()
    near = [F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) for c in ("cell_x", "cell_y")]
    around = (
        cells.select(near[0], "cell_y", "v")
        .select("cell_x", near[1], "v")
        .groupBy("cell_x", "cell_y")
        .agg(F.sum("v").alias("nearby"), F.count("*").alias("w"))
    )
    z, limit = F.lit(None).cast("double"), 0.0
    if varied:
        w = F.col("w")
        deviation = F.sqrt((w * n - w * w) / (n - 1)) * spread
        z = F.when(w < n, (F.col("nearby") - w * mean) / deviation)
        limit = -NormalDist().inv_cdf(error_rate / n)
    return (
        cells.join(around, ["cell_x", "cell_y"])
        .select("cell_x", "cell_y", "num_of_crime", z.alias("z"))
        .withColumn("is_hot", F.coalesce(F.col("z") >= limit, F.lit(False)))
    )


#: Cells and their ``z`` over a view called ``incident_reports``.
HOTSPOT_Z_SQL = """
WITH latest AS (
    SELECT trim(x, E' \\t\\n\\r') AS tx, trim(y, E' \\t\\n\\r') AS ty FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY ingested_at DESC) = 1
), placed AS (
    SELECT TRY_CAST(tx AS DOUBLE) AS lon, TRY_CAST(ty AS DOUBLE) AS lat FROM latest
    WHERE regexp_full_match(tx, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        AND regexp_full_match(ty, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), cells AS (
    SELECT CAST(floor(500 * lon) AS BIGINT) AS cell_x, CAST(floor(500 * lat) AS BIGINT) AS cell_y,
        count(*) AS num_of_crime, sqrt(count(*)) AS v
    FROM placed WHERE lon BETWEEN -123 AND -122 AND lat BETWEEN 37 AND 38 GROUP BY ALL
), city AS (
    SELECT count(*) AS n, avg(v) AS m, stddev_pop(v) AS s, min(v) < max(v) AS varied FROM cells
), around AS (
    SELECT a.cell_x, a.cell_y, a.num_of_crime, sum(b.v) AS nearby, count(*) AS w
    FROM cells a JOIN cells b
        ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
        AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, num_of_crime,
    CASE WHEN varied AND w < n
        THEN (nearby - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z
FROM around, city
"""
