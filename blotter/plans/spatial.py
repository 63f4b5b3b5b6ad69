"""Where offenses happen: grid density and k-means hotspots.

Coordinates are the feed's decimal text, read as numbers; rows outside the
city's bounding box (which removes the placeholder position of failed
geocodes) or with unreadable text are left out.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.keys import coordinate, in_city_box

# Grid cell size in degrees.
DEFAULT_CELL = 0.01


def city_points(df: DataFrame) -> DataFrame:
    """``px``, ``py`` (longitude, latitude) of rows inside the city box."""
    return df.where(in_city_box("x", "y")).select(
        coordinate("x").alias("px"), coordinate("y").alias("py")
    )


def coordinate_grid_counts(df: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Rows per grid cell: ``floor(x / cell)``, ``floor(y / cell)``."""
    points = city_points(df)
    return points.groupBy(
        F.floor(F.col("px") / F.lit(cell)).cast("long").alias("cell_x"),
        F.floor(F.col("py") / F.lit(cell)).cast("long").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("num_of_crime"))


COORDINATE_GRID_COUNTS_SQL = """
WITH p AS (
  SELECT TRY_CAST(trim(x, E' \\t\\n\\r') AS DOUBLE) AS px, TRY_CAST(trim(y, E' \\t\\n\\r') AS DOUBLE) AS py
  FROM incident_reports
  WHERE regexp_full_match(trim(x, E' \\t\\n\\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    AND regexp_full_match(trim(y, E' \\t\\n\\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
)
SELECT CAST(floor(px / 0.01) AS BIGINT) AS cell_x, CAST(floor(py / 0.01) AS BIGINT) AS cell_y,
       count(*) AS num_of_crime
FROM p
WHERE px BETWEEN -123 AND -122 AND py BETWEEN 37 AND 38
GROUP BY 1, 2
"""


def _nearest(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest center (squared Euclidean), ties to the lower index."""
    dist = [
        (F.col("px") - F.lit(cx)) ** 2 + (F.col("py") - F.lit(cy)) ** 2 for cx, cy in centers
    ]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    return F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(dist)])


def weighted_locations(df: DataFrame) -> DataFrame:
    """Distinct city locations with ``w``, the number of rows at each.

    Reports repeat block-level positions, so this is far smaller than the
    reports and grows with the number of places, not of reports.
    """
    return city_points(df).groupBy("px", "py").agg(F.count(F.lit(1)).cast("double").alias("w"))


def _exact(axis: str) -> Column:
    """A coordinate times its location's rows, as a decimal."""
    return F.col(axis).cast("decimal(16,12)") * F.col("w").cast("decimal(16,0)")


def _refill(points: DataFrame, centers: list[tuple], k: int) -> list[tuple]:
    """Replace the centers of emptied clusters by the locations farthest from any center."""
    while len(centers) < k:
        distance = F.least(
            *(F.pow(F.col("px") - x, 2) + F.pow(F.col("py") - y, 2) for x, y in centers),
            F.lit(float("inf")),
        )
        far = points.select("px", "py", distance.alias("d")).where("d > 0")
        row = far.orderBy(F.desc("d"), "px", "py").first()
        if row is None:  # fewer locations than clusters
            break
        centers = [*centers, (row["px"], row["py"])]
    return centers


def _lloyd_step(points: DataFrame, centers: list[tuple[float, float]]) -> list[tuple]:
    """Assign locations to the nearest center; (id, mean x, mean y, rows) per cluster."""
    assigned = points.withColumn("cluster_id", _nearest(centers))
    stats = assigned.groupBy("cluster_id").agg(
        # Exact sums: the same assignment gives the same center in any order of rows.
        (F.sum(_exact("px")).cast("double") / F.sum("w")).alias("center_x"),
        (F.sum(_exact("py")).cast("double") / F.sum("w")).alias("center_y"),
        F.sum("w").cast("long").alias("rows"),
    )
    # At most k rows.
    return sorted(tuple(r) for r in stats.collect())


def hotspot_clusters(
    df: DataFrame, k: int = 8, seed: int = 7
) -> DataFrame:
    """``k`` spatial hotspots: each center is the mean of the points nearest it.

    Points at the same position are one weighted location, which changes
    neither means nor sizes; the iterations then scan the distinct
    locations, not the reports. Spark ML's weighted k-means (k-means||
    seeding) finds the starting centers; Lloyd rounds written as DataFrame
    aggregates then run until the assignment no longer changes, so the
    returned centers are exactly the means of their points and re-assigning
    every point to its nearest center reproduces the returned sizes. Each
    round is one scan of the cached locations and an aggregate of ``k``
    groups; only ``k`` centers reach the driver.
    """
    spark = df.sparkSession
    points = weighted_locations(df).cache()
    try:
        features = VectorAssembler(inputCols=["px", "py"], outputCol="features").transform(points)
        model = KMeans(
            k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features", weightCol="w"
        ).fit(features)
        centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        stats = _lloyd_step(points, centers)
        # The cost falls with every change of the assignment, so this ends.
        while (updated := _refill(points, [(s[1], s[2]) for s in stats], k)) != centers:
            centers, stats = updated, _lloyd_step(points, updated)
        rows = [(int(s[0]), float(s[1]), float(s[2]), int(s[3])) for s in stats]
    finally:
        points.unpersist()
    return spark.createDataFrame(
        rows, "cluster_id int, center_x double, center_y double, rows bigint"
    )
