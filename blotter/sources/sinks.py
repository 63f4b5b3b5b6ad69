"""Bounded previews and chart-ready exports.

A preview is a query, not a display: the first ``n`` rows in a stated total
order, planned by Spark as a top-k (each task keeps its own first ``n``), so
it never sorts or collects the whole table. A chart export writes an ``x``,
``y`` series as CSV with a header; range partitioning keeps the files in
``x`` order, so reading the part files in name order gives the series in
order without funnelling it through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import INCIDENT_COLUMNS


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (make the order total for repeatability)."""
    return df.orderBy(*order).limit(n)


def preview_incidents(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` reports by report id, then arrival time, all columns as stored."""
    return preview(df.select(*INCIDENT_COLUMNS), n, ["pd_id", "ingested_at"])


PREVIEW_INCIDENTS_SQL = """
SELECT * FROM incident_reports ORDER BY pd_id, ingested_at LIMIT 20
"""


def export_series(
    df: DataFrame,
    x: str,
    y: str,
    path: str,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Write ``x``, ``y`` in ``order`` (default ``x`` ascending) as headed CSV.

    Replaces any earlier output at ``path``. Returns the written series
    in that order, so the analysis behind it runs once.
    """
    series = df.select(x, y)
    ordered = series.orderBy(*(order or [F.asc(x)]))
    ordered.write.mode("overwrite").options(**CSV_EXACT).csv(path)
    return read_series(df.sparkSession, path, series.schema).orderBy(*(order or [F.asc(x)]))


# CSV options that keep values exactly: a header line, and no trimming of
# leading or trailing white space (labels such as ' SOUTHERN' differ).
CSV_EXACT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_series(spark, path: str, schema: str | T.StructType) -> DataFrame:
    """Read an exported series back with its column types."""
    return spark.read.schema(schema).options(**CSV_EXACT).csv(path)
