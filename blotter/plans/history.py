"""Keep every state that a report has been in, as load windows arrive.

A state begins with a copy that differs from the one before it in any column but its
arrival, and lasts until the next state begins. A window adds the states of its own
arrivals, as a partition of its own: nothing stored before is read or rewritten, so a
window costs its own size however long the history is. A window that stopped, or that runs
again, replaces its own partition. What follows from other windows is worked out on
reading: whether a window's first copy continues an earlier state, and when a state ended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.staging import LOAD_WINDOW, window_id

VALUES = [c for c in INCIDENT_COLUMNS if c not in ("pd_id", "ingested_at")]
_STORED = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField(LOAD_WINDOW, T.StringType())])


def _in_order() -> WindowSpec:
    return Window.partitionBy("pd_id").orderBy("ingested_at")


def state_beginnings(copies: DataFrame) -> DataFrame:
    """The copies that differ from the same report's copy before them, and the first ones.

    Columns are compared one by one: a row of all values would be shuffled beside them.
    """
    continues = F.lag("ingested_at").over(_in_order()).isNotNull()
    for name in VALUES:
        continues &= F.lag(name).over(_in_order()).eqNullSafe(F.col(name))
    return copies.withColumn("continues", continues).where(~F.col("continues")).drop("continues")


def add_window(reports: DataFrame, path: str, since: dt.datetime, until: dt.datetime) -> None:
    """Add the states of the copies with ``since < ingested_at <= until``.

    Windows do not overlap.
    """
    arrived = (F.col("ingested_at") > F.lit(since)) & (F.col("ingested_at") <= F.lit(until))
    began = state_beginnings(reports.where(arrived).select(*INCIDENT_COLUMNS))
    began.write.mode("overwrite").parquet(f"{path}/{LOAD_WINDOW}={window_id(since, until)}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state with ``valid_from`` and ``valid_to`` (NULL for a report's current state)."""
    stored = spark.read.schema(_STORED).parquet(path).select(*INCIDENT_COLUMNS)
    return state_beginnings(stored).select(
        "pd_id",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(_in_order()).alias("valid_to"),
        *VALUES,
    )


def keep_history(reports: DataFrame, path: str, limits: Sequence[dt.datetime]) -> DataFrame:
    """Add the windows between ``limits`` one after another and read the history."""
    for since, until in zip(limits, limits[1:], strict=False):
        add_window(reports, path, since, until)
    return read_history(reports.sparkSession, path)


#: The whole history at once, over a view called ``incident_reports``.
REPORT_HISTORY_SQL = f"""
WITH copies AS (SELECT DISTINCT * FROM incident_reports), compared AS (
    SELECT *, row({", ".join(VALUES)}) AS now, row_number() OVER w AS number,
        lag(row({", ".join(VALUES)})) OVER w AS before
    FROM copies WINDOW w AS (PARTITION BY pd_id ORDER BY ingested_at)
)
SELECT pd_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY pd_id ORDER BY ingested_at) AS valid_to,
    {", ".join(VALUES)}
FROM compared WHERE number = 1 OR before IS DISTINCT FROM now
"""
