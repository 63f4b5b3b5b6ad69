"""Stage incident data as Parquet tables partitioned by year text.

A staged table lets year filters read only their partitions and lets every
later job read columns instead of parsing text. Writes go through Spark's
commit protocol, so a stopped job leaves no partial visible output:

- ``stage_incidents_by_year`` replaces the whole table.
- ``stage_incident_increment`` adds the reports that arrived in one load
  window. Each window writes into its own sub-partition and is recorded in a
  ledger after its write commits; re-running a window replaces exactly its
  own partitions, so a restart neither loses nor doubles rows.
- ``stage_incident_csv`` parses raw CSV export lines (see
  ``sources.csv_lines``) and stages the valid rows, quarantining the rest.

Hive-style partition folders cannot hold an empty string, so a row whose
year text is empty lands in the NULL partition; readers here restore the
empty text from the stored ``date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from blotter.functions.keys import year_text
from blotter.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA, YEAR_PARTITION
from blotter.sources.csv_lines import check_csv_lines, split_checked_lines

LOAD_WINDOW = "load_window"
LEDGER = "_load_windows"


def with_year(df: DataFrame) -> DataFrame:
    """Add ``the_year``: the last four characters of ``date``."""
    return df.withColumn(YEAR_PARTITION, year_text("date"))


def by_year(df: DataFrame) -> DataFrame:
    """Bring the rows of a year together before a partitioned write.

    Adaptive execution splits large years over several tasks and merges small ones,
    so files are neither tiny nor written by one task however uneven the years are.
    """
    return df.hint("rebalance", F.col(YEAR_PARTITION))


def _restore_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    fixed = F.when(
        F.col(YEAR_PARTITION).isNull() & F.col(date_col).isNotNull(), year_text(date_col)
    ).otherwise(F.col(YEAR_PARTITION))
    return df.withColumn(YEAR_PARTITION, fixed)


def read_year_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    years=None,
    date_col: str = "date",
) -> DataFrame:
    """Read a table partitioned by ``the_year`` (read back as text).

    ``years`` filters on the partition column itself, so only those
    partitions are listed and read.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if years is not None:
        df = df.where(F.col(YEAR_PARTITION).isin(list(years)))
    return _restore_year(df, date_col)


def staged_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType(
        INCIDENT_SCHEMA.fields
        + [T.StructField(YEAR_PARTITION, T.StringType(), True)]
        + (extra or [])
    )


def read_staged_incidents(spark: SparkSession, path: str, years=None) -> DataFrame:
    """The staged feed: all report columns plus ``the_year``."""
    return read_year_partitioned(spark, path, staged_schema(), years).select(
        *INCIDENT_COLUMNS, YEAR_PARTITION
    )


def stage_incidents_by_year(
    df: DataFrame, path: str, max_rows_per_file: int | None = None
) -> DataFrame:
    """Write every stored row once, plus ``the_year``, partitioned by it.

    A rerun replaces the table. ``max_rows_per_file`` caps the size of each file.
    """
    writer = by_year(with_year(df)).write.mode("overwrite").partitionBy(YEAR_PARTITION)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)
    return read_staged_incidents(df.sparkSession, path)


# ------------------------------------------------------------- increments


def window_id(since: dt.datetime, until: dt.datetime) -> str:
    """Stable name of the load window ``(since, until]``."""
    fmt = "%Y%m%dT%H%M%S%f"
    return f"{since.strftime(fmt)}_{until.strftime(fmt)}"


def finished_windows(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger of finished load windows, or None before the first one."""
    try:
        return spark.read.parquet(f"{path}/{LEDGER}")
    except AnalysisException:
        return None


def stage_incident_increment(
    df: DataFrame, path: str, since: dt.datetime, until: dt.datetime
) -> DataFrame:
    """Append the rows with ``since < ingested_at <= until`` to the staged table.

    The rows go to partitions ``the_year=<y>/load_window=<window>``, written
    with dynamic partition overwrite: a rerun of the window replaces its own
    partitions and nothing else, so rows that reached the input meanwhile are in the
    table after it. A window that overlaps a different one in the ledger would stage
    rows twice and is refused. Returns the window's rows (with ``the_year``).
    """
    if not since < until:
        raise ValueError("since must be earlier than until")
    spark = df.sparkSession
    name = window_id(since, until)
    increment = with_year(
        df.where(
            (F.col("ingested_at") > F.lit(since)) & (F.col("ingested_at") <= F.lit(until))
        )
    )
    ledger = finished_windows(spark, path)
    done = False
    if ledger is not None:
        meets = (F.col("since") < F.lit(until)) & (F.col("until") > F.lit(since))
        if not ledger.where(meets & (F.col("window") != name)).isEmpty():
            raise ValueError(f"load window {name} overlaps another one")
        done = not ledger.where(F.col("window") == name).isEmpty()
    (
        by_year(increment)
        .withColumn(LOAD_WINDOW, F.lit(name))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(YEAR_PARTITION, LOAD_WINDOW)
        .parquet(path)
    )
    if not done:
        record = spark.createDataFrame(
            [(name, since, until, dt.datetime.now(dt.timezone.utc))],
            "window string, since timestamp, until timestamp, finished_at timestamp",
        )
        record.coalesce(1).write.mode("append").parquet(f"{path}/{LEDGER}")
    return increment


def read_incremental_stage(spark: SparkSession, path: str, years=None) -> DataFrame:
    """A table built by ``stage_incident_increment``: report columns and ``the_year``."""
    schema = staged_schema([T.StructField(LOAD_WINDOW, T.StringType(), True)])
    return read_year_partitioned(spark, path, schema, years).select(
        *INCIDENT_COLUMNS, YEAR_PARTITION
    )


# --------------------------------------------------------------------- CSV

CSV_STAGED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
    + [
        T.StructField(c, T.StringType(), True)
        for c in (
            "incident_num",
            "category",
            "descript",
            "day_of_week",
            "date",
            "time",
            "district",
            "resolution",
            "address",
            "x",
            "y",
            "pd_id",
            "zone_a",
            "zone_b",
        )
    ]
    + [T.StructField(YEAR_PARTITION, T.StringType(), True)]
)


def read_staged_csv(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Staged CSV exports in canonical columns, with ``the_year`` as text."""
    return read_year_partitioned(spark, path, CSV_STAGED_SCHEMA, years).select(
        *CSV_STAGED_SCHEMA.fieldNames()
    )


def stage_incident_csv(lines: DataFrame, staged_path: str, quarantine_path: str) -> DataFrame:
    """Parse CSV export lines, stage valid rows by year, quarantine the rest.

    Both outputs are replaced on a rerun over the same lines. Every line is parsed
    once; the parsed lines stay on the executors' disks until both are written. Returns
    the staged rows read back from the table.
    """
    checked = check_csv_lines(lines).persist(StorageLevel.DISK_ONLY)
    valid, quarantine = split_checked_lines(checked)
    by_year(valid).write.mode("overwrite").partitionBy(YEAR_PARTITION).parquet(staged_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    checked.unpersist()
    return read_staged_csv(lines.sparkSession, staged_path)
