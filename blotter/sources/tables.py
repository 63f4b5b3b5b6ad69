"""Readers for the stored tables.

Readers take paths from the caller. Those of Parquet tables are lazy: nothing is read
until an action runs, and Catalyst prunes the columns and pushes filters into the scan.
Readers of raw exports number the lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.joins import join_small
from blotter.schema import (
    CSV_CANONICAL_COLUMNS,
    CSV_LINE_SCHEMA,
    INCIDENT_COLUMNS,
    POLICE_DISTRICT_SCHEMA,
)
from blotter.sources.csv_lines import parse_csv_lines


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The staged report feed (one row per stored copy of a report)."""
    return spark.read.parquet(path).select(*INCIDENT_COLUMNS)


def read_police_districts(spark: SparkSession, path: str) -> DataFrame:
    """The reference list of police districts."""
    return spark.read.parquet(path).select(*POLICE_DISTRICT_SCHEMA.fieldNames())


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of CSV exports: ``file_name``, ``line_no``, ``line``."""
    return spark.read.parquet(path).select(*CSV_LINE_SCHEMA.fieldNames())


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of CSV exports: ``file_name``, ``line_no``, ``line``.

    ``path`` is a file, a folder or a pattern. In a folder partitioned by ``file_name``
    the files go by that name, elsewhere by their own. Large files are read in blocks by
    many tasks; each line's number is its place in its block after all lines of the
    file's earlier blocks. The lines are checkpointed before that, because Spark may cut
    a file into other blocks when it reads it again.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name" if "file_name" in text.columns else "_metadata.file_name")
    lines = text.select(
        name.cast("string").alias("file_name"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    ).checkpoint()
    earlier = Window.partitionBy("file_path").orderBy("block")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_path", "block")
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    )
    return join_small(lines, blocks, ["file_path", "block"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Valid records of CSV exports in canonical columns, all nullable strings.

    Every file follows its own header, so files of one folder may name, order and number
    their columns differently; see ``csv_lines`` for the rules. A header that a file lacks
    gives a NULL column.
    """
    valid, _ = parse_csv_lines(read_export_lines(spark, path))
    return valid.select(*CSV_CANONICAL_COLUMNS)


def register_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register the stored tables as temporary views named after them.

    SQL over the views (``spark.sql``) composes with DataFrame calls; both
    compile to the same plans. Registering stores a plan, not data.
    """
    readers = {
        "incident_reports": read_incidents,
        "incident_csv_lines": read_csv_lines,
        "police_districts": read_police_districts,
    }
    views = {}
    for name, reader in readers.items():
        df = reader(spark, table_path(folder, name))
        df.createOrReplaceTempView(name)
        views[name] = df
    return views
