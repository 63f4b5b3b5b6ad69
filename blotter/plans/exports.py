"""Basic counts straight from a folder of raw CSV exports.

The folder is read with every file's own header. Its records are staged by year and its
bad lines put in quarantine (see ``sources.csv_lines``), then one pass over the staged
columns counts the records of every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.keys import hour_text, in_zone, year_month_text, year_text
from blotter.operators.grouping import count_by
from blotter.sources.staging import stage_incident_csv
from blotter.sources.tables import read_export_lines


def count_reports(records: DataFrame) -> DataFrame:
    """Records per label for each report: ``report``, ``label``, ``num_of_crime``.

    Reports are ``category``, ``district``, ``resolution`` (exact text), ``month``
    (``yyyy-MM``), ``hour``, and ``zone_year`` for records inside the flagged zone. A NULL
    value has the label NULL. Each task sums up its own labels before the shuffle.
    """
    labels = {
        "category": F.col("category"),
        "district": F.col("district"),
        "resolution": F.col("resolution"),
        "month": year_month_text("date"),
        "hour": hour_text("time"),
    }
    entries = [
        F.struct(F.lit(report).alias("report"), label.alias("label"))
        for report, label in labels.items()
    ]
    in_year = F.struct(F.lit("zone_year").alias("report"), year_text("date").alias("label"))
    zone = F.when(in_zone(), F.array(in_year)).otherwise(F.array().cast("array<struct<report:string,label:string>>"))
    return count_by(
        records.select(F.inline(F.concat(F.array(*entries), zone))), ["report", "label"]
    )


def report_export_folder(
    spark: SparkSession, exports_path: str, staged_path: str, quarantine_path: str
) -> DataFrame:
    """Stage the exports at ``exports_path``, quarantine their bad lines, count the records."""
    lines = read_export_lines(spark, exports_path)
    return count_reports(stage_incident_csv(lines, staged_path, quarantine_path))
