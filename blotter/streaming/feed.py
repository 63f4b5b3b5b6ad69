"""Structured Streaming jobs over the arriving report feed.

The feed is a folder where new Parquet files of reports land; the file
source picks them up oldest first, so micro-batches follow arrival order.
Every job keeps its progress in a checkpoint folder and writes through a sink
that is exactly-once across restarts:

- File sinks (staging, alerts, windows) commit each batch in their metadata
  log together with the source offsets; readers of the sink folder see only
  committed files.
- Batch-keyed writes (running counts, de-duplication) replace exactly what
  their batch wrote before, so a batch replayed after a restart writes the
  same rows again.

Each ``start_*`` function returns the running ``StreamingQuery``. The
default trigger processes everything available and stops; pass e.g.
``{"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import occurrence_epoch_seconds
from blotter.plans.temporal import LATE_AFTER_HOURS, delay_micros
from blotter.schema import INCIDENT_SCHEMA
from blotter.session import state_on_disk
from blotter.sources.staging import with_year

AVAILABLE_NOW = {"availableNow": True}
#: Columns of the alerts and the windows; a table to which nothing was written has no other
#: record of them.
ALERT_SCHEMA = "pd_id long, ingested_at timestamp, pd_district string, delay_hours double"
WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, district string, num_of_crime long"
)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The report files landing in ``folder`` as a stream, in arrival order.

    ``file_glob`` limits the stream to matching file names, e.g. one table's
    file in a folder holding several tables.
    """
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition=None):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if partition:
        writer = writer.partitionBy(partition)
    return writer.start()


# ------------------------------------------------------------ running counts


def start_category_counts(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep per-category row counts up to date; publish them after each batch.

    The counts live in the streaming state store (one row per category), so
    each batch costs its own size. After each batch the complete counts
    replace the table at ``table_path``; replaying a batch after a restart
    writes the same snapshot, so nothing is lost or doubled.
    """
    counts = stream.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    # Until the first file lands, the published counts are an empty table.
    none = stream.sparkSession.createDataFrame([], counts.schema)
    none.write.mode("ignore").parquet(table_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


# ------------------------------------------------------------------ staging


def start_stage_reports(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Land arriving reports in the table partitioned by ``the_year``, exactly once.

    Read it with ``sources.staging.read_staged_incidents``.
    """
    return _file_sink(with_year(stream), table_path, checkpoint, trigger, "the_year")


# ---------------------------------------------------------- de-duplication


def start_report_dedup(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Pass each report id downstream once, as its earliest-arriving copy.

    The state store keeps the earliest copy of every id with the times of the first
    and the last micro-batch that held it (several copies may arrive in one batch;
    the built-in streaming de-duplication keeps whichever it meets first, not the
    earliest). An id is new where the two times are equal. New rows are written as
    partition ``batch_id=<n>`` of the sink; a batch replayed after a restart has its
    old time and replaces only its own partition, so no id is emitted twice. A batch
    costs its own size: nothing emitted before is read again.
    """
    report = F.struct(*stream.columns).alias("report")
    seen = stream.select("pd_id", "ingested_at", report, F.current_timestamp().alias("seen"))
    firsts = seen.groupBy("pd_id").agg(
        F.min_by("report", "ingested_at").alias("report"),
        F.min("seen").alias("first_batch"),
        F.max("seen").alias("last_batch"),
    )

    def emit_first_arrivals(batch: DataFrame, batch_id: int) -> None:
        (
            batch.where(F.col("first_batch") == F.col("last_batch"))
            .select("report.*", F.lit(batch_id).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    # Until the first file lands, there is an empty table to read.
    columns = T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])
    none = stream.sparkSession.createDataFrame([], columns)
    none.write.mode("ignore").partitionBy("batch_id").parquet(table_path)
    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(emit_first_arrivals)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # One copy of every report is remembered: too much for the executors' heap.
    with state_on_disk(stream.sparkSession):
        return writer.start()


def read_first_arrivals(spark: SparkSession, table_path: str, with_batch: bool = False) -> DataFrame:
    """The de-duplicated reports written by ``start_report_dedup``."""
    schema = T.StructType(INCIDENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(schema).parquet(table_path)
    return df if with_batch else df.select(*INCIDENT_SCHEMA.fieldNames())


# -------------------------------------------------------------------- alerts


def late_reports(stream: DataFrame, limit_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Rows whose arrival is more than ``limit_hours`` after the occurrence.

    Occurrence is the strictly parsed date and time taken as UTC; rows where
    either is missing or invalid are skipped.
    """
    delay = delay_micros() / F.lit(3_600_000_000.0)
    return stream.select(
        "pd_id", "ingested_at", "pd_district", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > F.lit(float(limit_hours)))


def start_late_report_alerts(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    limit_hours: float = LATE_AFTER_HOURS,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit an alert row for every late report as it arrives, exactly once."""
    return _file_sink(late_reports(stream, limit_hours), table_path, checkpoint, trigger)


# ------------------------------------------------------------------- windows


def hourly_district_windows(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Counts per district in one-hour windows of occurrence time.

    A report counts if it arrived within ``lateness`` of its occurrence. That is
    decided row by row, so the counts do not depend on how the feed is cut into
    micro-batches. The watermark trails the latest occurrence by the same time: with
    reports in order of arrival it never drops one that counts. A window is emitted
    once the watermark passes its end. Rows without a valid occurrence, or with one
    after their arrival (mistyped future dates), take no part.
    """
    occurred = F.timestamp_seconds(occurrence_epoch_seconds("date", "time"))
    return (
        stream.select(
            occurred.alias("occurred_at"), F.col("pd_district").alias("district"), "ingested_at"
        )
        .where(F.col("ingested_at") >= F.col("occurred_at"))
        .where(F.col("ingested_at") <= F.col("occurred_at") + F.expr(f"INTERVAL {lateness}"))
        .withWatermark("occurred_at", lateness)
        .groupBy(F.window("occurred_at", "1 hour"), "district")
        .agg(F.count(F.lit(1)).alias("num_of_crime"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "district",
            "num_of_crime",
        )
    )


def start_hourly_district_windows(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    lateness: str = "7 days",
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write each closed hourly district window once."""
    return _file_sink(hourly_district_windows(stream, lateness), table_path, checkpoint, trigger)


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
