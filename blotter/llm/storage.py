"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.session import checkpoint_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder; no two calls return the same one."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet and return it as read back, with its lineage cut.

    A lost executor then costs at most the tasks that it was running.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
