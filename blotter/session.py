"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_shipped: set[str] = set()


def build_session(
    app_name: str = "blotter",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the analyses rely on.

    Adaptive execution stays on so Spark coalesces small shuffle partitions
    and splits skewed ones at run time. Session time zone is pinned to UTC so
    that instants (``ingested_at``) print and compare the same everywhere.
    The web UI is off: batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streams remember every report id; this store keeps them on disk, not on the heap.
        STATE_STORE_KEY: STATE_STORE,
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, whatever the session's own setting."""
    own = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, STATE_STORE)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, own)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep restart state there, so it must be the same folder in
    every session. A folder set with ``SparkContext.setCheckpointDir`` is used too; Spark
    adds a new subfolder to it per session, which is left out here. On a local master a
    missing setting means a scratch folder for this session; on a cluster it is an error,
    because no folder of one machine is shared.
    """
    context = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None) or context.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return context.getCheckpointDir().rpartition("/")[0]


def ship_package(spark: SparkSession) -> None:
    """Let Spark send this package to its Python workers, once per application.

    Analyses with array code run it in the workers, which may not have the package
    installed.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="package-"), "blotter")
        archive = shutil.make_archive(target, "zip", os.path.dirname(package), "blotter")
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
