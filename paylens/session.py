"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast), UTC session time, no web UI, and a disk-backed
# streaming state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits and post-shuffle partitions of about 256 MB: large enough to
    # keep task counts sane at 100 TB, small enough to sort in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Reliable checkpoint files are deleted once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (one row per payment id) lives in RocksDB, not on the JVM heap.
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Jobs run short streams that stop when caught up; unload their state stores soon after.
    "spark.sql.streaming.stateStore.maintenanceInterval": "15s",
}


def build_session(master: str | None = None, app_name: str = "paylens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, shared: str | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    ``shared`` is the folder for ``spark.checkpoint.dir``, where the cluster
    does not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if shared:
        builder = builder.config("spark.checkpoint.dir", shared)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Snapshots, published tables, stream checkpoints and lineage cuts are
    written below it, so every executor can reach them. A job that needs it
    fails with a clear message when it is unset.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/lineage")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/paylens/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Within it, streams start with the recommended state store, whatever the session has set."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
