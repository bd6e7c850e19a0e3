"""Spark session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or publish tables write
under the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder, which is what
tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime coalescing,
# broadcast conversion by measured size, skew-join splitting), UTC session
# time, Arrow for the few pandas steps, and an off-heap state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keyed streaming state (first-seen tickets) grows with distinct keys;
    # RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ticketlake",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value):
    """Another value of a session setting for the jobs in the ``with`` block; the session then gets its own back."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming progress and published tables.

    Uses the session's checkpoint folder.  A local session without one gets a
    fresh temporary folder; a cluster session without one is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ticketlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the work root that no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def ship_with_tasks(module) -> None:
    """Send ``module``'s functions to Python workers by value.

    Functions that run inside tasks (``mapInPandas`` and state functions)
    are then self-contained, so executors need only pandas, not this
    package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def checkpointed(df):
    """``df`` materialised to the shared checkpoint folder, lineage cut.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike local ones.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def sizing_conf(input_bytes: int, total_cores: int,
                split_bytes: int = 256 * 1024 * 1024, max_partitions: int = 20_000) -> dict:
    """File-split and shuffle sizing for a run over ``input_bytes`` of input.

    Scan splits of ``split_bytes``; an initial shuffle width of one partition
    per split (at least three per core, at most ``max_partitions``), which
    adaptive execution then coalesces towards ``split_bytes`` per partition
    once it has measured the real shuffle sizes.
    """
    splits = -(-int(input_bytes) // split_bytes)
    width = min(max(splits, 3 * int(total_cores)), max_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
    }
