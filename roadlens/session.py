"""Spark session construction and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every roadlens job relies on:
# * adaptive execution re-plans joins from runtime sizes, coalesces small
#   shuffle partitions towards the advisory size and splits skewed join
#   partitions;
# * all time arithmetic is in UTC (crash timestamps are UTC wall-clock values);
# * streaming state lives in RocksDB, so millions of crash or submission keys
#   stay off the JVM heap, and session windows merge within a task before
#   their shuffle, which absorbs an agency with a large share of submissions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "roadlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the roadlens defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Jobs that cut lineage or keep streaming progress write
    below it, so on a cluster it must be on storage every executor can reach
    and it is required.  Only a local-mode session (driver and executors in
    one process) without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running jobs that checkpoint or write "
                "intermediate tables")
        root = tempfile.mkdtemp(prefix="roadlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/roadlens/{name}-{uuid.uuid4().hex[:12]}"
