"""Session construction and job output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution with skew splitting, UTC
# session zone for display, no web UI, and streaming state kept in RocksDB
# (spilled to local disk, committed to the checkpoint folder as changelogs)
# rather than in executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs refuse to run without one rather than fall back to a machine-local
    path that executors on other hosts could not see.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
