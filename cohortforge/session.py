"""Spark session settings the jobs are tuned for, and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so zone-less timestamps never shift, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting, join
# strategy), and the UI off because batch runs never need a web server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortforge",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so that one shuffle partition stays around
    100-200 MB at the target data size (adaptive execution coalesces the rest).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Jobs that persist state (streams, incremental tables, fitted models) keep it
    under this folder so any executor can read it after a loss.  The library
    never falls back to a machine-local folder: if the setting is missing it
    raises and the caller must configure shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def sizing(input_bytes: int, cores: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Shuffle and split settings for an input of ``input_bytes`` on ``cores`` task slots.

    Scan splits of ``target_partition_bytes`` (128 MB) and as many shuffle
    partitions as the input has splits, at least two waves of tasks, so a
    partition fits comfortably in executor memory.  Adaptive execution then
    coalesces small partitions and splits skewed ones at run time.
    """
    splits = max(1, -(-input_bytes // target_partition_bytes))
    partitions = max(2 * cores, splits)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
