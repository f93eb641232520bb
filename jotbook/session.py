"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall-clock times, adaptive execution with
# skew-join splitting (one note can draw a large share of all traffic).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (seen seqs, per-note facts) lives in RocksDB, off the
    # JVM heap, so it can grow with the log.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply JOB_SETTINGS to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir``) or the SparkContext.
    Where neither is set, a session in local mode (one machine) gets a new
    temporary folder; on a cluster this raises, since every machine has to see
    the folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jotbook-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "shared folder before running jobs that write tables")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back, cutting its lineage.

    Unlike an RDD checkpoint, the written table is columnar: later reads
    prune columns and push filters into the scan. If an executor is lost
    later, its partitions are re-read from the shared folder, not
    recomputed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
