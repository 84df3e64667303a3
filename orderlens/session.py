"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings for a large cluster: adaptive execution re-plans joins from real
# shuffle sizes, splits skewed partitions and coalesces small ones, so the
# shuffle partition count is a ceiling sized for the largest stage and each
# task reads about 256 MB. Streaming state lives in RocksDB on local disk,
# checkpointed to the shared folder, so it can outgrow executor memory.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark removes checkpointed RDD files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the cluster settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it.

    The folder comes from the session's ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh temporary folder; a cluster
    session without it is an error, because executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="orderlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for durable job state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or os.path.dirname(checkpoint_dir(spark))
    return os.path.join(base.removeprefix("file:"), "orderlens", *parts)
