"""Session helpers: shared locations for checkpoints and job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Jobs that cut lineage
    (``DataFrame.checkpoint``) or need scratch space write below it, so the
    data survives the loss of any executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that checkpoint"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` follow the session setting."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Settings these jobs are written for on a large cluster: adaptive
# execution re-plans joins and partition counts from run-time sizes and
# splits skewed join partitions; scans read large splits.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set ``RECOMMENDED_CONF`` on a session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
