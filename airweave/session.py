"""Session settings every job relies on.

The jobs read and write instants in UTC, parse JSON bodies that may repeat a
key (the last value wins), decode Windows-1252 bulletin files and keep small
top-k filters as partial limits before the shuffle.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from airweave.functions.joins import BROADCAST_THRESHOLD_BYTES

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Lets the yearly 10,000-row backfill cap run as a partial limit per task.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Size checks before a dimension side is broadcast (see airweave.functions.joins).
    "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD_BYTES),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD_BYTES),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local test run), a fresh folder is made and
    set, so ``DataFrame.checkpoint`` and the written work tables always land
    in one place that every executor can reach.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = configured or tempfile.mkdtemp(prefix="airweave-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one job's written tables."""
    import uuid

    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
