"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for hours and days, adaptive
# execution for runtime re-planning of joins and skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# State store of the streaming jobs unless the cluster chose one: RocksDB
# keeps window cells and event ids off the JVM heap, and changelog
# checkpointing uploads only each micro-batch's changes instead of a full
# snapshot.  A restarted query keeps the provider recorded in its checkpoint.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Apply the job settings plus the streaming defaults the session does
    not set itself."""
    configure(spark)
    for key, value in STREAMING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep their state, checkpoints and output tables under it, so that a
    lost executor or a restarted job finds them again.  It is read from the
    session (``spark.checkpoint.dir`` or the context's checkpoint folder) and
    never invented here.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``.

    Each run writes into its own folder, so a run only ever replaces files it
    wrote itself.
    """
    return f"{shared_dir(spark)}/bridgewatch/{job}-{uuid.uuid4().hex}"
