"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on. UTC keeps calendar days and minute
# buckets stable; AQE re-plans joins and coalesces shuffle partitions at run
# time; skew-join splitting keeps a hot user from stalling one task. Stream
# state (message keys within the dedup horizon, recent documents) lives in
# RocksDB on local disk, not on the executor heap, and is checkpointed as
# changelogs, so it can grow with the volume. Unions that keep their inputs'
# partitioning fail when adaptive execution merges partitions of one input.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "freshet", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    under this folder, so that they survive the loss of an executor and are
    visible to every node.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for checkpoints and work tables"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/freshet/{job}/{uuid.uuid4().hex}"
