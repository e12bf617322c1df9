"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# shuffle widths from runtime sizes and splits skewed join partitions; the
# session time zone only affects display, since every day and hour the
# library derives is computed from epoch seconds.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (deduplication keys, running totals) lives in RocksDB
    # on local disk and is checkpointed, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(app_name: str = "flowtally", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names for this application.

    Jobs that cut lineage or stage intermediate tables write below it, so that
    the data survives the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf_path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf_path:
            spark.sparkContext.setCheckpointDir(conf_path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder; its own temporary
        # folder is reachable by every (in-process) executor.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowtally-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a folder every "
            "executor can reach) before running this job")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/flowtally/{name}-{uuid.uuid4().hex[:12]}"
