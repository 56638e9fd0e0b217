"""Session helpers: building a session and locating the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.dwforge.outputRoot"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "dwforge") -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE with skew-join splitting, runtime
    bloom filters for selective joins, UTC session time, the RocksDB state store for streaming state
    and no web UI. The number of shuffle partitions is the cluster's own unless given."""
    builder = SparkSession.builder
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names. A local session without one gets a scratch folder;
    on a cluster that is an error, as executors don't share local folders."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="dwforge-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: the session setting ``spark.dwforge.outputRoot``
    when present, otherwise a ``dwforge`` folder beside the shared checkpoints."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return os.path.dirname(base) + "/dwforge-output" if "/" in base else base + "/dwforge-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or overwrite folders."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
