"""Session settings and the shared working folder.

Jobs that write intermediate tables, checkpoints or sink output put them under
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "riverbed",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and the UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to a live session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  A local session without it gets a new
    folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="riverbed-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/riverbed-work/{name}-{uuid.uuid4().hex[:12]}"
