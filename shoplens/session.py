"""Spark session defaults and shared-folder helpers.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every seen event id (a watermark would drop
    # genuinely late deliveries); RocksDB keeps that state on local disk with
    # checkpointed changelogs instead of in the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "shoplens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the operators rely on.

    Times are UTC; AQE coalesces small shuffles and splits skewed join
    partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def table_dir(spark: SparkSession, name: str) -> str:
    """The fixed place of a job's stored tables, which every run of the job replaces."""
    return f"{shared_dir(spark)}/shoplens/tables/{name}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shoplens/{purpose}-{uuid.uuid4().hex[:12]}"
