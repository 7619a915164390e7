"""Session helpers: a local session for tests and tools, and the shared folders a job writes to.

On a cluster the folders come from the session: ``spark.checkpoint.dir`` for lineage cuts and
``spark.airledger.output.dir`` for job outputs, which go below the warehouse folder when it is
unset. Only a session in one process (tests, a laptop) gets fresh scratch folders instead.
"""

from __future__ import annotations

import os
import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.airledger.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WAREHOUSE_DIR_CONF = "spark.sql.warehouse.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "airledger") -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("AIRLEDGER_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    """Whether tasks run in the driver's own process; those of ``local-cluster`` do not."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting a scratch one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="airledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder for job outputs (Parquet datasets, stream sinks, warehouse tables)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    if not _is_local(spark):
        return f"{spark.conf.get(WAREHOUSE_DIR_CONF).rstrip('/')}/airledger-out"
    configured = tempfile.mkdtemp(prefix="airledger-out-")
    spark.conf.set(OUTPUT_DIR_CONF, configured)
    return configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the output root for one run of a job; Spark creates it on writing."""
    return f"{output_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"
