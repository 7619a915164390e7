"""Publishing finished output folders to the warehouse, skipping unfinished ones.

A folder is finished when it holds the ``_SUCCESS`` marker a completed Spark write leaves and
at least one data part. Finished folders are loaded into a warehouse table named after the
folder (hyphens become underscores), replacing the table; the rest are reported, not loaded.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from airledger.sinks.warehouse import publish_dataframe

STATUS_SCHEMA = "folder string, table_name string, status string, rows bigint"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_state(spark: SparkSession, folder: str) -> str:
    """'ready', 'missing_folder', 'missing_success' or 'missing_parts'."""
    fs, p = _filesystem(spark, folder)
    if not fs.exists(p):
        return "missing_folder"
    if not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
        return "missing_success"
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.startswith("part-"):
            return "ready"
    return "missing_parts"


def table_name_for(folder: str) -> str:
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    base = re.sub(r"\.parquet$", "", base)
    return re.sub(r"[^A-Za-z0-9_]", "_", base)


def publish_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Load each finished Parquet folder into the warehouse; one status row per folder."""
    report = []
    for folder in folders:
        state = folder_state(spark, folder)
        name = table_name_for(folder)
        if state != "ready":
            report.append((folder, name, state, None))
            continue
        df = spark.read.parquet(folder)
        publish_dataframe(spark, df, name)
        report.append((folder, name, "published", spark.table(f"airledger.{name}").count()))
    return spark.createDataFrame(report, STATUS_SCHEMA)
