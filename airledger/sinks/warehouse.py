"""Warehouse sink: tables in the session catalog, in a database whose files sit under the output folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from airledger.session import output_dir

WAREHOUSE_DB = "airledger"
_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ensure_database(spark: SparkSession, db: str = WAREHOUSE_DB) -> str:
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{output_dir(spark).rstrip('/')}/warehouse/{db}.db'")
    return db


def qualified(name: str, db: str = WAREHOUSE_DB) -> str:
    """``db.name`` after checking the name; hyphens are not valid in catalog table names."""
    if not _TABLE_NAME.match(name):
        raise ValueError(f"table name {name!r} must use letters, digits and underscores only")
    return f"{db}.{name}"


def publish_dataframe(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite", db: str = WAREHOUSE_DB) -> str:
    """Save ``df`` as a warehouse table, replacing it by default, and return its qualified name."""
    ensure_database(spark, db)
    table = qualified(name, db)
    df.write.mode(mode).format("parquet").saveAsTable(table)
    return table
