"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from airledger.session import ensure_checkpoint_dir


def shared_folder(df: DataFrame) -> str:
    """A new folder name below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write the rows once and read them back: later plans start there and know the table's size."""
    path = shared_folder(df)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
