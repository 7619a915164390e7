"""Write layouts: range clustering so Parquet row groups carry tight min/max statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def cluster_by_range(df: DataFrame, cols: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``cols`` and sort each partition, so readers filtering on the leading
    column skip most files and row groups. Give a key fine enough to split (a date alone can
    pin a busy day into one partition; date plus flight key cannot)."""
    order = [F.col(c).asc_nulls_first() for c in cols]
    parted = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    return parted.sortWithinPartitions(*order)
