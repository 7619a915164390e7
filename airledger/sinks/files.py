"""File sinks: Parquet datasets written in parallel, optionally as one part file."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. ``single_file`` shuffles into one part at the end only, so the work
    upstream stays parallel; use it for small published outputs, not for flight-sized tables."""
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
