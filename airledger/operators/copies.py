"""Distinct rows that stay together by key, for tables that are joined or numbered by that key next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def distinct_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The distinct rows of ``df``, partitioned by ``keys`` and sorted by ``keys`` and ``order``.

    ``distinct()`` shuffles by all columns, so a join or window on ``keys`` has to shuffle the rows
    again. Here they are shuffled by ``keys`` alone and sorted, which brings copies side by side, and
    what follows on ``keys`` needs neither another shuffle nor another sort. ``order`` holds all
    columns that are not keys, by default as they stand in ``df``. Nulls are equal to each other,
    and -0.0 becomes 0.0, as in ``distinct()``.
    """
    order = order or [c for c in df.columns if c not in keys]
    plain = df.withColumns({c: F.col(c) + F.lit(0.0) for c, kind in df.dtypes if kind == "double"})
    rows = Window.partitionBy(*keys).orderBy(*order)
    # Copies share a rank, the row number of the first of them.
    return plain.withColumn("_first", F.rank().over(rows) == F.row_number().over(rows)).filter("_first").drop("_first")
