"""Join helpers: left joins that cannot skew on NULL keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def spread_null_key(key: Column, salt_cols: list[str]) -> Column:
    """A join key whose NULLs are replaced by distinct values that match nothing.

    Rows with a NULL key never match in an equi-join, but they all hash to one shuffle
    partition. Prefixing a hash of the row with a control character (real keys never start
    with one) spreads them over all partitions and keeps them unmatched.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), F.xxhash64(*salt_cols).cast("string")))


def original_key(spread: Column) -> Column:
    """The key that ``spread_null_key`` was given, NULLs included."""
    return F.when(~spread.startswith("\u0000"), spread)
