"""Position and previous values within an ordered group, without putting a whole group in one task.

``row_number`` and ``lag`` over ``PARTITION BY key`` sort each key's rows in one task, so a key
holding a large share of the rows becomes one huge task. Here the group is cut into buckets
along its order (a bucket column that never decreases as the order advances, such as the hour
of the ordering time). Rows are numbered and lagged inside (key, bucket); a small table with
one row per (key, bucket) - its row count and its last row's values - is then scanned in bucket
order to give each bucket its starting position and the values that precede its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from airledger.session import ensure_checkpoint_dir


def sequence_in_groups(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    carry: list[str],
    keep: list[str],
    position_col: str = "position",
    prev_prefix: str = "prev_",
) -> DataFrame:
    """The columns ``keep`` with ``position_col`` (1-based within ``keys`` in ascending ``order``, NULLs first) and
    ``prev_<c>`` for each ``c`` in ``carry`` (its value on the preceding row, NULL on the first).

    ``bucket`` names a column of ``df`` that is non-decreasing along ``order`` within a group.
    The rows are numbered inside their buckets once and kept in a reliable checkpoint; the
    per-bucket table and the result both start there, so the input is computed once. Input that is
    partitioned by ``keys`` and ``bucket`` and sorted by ``order`` is not shuffled or sorted again. A
    NULL key or bucket is a value like any other.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort = [F.col(c).asc_nulls_first() for c in order]
    inner = Window.partitionBy(*keys, bucket).orderBy(*sort)
    numbered = df.select(
        *dict.fromkeys([*keys, bucket, *keep, *carry]),
        F.row_number().over(inner).alias("_rn"),
        F.lead(F.lit(True)).over(inner).isNull().alias("_ends"),
        *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in carry],
    )
    # Structs are never NULL themselves and equal if their fields are, NULLs included.
    place = F.struct(*keys, bucket).alias("_place")
    rows = numbered.select(place, *dict.fromkeys([*keep, *carry]), "_rn", "_ends", *[f"_lag_{c}" for c in carry]).checkpoint()
    # The last row of a bucket has the bucket's count and the values that the next one starts from.
    across = Window.partitionBy(*[F.col("_place")[k] for k in keys]).orderBy(F.col("_place")[bucket])
    buckets = rows.filter("_ends").select(
        "_place",
        F.coalesce(F.sum("_rn").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *[F.lag(c).over(across).alias(f"_carry_{c}") for c in carry],
    )
    # The bucket table grows with groups x buckets, so it is never broadcast.
    joined = rows.join(buckets.hint("merge"), "_place", "inner")
    return joined.select(
        *keep,
        (F.col("_offset") + F.col("_rn")).cast("int").alias(position_col),
        *[
            F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prev_prefix}{c}")
            for c in carry
        ],
    )
