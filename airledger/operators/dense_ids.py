"""Dense 1..N ids in a global sort order, computed in parallel.

A window ``row_number() OVER (ORDER BY ...)`` with no partition runs in a single task, which
does not survive a table that grows with the flights. Instead:

1. range-partition the rows on the full sort key and sort each partition (sampling picks the
   bounds, and since the input rows are distinct tuples a hot value cannot pin one partition);
2. cut the lineage with a reliable checkpoint, so partition contents and order are fixed even
   if an executor is lost and a task re-runs;
3. count rows per partition (one row per partition), turn the counts into running offsets, and
   broadcast that table, whose size is bounded by the partition count, not by the data;
4. id = offset of the partition + position inside the partition + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airledger.session import ensure_checkpoint_dir

_PID = "__dense_pid"
_POS = "__dense_pos"
_OFF = "__dense_off"


def _sort_expr(c: str | Column, nulls_first: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def assign_dense_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str,
    id_type: str = "bigint",
    num_partitions: int | None = None,
    nulls_first: bool = True,
) -> DataFrame:
    """Append ``id_col`` numbering the rows 1..N in ascending ``order_by`` order, with no gaps.

    Ties in ``order_by`` get distinct ids in an arbitrary order, so callers order by every column
    that distinguishes rows. The output is partitioned and sorted by the key.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_cols = [_sort_expr(c, nulls_first) for c in order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)

    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFF),
    )
    return (
        tagged.join(F.broadcast(offsets), _PID, "inner")
        .withColumn(id_col, (F.col(_OFF) + F.col(_POS) + F.lit(1)).cast(id_type))
        .drop(_PID, _POS, _OFF)
    )
