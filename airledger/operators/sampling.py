"""Repeatable weighted sampling with replacement, as a bucketed range join.

``DataFrame.sample`` takes no weights. Here each item owns the half-open range [W(k-1), W(k)) of
the running sum of its weight, in key order. Draw ``i`` is the first 15 hex digits of
``md5('{seed}:{i}')`` read as an integer, modulo the total weight, so draws repeat exactly for a
seed on any engine. Finding the range that holds a draw is a range join; it becomes an
equi-join by cutting the weight axis into fixed-width buckets: each item is listed under every
bucket its range touches (at most items + buckets rows), each draw under its one bucket, and the
range test then picks exactly one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from airledger.session import ensure_checkpoint_dir


def draw_positions(spark, n: int, seed: int, total: int) -> DataFrame:
    """``n`` draws (0..n-1), each a position in [0, total)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    as_int = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return spark.range(n).select(F.col("id").alias("draw"), F.pmod(as_int, F.lit(total)).alias("_pos"))


def weighted_draws(items: DataFrame, key_cols: list[str], weight_col: str, n: int, seed: int, buckets: int = 1024) -> DataFrame:
    """``n`` draws of ``items`` with replacement in proportion to ``weight_col``; zero weights never drawn.

    The running sum is a window over the item table, whose size is bounded by the number of
    distinct keys (route pairs here), not by the data the weights were counted from.
    """
    spark = items.sparkSession
    weighted = items.filter(F.col(weight_col) > 0).select(*key_cols, F.col(weight_col).cast("bigint").alias("_w"))
    running = F.sum("_w").over(Window.orderBy(*key_cols).rowsBetween(Window.unboundedPreceding, 0))
    ensure_checkpoint_dir(spark)
    # Kept, so that the total and the draws do not count the items again.
    ranges = weighted.select(*key_cols, (running - F.col("_w")).alias("_lo"), running.alias("_hi")).checkpoint()
    total_row = ranges.agg(F.max("_hi").alias("t")).first()
    total = int(total_row["t"]) if total_row and total_row["t"] is not None else 0
    if total == 0 or n <= 0:
        return spark.createDataFrame([], "draw bigint").select("draw", *[F.lit(None).cast("string").alias(c) for c in key_cols]).limit(0)
    width = -(-total // buckets)
    by_bucket = ranges.select(
        *key_cols, "_lo", "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width))).alias("_b"),
    )
    draws = draw_positions(spark, n, seed, total).withColumn("_b", F.floor(F.col("_pos") / width))
    joined = draws.join(by_bucket, "_b").filter((F.col("_lo") <= F.col("_pos")) & (F.col("_pos") < F.col("_hi")))
    return joined.select("draw", *key_cols)
