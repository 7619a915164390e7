"""Distinct rows that are shuffled by their key only."""

from pyspark.sql import Window, functions as F

from airledger.operators.copies import distinct_by_key


def test_keeps_the_rows_that_distinct_keeps(spark):
    some = [("a", 1, 0.0), ("a", 1, -0.0), ("a", 1, None), ("a", None, 2.0), (None, 1, 2.0), (None, None, None), ("b", 1, float("nan"))]
    df = spark.createDataFrame(some * 3 + [("a", 2, 1.5)], "k string, n int, x double").repartition(5)
    written = lambda rows: sorted(map(str, rows.collect()))  # as text, -0.0 and 0.0 differ
    assert written(distinct_by_key(df, ["k"])) == written(df.distinct())
    assert written(distinct_by_key(df, ["k", "n"])) == written(df.distinct())
    assert distinct_by_key(df.limit(0), ["k"]).count() == 0


def test_numbering_by_the_key_needs_no_other_shuffle_or_sort(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), "id", (F.col("id") % 3).alias("n"))
    rows = distinct_by_key(df, ["k"], ["n", "id"])
    plan = rows.withColumn("at", F.row_number().over(Window.partitionBy("k").orderBy("n", "id")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1
