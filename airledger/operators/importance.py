"""How central each node of a weighted network is, by PageRank computed in Spark until it settles.

A node passes its score on in proportion to its links' weights. What nodes without outgoing links hold goes to
all nodes alike; leaving it out of the iteration and scaling the scores to a sum of 1 at the end
gives the same result. The change of one round bounds all later ones, so the rounds end once no
score can be off by more than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airledger.session import ensure_checkpoint_dir

#: Rounds computed in one job.
_ROUNDS = 4


def node_importance(links: DataFrame, damping: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """(node, score, weight_out, weight_in) from links (source, target, weight > 0); ``tolerance`` is relative."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    ends = F.inline(F.array(
        F.struct(F.col("source").alias("node"), F.col("weight").alias("w_out"), F.lit(0).cast("long").alias("w_in")),
        F.struct(F.col("target").alias("node"), F.lit(0).cast("long").alias("w_out"), F.col("weight").alias("w_in")),
    ))
    nodes = links.select(ends).groupBy("node").agg(F.sum("w_out").alias("weight_out"), F.sum("w_in").alias("weight_in")).checkpoint()
    shares = links.join(nodes.select(F.col("node").alias("source"), "weight_out"), "source")
    shares = shares.select("source", F.col("target").alias("node"), (F.col("weight") / F.col("weight_out")).alias("share")).checkpoint()
    scores = nodes.select("node", F.lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(_ROUNDS):
            before = scores
            passed = scores.withColumnRenamed("node", "source").join(shares, "source").groupBy("node").agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
            scores = nodes.select("node").join(passed, "node", "left").select("node", (1 + damping * F.coalesce("passed", F.lit(0.0))).alias("score"))
        scores = scores.join(before.withColumnRenamed("score", "before"), "node").checkpoint()
        change, total = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")).first()
        scores = scores.drop("before")
        if change is None or change * damping / (1 - damping) <= tolerance:  # every score is at least 1
            return nodes.join(scores, "node").select("node", (F.col("score") / F.lit(total)).alias("score"), "weight_out", "weight_in")
