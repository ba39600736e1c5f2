"""Influence scores on a weighted graph: nodes pass their score on along their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import stored

DAMPING = 0.85
# Steps computed in one job before their result is stored.
STEPS_PER_JOB = 4


def influence(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """``node`` and ``score`` for each of ``nodes`` (node); ``links`` (source, target, weight) join different nodes.

    The score of a node is that of a random walk which follows a link with
    probability ``damping``, chosen by weight, and otherwise, or where no link
    leads on, jumps to any node.  Scores sum to 1.

    Every node starts with a score of 1 and sends ``damping`` of what reaches it on
    along its links; its score is the sum of all that reached it, scaled at
    the end.  The scaling also makes up for nodes without links.  Only nodes that
    something still reaches take part in a step, and steps end once no node
    gains more than ``tolerance`` of its score.
    """
    spark = nodes.sparkSession
    out = links.groupBy("source").agg(F.sum("weight").alias("_all"))
    shares = stored(
        links.join(out, "source").select("source", "target", (F.col("weight") * damping / F.col("_all")).alias("share")), "shares"
    )
    gained = shares.groupBy(F.col("target").alias("node")).agg(F.sum("share").alias("gain"))
    total = gained = stored(gained, "gains")
    while True:
        steps = [gained]
        for _ in range(STEPS_PER_JOB):
            sent = shares.join(steps[-1].withColumnRenamed("node", "source"), "source")
            steps.append(sent.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("share") * F.col("gain")).alias("gain")))
        # One row per node and step: what reached the node in that step.
        parts = total.withColumn("last", F.lit(False))
        for step in steps[1:]:
            parts = parts.unionByName(step.withColumn("last", F.lit(step is steps[-1])))
        sums = parts.groupBy("node").agg(F.sum("gain").alias("gain"), F.sum(F.when(F.col("last"), F.col("gain"))).alias("recent"))
        state = stored(sums, "gains")
        total = state.select("node", "gain")
        gained = state.where("recent > 0").select("node", F.col("recent").alias("gain"))
        largest = state.agg(F.max(F.col("recent") / (1 + F.col("gain")))).first()[0]
        if largest is None or largest <= tolerance:
            break
    scores = nodes.join(total, "node", "left").select("node", (1 + F.coalesce("gain", F.lit(0.0))).alias("score"))
    whole = scores.agg(F.sum("score").alias("_whole"))
    return scores.join(F.broadcast(whole)).select("node", (F.col("score") / F.col("_whole")).alias("score"))
