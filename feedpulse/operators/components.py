"""Connected components of an undirected graph of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b): node and ``component_id``, the smallest node it reaches.

    Each round joins every node's larger neighbours, then its smaller ones, to
    the smallest node around it, until the links form stars.  The number of
    rounds grows with the logarithm of the longest path.  Every round is stored,
    so lost executors repeat one round at most, and only two counts per round
    reach the driver.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = materialize(stars, "links"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(near, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        stars = materialize(small.select("l.*").where("a <> b").distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(roots.select("node", F.col("node").alias("component_id")))
