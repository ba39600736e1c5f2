"""Approximate window statistics for vocabularies and audiences too large for exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import ranking, records, sketches
from feedpulse.operators.windows import MINUTE_MS, label_ms
from feedpulse.plans.words import TOP_N, words_of
from feedpulse.session import prepare
from feedpulse.sources import tables

# Relative count error of the approximate top words: estimates are within eps * N.
TOP_WORDS_EPS = 0.001


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Per sliding one-minute window: exact tokens and estimated distinct words."""
    prepare(spark)
    words = words_of(records.text_records(tables.post_messages(spark, base)))
    est = sketches.distinct_per_window(words, "word", [])
    return est.select("window_start_ms", F.col("rows").alias("tokens"), "distinct_est")


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    """Per user language and minute: exact posts and estimated distinct accounts."""
    prepare(spark)
    d = records.decode(tables.post_messages(spark, base), ["event_ms", "has_lang", "user_lang", "user_id"])
    d = records.usable(d).where(F.col("has_lang") & F.col("user_id").isNotNull())
    d = records.distinct_records(d.select("partition", "offset", "event_ms", F.col("user_lang").alias("lang"), "user_id"))
    est = sketches.distinct_per_tumbling(d, "user_id", ["lang"], size_ms=MINUTE_MS)
    return est.select(
        "lang", F.col("window_start_ms").alias("minute_start_ms"), F.col("rows").alias("posts"), F.col("distinct_est").alias("users_est")
    )


def approx_top_words(spark: SparkSession, base: str, eps: float = TOP_WORDS_EPS) -> DataFrame:
    """Per label, ten words ranked by a frequent-items estimate within ``eps`` times the window's tokens."""
    prepare(spark)
    words = words_of(records.text_records(tables.post_messages(spark, base)))
    # Twice the list length as candidates, so ties at the cut are ranked by word.
    hh = sketches.heavy_hitters(words, eps, candidates=2 * TOP_N)
    hh = hh.withColumn("label_ms", label_ms(F.col("window_start_ms")))
    ranked = ranking.top_n(hh, ["label_ms"], [F.desc("est"), F.asc("word")], TOP_N)
    return ranked.select("label_ms", F.col("rank").cast("int").alias("rank"), "word", "est")
