"""Batch jobs that count topic records per key and event-time window.

Every function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.  All of them decode each message once,
drop stored copies on the narrow decoded rows and aggregate with map-side
partial counts, so a hot language or account never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.time import utc_ntz_to_ms, window_start
from feedpulse.operators import ranking, records
from feedpulse.operators.lateness import arrival_watermark
from feedpulse.operators.windows import MINUTE_MS, TEN_SECONDS_MS, tumbling_counts
from feedpulse.session import prepare
from feedpulse.sources import tables


def language_counts_of(
    messages: DataFrame, size_ms: int = TEN_SECONDS_MS, require_text: bool = False
) -> DataFrame:
    """Records per user language and tumbling window: count, lang, window_start_ms."""
    recs = records.language_records(messages, require_text)
    return tumbling_counts(recs, ["lang"], size_ms=size_ms).select("count", "lang", "window_start_ms")


def streamed_against_batch(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Compare language counts of a stream with those of a batch over the same records.

    Columns: lang, window_start_ms, batch_count, stream_count and missing, what
    the stream left out.  A window that either side lacks counts zero there.
    """
    key = ["lang", "window_start_ms"]
    sides = batch.select(*key, F.col("count").alias("b"), F.lit(0).cast("bigint").alias("s")).unionByName(
        streamed.select(*key, F.lit(0).cast("bigint").alias("b"), F.col("count").alias("s"))
    )
    both = sides.groupBy(*key).agg(F.sum("b").alias("batch_count"), F.sum("s").alias("stream_count"))
    return both.withColumn("missing", F.col("batch_count") - F.col("stream_count"))


def language_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per user language in 10-second tumbling event-time windows."""
    prepare(spark)
    return language_counts_of(tables.post_messages(spark, base))


def language_counts_by_minute(spark: SparkSession, base: str) -> DataFrame:
    """Language counts rolled up to one-minute windows, with each language's share of the minute."""
    prepare(spark)
    per = language_counts_of(tables.post_messages(spark, base), MINUTE_MS)
    per = per.withColumnRenamed("window_start_ms", "minute_start_ms")
    total = F.sum("count").over(Window.partitionBy("minute_start_ms"))
    return per.select("lang", "minute_start_ms", "count", (F.col("count") / total).alias("share"))


def top_languages_per_window(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` busiest user languages of every 10-second window."""
    prepare(spark)
    counts = language_counts_of(tables.post_messages(spark, base))
    ranked = ranking.top_n(counts, ["window_start_ms"], [F.desc("count"), F.asc("lang")], n)
    return ranked.select("window_start_ms", "rank", "lang", "count")


def post_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per post-level ``lang`` field in 10-second windows; ``user.lang`` plays no part."""
    prepare(spark)
    d = records.decode(tables.post_messages(spark, base), ["event_ms", "has_post_lang", "post_lang"])
    d = records.usable(d).where("has_post_lang")
    d = records.distinct_records(d.select("partition", "offset", "event_ms", F.col("post_lang").alias("lang")))
    return tumbling_counts(d, ["lang"]).select("count", "lang", "window_start_ms")


def top_posters_per_minute(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` accounts posting most in every one-minute event-time window."""
    prepare(spark)
    d = records.decode(tables.post_messages(spark, base), ["event_ms", "has_text", "user_id"])
    d = records.usable(d).where(F.col("has_text") & F.col("user_id").isNotNull())
    d = records.distinct_records(d.select("partition", "offset", "event_ms", "user_id"))
    counts = tumbling_counts(d, ["user_id"], size_ms=MINUTE_MS, start_name="minute_start_ms")
    counts = counts.withColumnRenamed("count", "posts")
    ranked = ranking.top_n(counts, ["minute_start_ms"], [F.desc("posts"), F.asc("user_id")], n)
    return ranked.select("minute_start_ms", "rank", "user_id", "posts")


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per event type in 10-second windows; ``ts`` is a UTC wall clock."""
    prepare(spark)
    ev = tables.events(spark, base).where(F.col("ts").isNotNull())
    ev = ev.select("event_type", utc_ntz_to_ms(F.col("ts")).alias("event_ms"))
    return tumbling_counts(ev, ["event_type"]).select("count", "event_type", "window_start_ms")


def language_counts_on_time(spark: SparkSession, base: str) -> DataFrame:
    """Per language and 10-second window: records a per-record one-minute watermark accepts and drops.

    The watermark seen by a record is computed over all usable records in
    arrival order; a record is dropped when its window has already closed.
    """
    prepare(spark)
    msgs = tables.post_messages(spark, base)
    d = records.decode(msgs, ["event_ms", "has_lang", "user_lang"], keep=["partition", "offset", "msg_ts"])
    d = records.usable(d).select("partition", "offset", "msg_ts", "event_ms", "has_lang", "user_lang")
    d = arrival_watermark(records.distinct_records(d)).where("has_lang")
    start = window_start(F.col("event_ms"), TEN_SECONDS_MS)
    dropped = F.coalesce(start + F.lit(TEN_SECONDS_MS) <= F.col("watermark_ms"), F.lit(False))
    return d.groupBy(F.col("user_lang").alias("lang"), start.alias("window_start_ms")).agg(
        F.count_if(~dropped).alias("accepted"),
        F.count_if(dropped).alias("dropped"),
    )
