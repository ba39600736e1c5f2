"""Batch jobs over the raw feed: what the ingest job publishes, rejects and sees.

All of them parse each line once and aggregate with map-side partial
aggregation; none orders a whole connection in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import feed as FD
from feedpulse.operators import throughput as TP
from feedpulse.session import prepare, published, stored
from feedpulse.sources import tables


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines the ingest job publishes: line_id, conn_id, seq, received_at, value (payload as received)."""
    c = FD.classify(lines, ["line_id", "conn_id", "seq", "received_at", "payload"])
    return c.where("is_kept").select("line_id", "conn_id", "seq", "received_at", F.col("payload").alias("value"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON value: line_id, conn_id, reason, payload."""
    c = FD.classify(lines, ["line_id", "conn_id", "payload"])
    return c.where(F.col("reason").isNotNull()).select("line_id", "conn_id", "reason", "payload")


def ingest_feed_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Publish the kept lines to the posts topic, payloads unchanged, and return what was published."""
    prepare(spark)
    kept = kept_lines(tables.feed_lines(spark, base))
    return published(kept.select("line_id", "conn_id", "seq", "value"), "posts")


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Write the feed lines that cannot be parsed to a quarantine table and return it."""
    prepare(spark)
    return published(rejected_lines(tables.feed_lines(spark, base)), "feed-rejects")


def ingest_throughput_report(spark: SparkSession, base: str, every: int = 5000) -> DataFrame:
    """Per feed connection, throughput for each later full block of ``every`` kept lines."""
    prepare(spark)
    kept = kept_lines(tables.feed_lines(spark, base))
    return TP.throughput_report(kept, "conn_id", "seq", "received_at", "value", every)


def feed_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per connection and arrival minute: lines, kept posts, unparsable lines, bytes, largest seq."""
    prepare(spark)
    c = FD.classify(tables.feed_lines(spark, base), ["conn_id", "seq", "received_at", "payload"])
    return c.groupBy("conn_id", F.date_trunc("minute", "received_at").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_kept").alias("kept"),
        F.count_if(~F.col("is_json")).alias("bad"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("bytes"),
        F.max("seq").alias("max_seq"),
    )


def feed_notice_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival minute: deletion, rate-limit and warning notices, and the largest undelivered total."""
    prepare(spark)
    c = FD.classify(tables.feed_lines(spark, base), ["received_at", "payload"])
    notice = F.col("is_object") & ~F.col("is_kept")
    return c.groupBy(F.date_trunc("minute", "received_at").alias("minute_start")).agg(
        F.count_if(notice & F.col("has_delete")).alias("deletes"),
        F.count_if(notice & F.col("has_limit")).alias("limits"),
        F.count_if(notice & F.col("has_warning")).alias("warnings"),
        F.max(F.when(notice & F.col("has_limit"), F.col("track"))).alias("max_track"),
    )


def feed_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Payloads delivered more than once: deliveries, first line, distinct connections.

    Lines are first counted by a 64-bit hash of the payload, which moves only
    a few bytes per line.  The hashes found twice or more are stored, so that
    Spark knows their size and broadcasts them if it allows; payloads of unique
    lines then stay where they are.  Only the others are grouped by the payload.
    """
    prepare(spark)
    lines = tables.feed_lines(spark, base).where(F.col("payload") != "")
    hashed = lines.select("line_id", "conn_id", "received_at", "payload", F.xxhash64("payload").alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    repeated = stored(repeated, "repeated-payloads")
    candidates = hashed.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy("payload").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("line_id", F.struct("received_at", "line_id")).alias("first_line_id"),
        F.count_distinct("conn_id").alias("conns"),
    )
    return groups.where(F.col("deliveries") >= 2)
