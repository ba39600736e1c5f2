"""Batch jobs over the posts topic: decoding, quarantine, delivery and delay monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import to_ms, utc_ntz_to_ms
from feedpulse.operators import records
from feedpulse.operators.lateness import WATERMARK_DELAY_MS, arrival_watermark
from feedpulse.operators import throughput as TP
from feedpulse.operators.components import components
from feedpulse.session import prepare, published, stored
from feedpulse.sources import tables


def decode_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its parse status and decoded fields."""
    prepare(spark)
    return records.decode_records(tables.post_messages(spark, base))


def decode_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Write the records the analytics job cannot use, with the first reason, to a quarantine table and return it."""
    prepare(spark)
    return published(records.decode_rejects(tables.post_messages(spark, base)), "topic-rejects")


def typed_posts(spark: SparkSession, base: str) -> DataFrame:
    """A typed, flat row for every decodable record."""
    prepare(spark)
    return records.typed_posts(tables.post_messages(spark, base))


def post_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per word of every record with a user language and a text key."""
    prepare(spark)
    return records.post_tokens(tables.post_messages(spark, base))


def english_posts(spark: SparkSession, base: str) -> DataFrame:
    """The records the archive keeps, with their event time."""
    prepare(spark)
    posts = records.english_posts(tables.post_messages(spark, base))
    return posts.select("partition", "offset", "event_ms", "user_id", "value")


def reply_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Group posts joined by replies: post_id, conversation_id (its smallest post), posts (how many it has).

    A post is read from its first delivery.  Posts that answer the same missing
    post are in one conversation.
    """
    prepare(spark)
    d = records.decode(
        tables.post_messages(spark, base), ["post_id", "has_text", "reply_to"], keep=["partition", "offset", "msg_ts"]
    )
    d = d.where(F.col("post_id").isNotNull() & F.col("has_text"))
    first = F.min_by(F.struct("reply_to"), F.struct("msg_ts", "partition", "offset"))
    posts = stored(d.groupBy("post_id").agg(first.alias("_f")).select("post_id", "_f.reply_to"), "replies")
    groups = components(posts.where("reply_to IS NOT NULL").select(F.col("post_id").alias("a"), F.col("reply_to").alias("b")))
    placed = posts.join(groups.withColumnRenamed("node", "post_id"), "post_id", "left").select(
        "post_id", F.coalesce("component_id", "post_id").alias("component_id")
    )
    sizes = placed.groupBy("component_id").agg(
        F.min("post_id").alias("conversation_id"), F.count(F.lit(1)).alias("posts")
    )
    return placed.join(sizes, "component_id").select("post_id", "conversation_id", "posts")


def distinct_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post id: deliveries and the first delivery (smallest msg_ts, partition, offset).

    Most posts are delivered once.  Only those delivered again are stored and
    joined to the messages, which stay where they were read if that set is small.
    """
    prepare(spark)
    msgs = tables.post_messages(spark, base)
    d = records.decode(msgs, ["post_id", "has_text"], keep=["partition", "offset", "msg_ts"])
    is_post = F.col("post_id").isNotNull() & F.col("has_text")
    d = records.distinct_records(d.where(is_post).select("partition", "offset", "msg_ts", "post_id"))
    first = F.struct("msg_ts", "partition", "offset")
    per_post = d.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.struct("partition", "offset"), first).alias("_first"),
    )
    again = stored(per_post.where("deliveries > 1"), "deliveries")
    tagged = records.located(msgs)
    posts = records.decode(tagged, ["post_id", "has_text"], keep=["partition", "offset", "value", records.LOCATION])
    posts = posts.where(is_post).select("post_id", "partition", "offset", "value", records.LOCATION)
    posts = records.first_copies(posts, tagged).join(again.withColumnRenamed("_first", "_kept"), "post_id", "left")
    is_first = F.col("_kept").isNull() | (F.struct("partition", "offset") == F.col("_kept"))
    deliveries = F.coalesce("deliveries", F.lit(1).cast("bigint")).alias("deliveries")
    return posts.where(is_first).select("post_id", deliveries, "partition", "offset", "value")


def usable_times(messages: DataFrame) -> DataFrame:
    """Distinct usable records with arrival: partition, offset, msg_ts, event_ms."""
    d = records.decode(messages, ["event_ms"], keep=["partition", "offset", "msg_ts"])
    d = records.usable(d).select("partition", "offset", "msg_ts", "event_ms")
    return records.distinct_records(d)


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records whose event time is behind the watermark when they arrive."""
    prepare(spark)
    d = arrival_watermark(usable_times(tables.post_messages(spark, base)))
    late = d.where(F.col("event_ms") < F.col("watermark_ms"))
    return late.select(
        "partition", "offset", "event_ms", "watermark_ms", (F.col("watermark_ms") - F.col("event_ms")).alias("lateness_ms")
    )


def _delays(spark: SparkSession, base: str) -> DataFrame:
    d = usable_times(tables.post_messages(spark, base))
    return d.select(
        F.date_trunc("minute", "msg_ts").alias("minute_start"),
        (to_ms(F.col("msg_ts")) - F.col("event_ms")).alias("delay_ms"),
    )


def event_delay_by_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per broker-time minute: records, largest delay, delays over a minute, negative delays."""
    prepare(spark)
    return _delays(spark, base).groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("delay_ms") > WATERMARK_DELAY_MS).alias("over_60s"),
        F.count_if(F.col("delay_ms") < 0).alias("negative"),
    )


def approx_delay_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per broker-time minute: records and approximate 50th, 95th and 99th delay percentiles.

    ``percentile_approx`` keeps a bounded summary per minute and task; its
    rank error is at most ``1 / accuracy`` of the minute's records.
    """
    prepare(spark)
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    agg = _delays(spark, base).groupBy("minute_start").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return agg.select(
        "minute_start",
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def partition_key_skew(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records, keyed records, distinct keys and the hottest key's share."""
    prepare(spark)
    msgs = tables.post_messages(spark, base).select("partition", "offset", "msg_key")
    d = records.distinct_records(msgs)
    per_key = d.groupBy("partition", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("msg_key").isNotNull(), F.col("n"))).alias("keyed"),
        F.count("msg_key").alias("keys"),
        F.max(F.when(F.col("msg_key").isNotNull(), F.col("n"))).alias("top_n"),
    )
    # The hottest key: most records, ties to the smallest key.
    top_keys = per_key.where(F.col("msg_key").isNotNull()).groupBy("partition").agg(
        F.min_by("msg_key", F.struct((-F.col("n")).alias("neg_n"), F.col("msg_key"))).alias("top_key")
    )
    out = per_part.join(top_keys, "partition", "left")
    return out.select(
        F.col("partition"),
        F.col("records"),
        F.coalesce(F.col("keyed"), F.lit(0)).cast("bigint").alias("keyed"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("top_key"),
        (F.col("top_n") / F.col("records")).alias("top_share"),
    )


def topic_throughput_report(spark: SparkSession, base: str, every: int = 5000) -> DataFrame:
    """Per topic partition, throughput for each later full block of ``every`` records."""
    prepare(spark)
    msgs = tables.post_messages(spark, base)
    # Stored copies are dropped on narrow rows; the byte length stands in for the message.
    d = records.distinct_records(
        msgs.select(
            "partition",
            "offset",
            to_ms(F.col("msg_ts")).alias("t_ms"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("nbytes"),
        )
    )
    numbered = TP.positions(d, "partition", "offset")
    return TP.block_report(numbered, "partition", "pos", "t_ms", "nbytes", every)


def events_throughput_report(spark: SparkSession, base: str, every: int = 500) -> DataFrame:
    """The block throughput report over the events table as one source, ``ts`` as arrival, ``props`` as payload."""
    prepare(spark)
    ev = tables.events(spark, base)
    per_pos = ev.groupBy((F.col("event_id") + 1).alias("pos")).agg(
        F.max(utc_ntz_to_ms(F.col("ts"))).alias("t_ms"),
        F.sum(F.coalesce(F.octet_length("props"), F.lit(0))).cast("bigint").alias("nbytes"),
    )
    per_pos = per_pos.withColumn("source", F.lit(0))
    return TP.block_report(per_pos, "source", "pos", "t_ms", "nbytes", every)

