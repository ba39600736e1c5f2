"""Batch jobs about the accounts behind the posts: sessions of activity and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.time import window_start
from feedpulse.operators import records
from feedpulse.operators.influence import influence
from feedpulse.session import prepare, stored
from feedpulse.sources import tables

SESSION_GAP_MS = 5 * 60_000


def sessions(posts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Split the posts (user_id, event_ms) of each account where more than ``gap_ms`` passes between two.

    Columns: user_id, start_ms, end_ms, posts.  Posts are first summed up per
    account and stretch of ``gap_ms``.  A stretch never holds a break, so only
    one row of each is moved and ordered, however busy the account.
    """
    stretches = posts.groupBy("user_id", window_start(F.col("event_ms"), gap_ms).alias("stretch")).agg(
        F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"), F.count(F.lit(1)).alias("posts")
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.col("start_ms") - F.lag("end_ms").over(in_order) > gap_ms
    numbered = stretches.withColumn("_starts", F.coalesce(starts.cast("int"), F.lit(0)))
    numbered = numbered.withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("posts").alias("posts")
    ).drop("_session")


def posting_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of continuous posting per account; accounts that never pause are likely automated."""
    prepare(spark)
    d = records.decode(tables.post_messages(spark, base), ["event_ms", "has_text", "user_id"])
    d = records.usable(d).where(F.col("has_text") & F.col("user_id").isNotNull())
    return sessions(records.distinct_records(d.select("partition", "offset", "event_ms", "user_id")))


def influential_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Score each account by who answers its posts: user_id, replies (answers from others), score.

    A post is read from its first delivery.  Answers from influential accounts
    weigh more, and an account's answers share its weight.  The scores sum to 1.
    """
    prepare(spark)
    d = records.decode(
        tables.post_messages(spark, base), ["post_id", "has_text", "user_id", "reply_to"], keep=["partition", "offset", "msg_ts"]
    )
    d = d.where(F.col("post_id").isNotNull() & F.col("has_text"))
    first = F.min_by(F.struct("user_id", "reply_to"), F.struct("msg_ts", "partition", "offset"))
    posts = d.groupBy("post_id").agg(first.alias("_f")).select("post_id", "_f.*").where("user_id IS NOT NULL")
    posts = stored(posts, "account-posts")
    answered = posts.select(F.col("post_id").alias("reply_to"), F.col("user_id").alias("target"))
    answers = posts.where("reply_to IS NOT NULL").select("reply_to", F.col("user_id").alias("source")).join(answered, "reply_to")
    links = answers.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))
    links = stored(links, "answers")
    scores = influence(posts.select(F.col("user_id").alias("node")).distinct(), links)
    replies = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("replies"))
    return scores.join(replies, "node", "left").select(
        F.col("node").alias("user_id"), F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"), "score"
    )
