"""The ingest job and the analytics job in sequence, from raw feed lines to all three outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import MINUTE_MS, window_start
from feedpulse.operators import index as IX
from feedpulse.operators import records
from feedpulse.plans.counts import language_counts_of
from feedpulse.plans.feed import kept_lines, rejected_lines
from feedpulse.plans.words import text_messages_of
from feedpulse.session import prepare, scratch_folder
from feedpulse.sinks import archive
from feedpulse.sinks.index import read_index_files, write_index_files
from feedpulse.sinks.topic import write_topic_files
from feedpulse.sources import tables


def as_topic(kept: DataFrame) -> DataFrame:
    """Kept feed lines as topic records: each connection fills a partition, and the line id is the offset."""
    return kept.select(
        F.lit("posts").alias("topic"),
        F.col("conn_id").alias("partition"),
        F.col("line_id").alias("offset"),
        F.col("received_at").alias("msg_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        "value",
    )


def run_both_jobs(lines: DataFrame, out: str) -> None:
    """Publish feed lines to a topic and write the topic's archive, count index and top-word messages.

    Outputs go to folders below ``out``: posts, archive, index, top_words, and
    the rejects of each job with their reason in feed_rejects and topic_rejects.
    """
    spark = lines.sparkSession
    posts = os.path.join(out, "posts")
    write_topic_files(as_topic(kept_lines(lines)), posts)
    rejected_lines(lines).write.parquet(os.path.join(out, "feed_rejects"))
    topic = spark.read.parquet(posts)
    records.decode_rejects(topic).write.parquet(os.path.join(out, "topic_rejects"))
    english = archive.with_bucket(records.english_posts(topic))
    archive.write_minute_buckets(english, os.path.join(out, "archive"))
    write_index_files(IX.index_documents(language_counts_of(topic)), os.path.join(out, "index"))
    write_topic_files(text_messages_of(topic), os.path.join(out, "top_words"))


def end_to_end_job(spark: SparkSession, base: str) -> DataFrame:
    """Run both jobs over the feed lines and list what each output holds: sink, at_ms, item, value."""
    prepare(spark)
    out = scratch_folder(spark, "both-jobs")
    run_both_jobs(tables.feed_lines(spark, base), out)
    archived = archive.read_archive(spark, os.path.join(out, "archive"))
    archived = records.decode(archived, ["event_ms"], keep=["offset", "value"])
    indexed = IX.body_counts(read_index_files(spark, os.path.join(out, "index")), ["body"])
    messages = spark.read.parquet(os.path.join(out, "top_words"))
    return (
        archived.select(
            F.lit("archive").alias("sink"),
            window_start(F.col("event_ms"), MINUTE_MS).alias("at_ms"),
            F.col("offset").cast("string").alias("item"),
            "value",
        )
        .union(indexed.select(F.lit("index"), "window_start_ms", "lang", "body"))
        .union(messages.select(F.lit("words"), "label_ms", F.lit(""), "value"))
    )
