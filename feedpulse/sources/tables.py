"""Batch readers for the stored tables of the workload.

Each table is a Parquet dataset ``<base>/<name>.parquet``.  Readers select the
columns a job needs so that only those are scanned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POST_MESSAGES = "post_messages"
FEED_LINES = "feed_lines"
INDEX_DOCS = "index_docs"
STREAM_COMMITS = "stream_commits"
EVENTS = "events"
DOCUMENTS = "documents"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def post_messages(spark: SparkSession, base: str) -> DataFrame:
    """The posts topic as stored: topic, partition, offset, msg_ts, msg_key, value."""
    return read_table(spark, base, POST_MESSAGES)


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed lines: line_id, conn_id, seq, received_at, payload."""
    return read_table(spark, base, FEED_LINES)


def index_docs(spark: SparkSession, base: str) -> DataFrame:
    """Documents already in the stats index: doc_uid, index_name, doc_type, indexed_at, body."""
    return read_table(spark, base, INDEX_DOCS)


def stream_commits(spark: SparkSession, base: str) -> DataFrame:
    """Offset and commit log of earlier streaming runs."""
    return read_table(spark, base, STREAM_COMMITS)


def events(spark: SparkSession, base: str) -> DataFrame:
    """Generic events: event_id, ts (UTC wall clock), user_id, event_type, value, props."""
    return read_table(spark, base, EVENTS)


def documents(spark: SparkSession, base: str) -> DataFrame:
    """Prose documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base, DOCUMENTS)
