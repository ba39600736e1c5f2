"""Streaming sources: the posts topic and the raw feed.

``read_topic`` consumes Kafka from the earliest offsets (it needs the
``spark-sql-kafka`` connector).  ``read_topic_files`` reads a landing folder
of Parquet files with the stored topic's columns, the stand-in used where no
broker is reachable; each new file is picked up once and its progress is
kept in the query checkpoint.  ``read_feed`` reads raw feed lines from text
files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, msg_ts TIMESTAMP, msg_key STRING, value STRING"
)


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """The topic as a stream with the stored topic's columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landing as Parquet files under ``path``, as a stream."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines landing as text files: payload, the file it came from and the time it was read."""
    return spark.readStream.text(path).select(
        F.col("value").alias("payload"),
        F.input_file_name().alias("source_file"),
        F.current_timestamp().alias("received_at"),
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines already landed as text files, for backfills: payload and source file."""
    return spark.read.text(path).select(F.col("value").alias("payload"), F.input_file_name().alias("source_file"))
