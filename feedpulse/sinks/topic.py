"""Publishing messages to a Kafka topic.

Messages are published unkeyed, as a ``value`` column.  Spark's Kafka sink
needs the ``spark-sql-kafka`` connector on the classpath; these functions
only shape the rows and set the options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """The single ``value`` column a topic write expects, UTF-8 encoded."""
    return df.select(F.encode(F.col(value), "UTF-8").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Publish every row's ``value`` to ``topic`` in batch."""
    as_messages(df, value).write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def write_topic_files(df: DataFrame, path: str, batch_id: int = 0) -> None:
    """Publish to a folder of Parquet files, the stand-in for a topic; a batch written again replaces itself."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def stream_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, value: str = "value") -> StreamingQuery:
    """Publish a stream's ``value`` to ``topic``; delivery is at least once."""
    return (
        as_messages(df, value)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
