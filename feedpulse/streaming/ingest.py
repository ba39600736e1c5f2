"""The ingest job as a streaming query: feed lines in, kept posts out, rejects quarantined.

Every micro-batch of feed lines is classified once; kept payloads are
published unchanged and unkeyed, unparsable lines go to a quarantine table
with their reason.  The batch's record and byte totals are observed (visible in
the query's progress) and kept in a throughput log, so measuring throughput never
funnels the stream into one task.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators import feed as FD
from feedpulse.streaming.throughput_log import ThroughputLog

KEEP = ["payload", "received_at"]


def observed_kept(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Classified lines with the kept-line count and bytes observed as metric ``ingest``."""
    c = FD.classify(lines, keep or KEEP)
    return c.observe(
        "ingest",
        F.count_if("is_kept").alias("kept"),
        F.sum(F.when(F.col("is_kept"), F.octet_length("payload")).otherwise(0)).alias("kept_bytes"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def start_ingest(
    lines: DataFrame,
    publish: Callable[[DataFrame, int], None],
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep: list[str] | None = None,
    log_path: str | None = None,
) -> StreamingQuery:
    """Start the ingest query.

    ``publish`` receives each batch's kept lines, the payload as ``value``
    beside the other ``keep`` columns, and the batch id.  Rejects go to Parquet
    at ``rejects_path``, one folder for each batch.  A batch retried after a
    failure replaces its rejects and is published again: a broker then holds
    its lines twice, while :func:`feedpulse.sinks.topic.write_topic_files`
    replaces them.  With ``log_path`` every batch adds its row to the throughput
    log there (:func:`feedpulse.streaming.throughput_log.read_throughput_log`).
    """
    keep = keep or KEEP
    classified = observed_kept(lines, keep)
    log = ThroughputLog(lines.sparkSession, log_path) if log_path else None

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            posts = batch.where("is_kept").select(*keep).withColumnRenamed("payload", "value")
            publish(posts, batch_id)
            rejects = batch.where(F.col("reason").isNotNull()).select(*keep, "reason")
            rejects.write.mode("overwrite").parquet(os.path.join(rejects_path, f"batch_id={batch_id}"))
            if log:
                log.report(batch_id, *posts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0))).first())
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
