"""Batch jobs over the offset and commit log of checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import records
from feedpulse.session import prepare
from feedpulse.sources import tables


# Offsets per block of the pending count: 2 to this power.
BLOCK_BITS = 16


def _blocks(ranges: DataFrame) -> DataFrame:
    """One row for each block of offsets that a range (start_offset, end_offset exclusive) touches."""
    last = F.shiftright(F.col("end_offset") - 1, BLOCK_BITS)
    ranges = ranges.where("end_offset > start_offset")
    return ranges.withColumn("block", F.explode(F.sequence(F.shiftright("start_offset", BLOCK_BITS), last)))


def records_in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records that lie in ranges of offsets, with the columns of both; copies of a record stay.

    Ranges and records meet by partition and block of offsets, so a long partition
    is spread over many tasks and a short range reads few blocks.
    """
    inside = F.col("offset").between(F.col("start_offset"), F.col("end_offset") - 1)
    keyed = messages.withColumn("block", F.shiftright("offset", BLOCK_BITS))
    return keyed.join(_blocks(ranges), ["partition", "block"]).where(inside).drop("block")


def interrupted_batch_records(spark: SparkSession, base: str) -> DataFrame:
    """The records of batches that a stop interrupted, and whether a committed batch delivered them since."""
    prepare(spark)
    commits, key = _commits(spark, base), ["query_id", "partition", "offset"]
    ranges = commits.select("query_id", "batch_id", "partition", "start_offset", "end_offset", F.col("committed_at").isNull().alias("open"))
    messages = tables.post_messages(spark, base).select("partition", "offset", "msg_ts", "value")
    wanted = ["query_id", "batch_id", "partition", "offset"]
    found = records_in_ranges(messages, ranges.where("open").distinct()).dropDuplicates(wanted).select(*wanted, "msg_ts", "value")
    places = found.select(*key).distinct()
    done = ranges.where("NOT open").select(F.col("query_id").alias("by"), "partition", "start_offset", "end_offset")
    done = records_in_ranges(places, done).where("by = query_id").select(*key).distinct()
    found = found.join(done.withColumn("recovered", F.lit(True)), key, "left")
    return found.select(*wanted, "msg_ts", "value", F.coalesce("recovered", F.lit(False)).alias("recovered"))


def _commits(spark: SparkSession, base: str) -> DataFrame:
    return tables.stream_commits(spark, base).distinct()


def _per_query_partition(commits: DataFrame) -> DataFrame:
    """Per (query_id, partition): committed position, last commit, last committed batch, first offset."""
    done = F.col("committed_at").isNotNull()
    return commits.groupBy("query_id", "partition").agg(
        F.max(F.when(done, F.col("end_offset"))).alias("committed"),
        F.max("committed_at").alias("last_commit_at"),
        F.max(F.when(done, F.col("batch_id"))).alias("last_batch_id"),
        F.max_by(F.when(done, F.col("end_offset")), F.when(done, F.struct("batch_id", "end_offset"))).alias(
            "last_batch_end"
        ),
        F.min("start_offset").alias("first_offset"),
    )


def _log_ends(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: distinct stored offsets, for counting and the log end."""
    msgs = tables.post_messages(spark, base).select("partition", "offset")
    return records.distinct_records(msgs)


def resume_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Per query and partition: last committed batch, the offset a restart resumes at, records still to read."""
    prepare(spark)
    per = _per_query_partition(_commits(spark, base)).select(
        "query_id",
        "partition",
        "last_batch_id",
        F.coalesce(F.col("last_batch_end"), F.col("first_offset")).alias("resume_offset"),
    )
    # Offsets are counted per block.  Blocks after the resume point count whole;
    # only the block it lies in is compared offset by offset, so no join gathers
    # a partition's offsets in one task.
    pair = ["query_id", "partition"]
    offsets = _log_ends(spark, base).withColumn("block", F.shiftright("offset", BLOCK_BITS))
    blocks = offsets.groupBy("partition", "block").agg(F.count(F.lit(1)).alias("n"))
    points = per.withColumn("block", F.shiftright("resume_offset", BLOCK_BITS))
    whole = points.withColumnRenamed("block", "first").join(blocks, "partition").where("block > first")
    edge = points.join(offsets, ["partition", "block"]).where("offset >= resume_offset")
    pending = whole.select(*pair, "n").union(edge.select(*pair, F.lit(1).cast("bigint")))
    pending = pending.groupBy(*pair).agg(F.sum("n").alias("pending"))
    out = per.join(pending, ["query_id", "partition"], "left")
    return out.select(
        "query_id",
        "partition",
        "last_batch_id",
        "resume_offset",
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
    )


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per query and partition: committed position, last commit time, log end and lag."""
    prepare(spark)
    per = _per_query_partition(_commits(spark, base))
    ends = _log_ends(spark, base).groupBy("partition").agg((F.max("offset") + 1).alias("log_end"))
    out = per.join(ends, "partition", "left")
    return out.select(
        "query_id",
        "partition",
        "committed",
        "last_commit_at",
        "log_end",
        (F.col("log_end") - F.coalesce(F.col("committed"), F.col("first_offset"))).alias("lag"),
    )


def replayed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Uncommitted batches per partition, the run that planned them again and whether the range was reused."""
    prepare(spark)
    c = _commits(spark, base)
    batch = ["query_id", "run_id", "batch_id"]
    uncommitted = (
        c.groupBy(*batch).agg(F.count(F.col("committed_at")).alias("_done")).where(F.col("_done") == 0).select(*batch)
    )
    plannings = c.select(
        "query_id", "run_id", "batch_id", "partition", "start_offset", "end_offset", "planned_at"
    )
    mine = plannings.join(uncommitted, batch, "left_semi")
    later = plannings.select(
        "query_id",
        "batch_id",
        "partition",
        F.col("run_id").alias("later_run"),
        F.col("start_offset").alias("l_start"),
        F.col("end_offset").alias("l_end"),
        F.col("planned_at").alias("l_planned"),
    )
    keys = ["query_id", "run_id", "batch_id", "partition", "start_offset", "end_offset", "planned_at"]
    pairs = mine.join(later, ["query_id", "batch_id", "partition"], "left")
    after = F.when(F.col("l_planned") > F.col("planned_at"), F.struct("l_planned", "later_run"))
    first_later = pairs.groupBy(*keys).agg(
        F.min_by(F.struct("later_run", "l_start", "l_end"), after).alias("_n")
    )
    same = (F.col("_n.l_start") == F.col("start_offset")) & (F.col("_n.l_end") == F.col("end_offset"))
    return first_later.select(
        "query_id",
        "run_id",
        "batch_id",
        "partition",
        F.col("_n.later_run").alias("later_run"),
        F.when(F.col("_n.later_run").isNotNull(), same).alias("same_range"),
    )
