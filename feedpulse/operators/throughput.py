"""Block throughput reports: per source, elapsed time and rates per block of n records.

A source (feed connection, topic partition) numbers its records 1, 2, ... in
order.  Block ``b`` holds positions ``(b-1)*n+1 .. b*n``; only full blocks
count, and the first full block only starts the clock.  Each later full block
reports the time since the previous block's last record, the record rate,
the byte rate of the block and the total bytes of the source so far.

Nothing here gathers one source in one task.  Positions and running byte
totals are computed in bounded chunks of the ordering key (see
:func:`running_total`), blocks are aggregated with an ordinary ``groupBy``,
and each block meets its predecessor through an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialize

MB = 1_048_576
GB = 1_073_741_824

# Rows per ordering-key chunk when numbering records; bounds the rows one
# window task orders at a time.
CHUNK = 1 << 20


def running_total(
    df: DataFrame,
    group: str,
    order: str,
    name: str,
    value: str | None = None,
    chunk: int = CHUNK,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` (or a running count) within ``group`` in ``order``.

    ``order`` is unique within a group.  Rows are summed per ``(group, order
    div chunk)``; an exclusive running sum over those few chunk sums gives each
    chunk's starting total, and a row's total is that plus its running sum
    inside the chunk.  No window ever holds more than one chunk of one group,
    however large a group is.  The (narrow) input is stored once, since both
    steps read it.
    """
    amount = F.lit(1).cast("bigint") if value is None else F.col(value)
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("bigint")).withColumn(
        "_amount", amount
    )
    # Both the chunk sums and the rows read this input: store it once so the
    # source is read once, whatever filters Catalyst infers for each branch.
    with_chunk = materialize(with_chunk, "running-total")
    sums = with_chunk.groupBy(group, "_chunk").agg(F.sum("_amount").alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = sums.select(group, "_chunk", F.coalesce(before, F.lit(0)).alias("_base"))
    inside = F.sum("_amount").over(
        Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    totalled = with_chunk.join(starts, [group, "_chunk"]).withColumn(name, F.col("_base") + inside)
    return totalled.drop("_chunk", "_base", "_amount")


def positions(df: DataFrame, group: str, order: str, name: str = "pos", chunk: int = CHUNK) -> DataFrame:
    """Add ``name``: the 1-based rank of ``order`` within ``group`` (values unique per group)."""
    return running_total(df, group, order, name, chunk=chunk)


def block_report(
    df: DataFrame,
    source: str,
    pos: str,
    time_ms: str,
    nbytes: str,
    every: int,
) -> DataFrame:
    """Throughput per later full block from one row per position.

    ``df`` has one row per (``source``, ``pos``) with the position's time in
    epoch ms and its bytes.  Columns: partition (the source), seq (the
    block's last position), elapsed_ms, records, records_per_s, mb_per_s,
    total_gb.

    Each full block meets its predecessor through a join on ``block - 1``,
    and the running byte total is a chunked running sum, so a source with a
    huge number of blocks is still spread over many tasks.
    """
    blocks = df.groupBy(source, F.floor((F.col(pos) - 1) / F.lit(every)).cast("bigint").alias("block")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(nbytes).alias("bytes"),
        F.max(pos).alias("last_pos"),
        F.max_by(time_ms, pos).alias("last_ms"),
    )
    full = blocks.where(F.col("records") == every)
    full = running_total(full, source, "block", "total_bytes", value="bytes")
    previous = full.select(source, (F.col("block") + 1).alias("block"), F.col("last_ms").alias("prev_ms"))
    # The first full block has no predecessor: it only starts the clock.
    report = full.join(previous, [source, "block"])
    elapsed = (F.col("last_ms") - F.col("prev_ms")).alias("elapsed_ms")
    report = report.select(source, "last_pos", "records", "total_bytes", (F.col("bytes") / F.lit(float(MB))).alias("mb"), elapsed)
    elapsed = F.col("elapsed_ms")
    return report.select(
        F.col(source).cast("int").alias("partition"),
        F.col("last_pos").cast("bigint").alias("seq"),
        elapsed.cast("bigint").alias("elapsed_ms"),
        F.col("records").cast("bigint").alias("records"),
        _per_second(F.col("records").cast("double"), elapsed).alias("records_per_s"),
        _per_second(F.col("mb"), elapsed).alias("mb_per_s"),
        (F.col("total_bytes") / F.lit(float(GB))).alias("total_gb"),
    )


def _per_second(amount, elapsed_ms):
    """``amount`` per second over ``elapsed_ms``; NULL when no time elapsed."""
    return F.when(elapsed_ms != 0, amount * F.lit(1000.0) / elapsed_ms)


def throughput_report(
    df: DataFrame,
    source: str,
    order: str,
    arrival: str,
    payload: str,
    every: int = 5000,
) -> DataFrame:
    """Throughput per later full block of ``every`` records of each ``source``.

    Records are numbered 1, 2, ... within a source by ``order`` (unique per
    source); ``arrival`` is a timestamp and ``payload`` a string whose UTF-8
    bytes are counted (NULL counts 0).  Columns as in :func:`block_report`.
    """
    rows = df.select(
        source,
        order,
        F.unix_millis(F.col(arrival)).alias("_t_ms"),
        F.coalesce(F.octet_length(payload), F.lit(0)).cast("bigint").alias("_bytes"),
    )
    numbered = positions(rows, source, order, name="_pos")
    return block_report(numbered, source, "_pos", "_t_ms", "_bytes", every)
