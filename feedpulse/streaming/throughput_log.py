"""The running throughput log of a stream: one row for each batch that published something.

Every batch writes its own folder, so a batch that runs again replaces its row and a
restart goes on with the log.  Times come from the process that runs the query: the
first batch of each run only starts the clock.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators.throughput import GB, MB

SCHEMA = "batch_id BIGINT, records BIGINT, bytes BIGINT, elapsed_ms BIGINT"


class ThroughputLog:
    """Writes the log of one run at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.last = spark, path, None

    def report(self, batch_id: int, records: int, size: int) -> None:
        """Log a batch of ``records`` with ``size`` bytes; an empty batch leaves no row."""
        if not records:
            return
        now = time.monotonic()
        elapsed = None if self.last is None else int((now - self.last) * 1000)
        self.last = now
        row = {"records": records, "bytes": size, "elapsed_ms": elapsed}
        row = self.spark.range(1).select(*[F.lit(v).cast("bigint").alias(k) for k, v in row.items()])
        row.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))


def read_throughput_log(spark: SparkSession, path: str) -> DataFrame:
    """The log with its rates: batch_id, records, bytes, elapsed_ms, records_per_s, mb_per_s and total_gb so far.

    Rates are null where no time has elapsed.
    """
    try:
        log = spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], SCHEMA)  # nothing was published yet
    seconds = F.when(F.col("elapsed_ms") > 0, F.col("elapsed_ms") / 1000)
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return log.select(
        "batch_id", "records", "bytes", "elapsed_ms",
        (F.col("records") / seconds).alias("records_per_s"),
        (F.col("bytes") / float(MB) / seconds).alias("mb_per_s"),
        (F.sum("bytes").over(so_far) / float(GB)).alias("total_gb"),
    )
