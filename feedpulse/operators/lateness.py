"""Which records a watermark would drop, computed in batch from arrival order.

A stream's watermark is the greatest event time seen so far minus a delay.
Replaying the topic in arrival order (msg_ts, then partition, then offset)
gives each record the watermark in force when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialize

WATERMARK_DELAY_MS = 60_000


def arrival_watermark(d: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, parts: int | None = None) -> DataFrame:
    """Add ``watermark_ms``: the greatest event time of records strictly earlier in arrival order, minus the delay.

    Arrival order is (msg_ts, partition, offset), unique per record.  Rows are
    range-partitioned on that order (Spark samples the bounds, so a burst of
    arrivals in one instant is split like any other range), the running
    maximum is taken inside each range, and the maximum of all earlier ranges
    is carried over a table with one row per range.  The rows are stored
    once, so the input is computed a single time.
    """
    spark = d.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["msg_ts", "partition", "offset"]
    # Stored once: the range bounds come from sampling, and both branches
    # below must see the same range of every row.
    ranged = materialize(d.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "arrival-ranges")
    per_range = ranged.groupBy("_range").agg(F.max("event_ms").alias("_rmax"))
    carried = per_range.select(
        "_range",
        F.max("_rmax").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    inside = F.max("event_ms").over(
        Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = ranged.join(carried, "_range")
    seen = F.greatest(F.col("_prior"), inside)
    return joined.withColumn("watermark_ms", seen - F.lit(delay_ms)).drop("_range", "_prior")
