"""Numbering rows in a global order, without bringing them to one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import stored


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its group, and ``n``, the size of the group.

    Rows are sorted over all partitions; the partitions' sizes, one row for each
    partition and group, then tell where each one starts.  Rows that are equal in all
    of these columns share their places in any order.  A null group is a group.
    """
    placed = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = stored(placed.withColumn("_seq", F.monotonically_increasing_id()), "numbered")
    # The number holds the partition above bit 33.
    part = F.shiftright("_seq", 33)
    runs = placed.groupBy(*group, part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_seq").alias("_first"))
    own = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = F.sum("_rows").over(own.orderBy("_part")) - F.col("_rows")
    runs = runs.select(
        *[F.col(c).alias(f"_{c}") for c in group], "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(own).alias("n")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group], part == F.col("_part"))
    return placed.join(stored(runs, "runs"), same).select(*rows.columns, (F.col("_seq") + F.col("_shift")).alias("place"), "n")
