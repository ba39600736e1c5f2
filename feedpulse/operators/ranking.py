"""Top-k per group.

``row_number`` over a window partitioned by the group and filtered to
``<= n`` is planned by Spark as a ``WindowGroupLimit``: every task keeps only
its local top ``n`` per group before the shuffle, so a group with a huge number
of candidates (a busy window's whole vocabulary) sends at most ``n`` rows per
task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n in ``rank``.

    ``order`` must be a total order within a group (end it with a unique
    column) so that the result is deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def ranked_list(
    df: DataFrame,
    group: Sequence[str],
    rank: str,
    fields: Sequence[str],
    name: str,
) -> DataFrame:
    """One row per group holding ``name``: the ranked rows as an ARRAY of structs in rank order.

    The input must already be limited to a few rows per group (see :func:`top_n`),
    so each collected list is bounded.
    """
    agg = df.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("_r"), *[F.col(f) for f in fields]))).alias("_l")
    )
    return agg.select(
        *group,
        F.transform("_l", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name),
    )
