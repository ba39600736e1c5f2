"""Event-time window aggregations: tumbling counts, sliding word counts, labels.

Windows are epoch-aligned and half-open.  A sliding window of ``size`` moving
by ``slide`` holds an event at ``ms`` when ``start <= ms < start + size``; each
event falls in ``size / slide`` windows.  The top-word lists are labelled
``window end - slide``, so the list labelled ``L`` covers ``[L - size + slide,
L + slide)``.

Counting is expressed as plain ``groupBy`` aggregations, so Spark adds a
map-side partial aggregate before every shuffle and hot keys collapse to one
row per task before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import window_start

TEN_SECONDS_MS = 10_000
MINUTE_MS = 60_000


def tumbling_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    ms: str = "event_ms",
    size_ms: int = TEN_SECONDS_MS,
    start_name: str = "window_start_ms",
) -> DataFrame:
    """Rows per key and epoch-aligned window ``[s, s + size_ms)``.

    Columns: the keys, ``start_name`` (epoch ms) and ``count``.
    """
    return df.groupBy(*keys, window_start(F.col(ms), size_ms).alias(start_name)).agg(
        F.count(F.lit(1)).alias("count")
    )


def sliding_starts(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """ARRAY of the starts of every sliding window that holds ``ms``, latest first.

    Built from plain arithmetic (no lambda), so it stays inside generated code.
    """
    last = window_start(ms, slide_ms)
    return F.array(*[last - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    ms: str = "event_ms",
    size_ms: int = MINUTE_MS,
    slide_ms: int = TEN_SECONDS_MS,
    panes: bool = True,
) -> DataFrame:
    """Rows per key and sliding window: keys, ``window_start_ms``, ``count``.

    With ``panes`` (the default) rows are first counted per key and
    ``slide``-long pane, and each pane count is then added to the ``size /
    slide`` windows that contain the pane.  The result equals counting every
    row in every window it falls in, but only one row per key and pane is
    replicated instead of one per input row.  Without ``panes`` every row is
    replicated into its windows before counting.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    if panes:
        # Moved by key once, before spreading: the windows of a key are then summed in place.
        pane = tumbling_counts(df, keys, ms, slide_ms, "_pane").repartition(*keys)
        spread = pane.select(
            *keys, F.explode(sliding_starts(F.col("_pane"), size_ms, slide_ms)).alias("window_start_ms"), "count"
        )
        return spread.groupBy(*keys, "window_start_ms").agg(F.sum("count").alias("count"))
    spread = df.select(*keys, F.explode(sliding_starts(F.col(ms), size_ms, slide_ms)).alias("window_start_ms"))
    return spread.groupBy(*keys, "window_start_ms").agg(F.count(F.lit(1)).alias("count"))


def label_ms(start_ms: Column, size_ms: int = MINUTE_MS, slide_ms: int = TEN_SECONDS_MS) -> Column:
    """The label of a sliding window: its end minus one slide."""
    return start_ms + F.lit(size_ms - slide_ms)
