"""The most frequent items of sliding windows, without a row for every item and window.

A window's counts are needed only until its first ``n`` items are known, so they are
made and ranked together, a stretch of time at a time:

1. Each task counts the items of its rows by slide-long pane, a million rows at a
   time.  Only these counts move, to a stretch of ``STRETCH`` slides and one of
   ``PARTS`` shares of the items, so a busy stretch is spread over many tasks.
2. A share of a stretch adds its panes up to windows and keeps the first ``n`` items
   of each window.
3. The shares' lists are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import window_start
from feedpulse.operators import ranking
from feedpulse.operators.windows import MINUTE_MS, TEN_SECONDS_MS

STRETCH = 60
PARTS = 16
ROWS_AT_ONCE = 1 << 20


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each different row occurs, within every million rows."""
    held, rows = [], 0

    def count() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        names = table.column_names
        counts = table.group_by(names, use_threads=False).aggregate([([], "count_all")])
        return counts.select([*names, "count_all"]).rename_columns([*names, "count"]).to_batches()

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield from count()
            held, rows = [], 0
    if rows:
        yield from count()


def _first_items(panes: pa.Table, n: int, size_ms: int, slide_ms: int) -> pa.Table:
    """The first ``n`` items of each window that starts in the stretch: window_start_ms, item, count."""
    items = panes.column("item").combine_chunks().dictionary_encode()
    pane, count = panes.column("pane").to_numpy(), panes.column("count").to_numpy()
    starts = pane - slide_ms * np.arange(size_ms // slide_ms)[:, None]
    slide, row = np.nonzero(starts // (STRETCH * slide_ms) == panes.column("stretch")[0].as_py())
    spread = pa.table({"start": starts[slide, row], "code": items.indices.to_numpy(zero_copy_only=False)[row], "count": count[row]})
    sums = spread.group_by(["start", "code"], use_threads=False).aggregate([("count", "sum")])
    start, code, total = (sums.column(c).to_numpy() for c in ("start", "code", "count_sum"))
    order = np.lexsort((-total, start))
    first = np.flatnonzero(np.diff(start[order], prepend=start.min(initial=0) - 1))
    sizes = np.diff(np.append(first, len(order)))
    least = total[order][first + np.minimum(sizes, n) - 1]
    order = order[total[order] >= np.repeat(least, sizes)]
    best = pa.table({"window_start_ms": start[order], "item": items.dictionary.take(pa.array(code[order])), "count": total[order]})
    best = best.sort_by([("window_start_ms", "ascending"), ("count", "descending"), ("item", "ascending")])
    start = best.column("window_start_ms").to_numpy()
    return best.filter(pa.array(np.arange(len(start)) - np.searchsorted(start, start) < n))


def top_items(
    df: DataFrame,
    item: str,
    n: int,
    group: Sequence[str] = (),
    ms: str = "event_ms",
    size_ms: int = MINUTE_MS,
    slide_ms: int = TEN_SECONDS_MS,
) -> DataFrame:
    """The ``n`` most frequent items of every group and sliding window: ``*group``, window_start_ms, ``item``, count, rank.

    ``item`` and ``group`` are strings; equal counts are ranked by item.
    """
    if size_ms % slide_ms or size_ms > STRETCH * slide_ms:
        raise ValueError(f"the window size must be 1 to {STRETCH} slides")
    keys = [f"g{i}" for i in range(len(group))]
    rows = df.select(*[F.col(g).alias(k) for g, k in zip(group, keys, strict=True)], window_start(F.col(ms), slide_ms).alias("pane"), F.col(item).alias("item"))
    groups = "".join(f"{k} string, " for k in keys)
    panes = rows.mapInArrow(_counted, f"{groups}pane long, item string, count long")
    ends = [F.col("pane"), F.col("pane") - (size_ms - slide_ms)]
    stretches = F.array_distinct(F.array(*[F.floor(window_start(end, STRETCH * slide_ms) / (STRETCH * slide_ms)) for end in ends]))
    panes = panes.select("*", F.explode(stretches).alias("stretch"), F.pmod(F.xxhash64("item"), F.lit(PARTS)).alias("part"))

    def first_items(table: pa.Table) -> pa.Table:
        best = _first_items(table, n, size_ms, slide_ms)
        for k in reversed(keys):
            best = best.add_column(0, k, table.column(k).take(pa.array(np.zeros(best.num_rows, np.int64))))
        return best

    best = panes.groupBy(*keys, "stretch", "part").applyInArrow(first_items, f"{groups}window_start_ms long, item string, count long")
    ranked = ranking.top_n(best, [*keys, "window_start_ms"], [F.desc("count"), F.asc("item")], n)
    return ranked.toDF(*group, "window_start_ms", item, "count", "rank")
