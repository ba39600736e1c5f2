"""Mergeable summaries for approximate counts over large windows.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), built per
  key and 10-second pane and unioned into the six sliding windows of a pane
  with ``hll_union_agg``, so no window's vocabulary is ever held whole.
* Heavy hitters use frequent-items sketches (``approx_top_k_accumulate``),
  built per pane and merged per window, so a window's state is a sketch of
  bounded size rather than its whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.windows import MINUTE_MS, TEN_SECONDS_MS, sliding_starts, window_start

HLL_LG_K = 14  # 16384 buckets: about 0.8% relative standard error


def _sketch_item(item: str):
    """The value to sketch: strings get a fixed prefix, since the sketch ignores empty strings."""
    return F.concat(F.lit("w"), F.col(item).cast("string"))


def distinct_per_window(
    df: DataFrame,
    item: str,
    keys: list[str],
    ms: str = "event_ms",
    size_ms: int = MINUTE_MS,
    slide_ms: int = TEN_SECONDS_MS,
    lg_k: int = HLL_LG_K,
) -> DataFrame:
    """Per key and sliding window: ``rows`` (exact) and ``distinct_est`` of ``item``."""
    pane = df.groupBy(*keys, window_start(F.col(ms), slide_ms).alias("_pane")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.hll_sketch_agg(_sketch_item(item), lg_k).alias("_sk"),
    )
    spread = pane.select(
        *keys, F.explode(sliding_starts(F.col("_pane"), size_ms, slide_ms)).alias("window_start_ms"), "_rows", "_sk"
    )
    agg = spread.groupBy(*keys, "window_start_ms").agg(
        F.sum("_rows").alias("rows"),
        F.hll_union_agg("_sk", True).alias("_sk"),
    )
    return agg.select(*keys, "window_start_ms", "rows", F.hll_sketch_estimate("_sk").cast("double").alias("distinct_est"))


def distinct_per_tumbling(
    df: DataFrame,
    item: str,
    keys: list[str],
    ms: str = "event_ms",
    size_ms: int = MINUTE_MS,
    lg_k: int = HLL_LG_K,
) -> DataFrame:
    """Per key and tumbling window: ``rows`` and ``distinct_est`` of ``item`` (NULL items ignored)."""
    agg = df.groupBy(*keys, window_start(F.col(ms), size_ms).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.col(item), lg_k).alias("_sk"),
    )
    return agg.select(*keys, "window_start_ms", "rows", F.hll_sketch_estimate("_sk").cast("double").alias("distinct_est"))


def max_items_for(eps: float) -> int:
    """Items a frequent-items sketch must track for an error of at most ``eps * N``.

    The sketch's a-priori error is 3.5 / (tracked items) of the items it saw,
    so this is the smallest power of two above 3.5 / eps.
    """
    need = 3.5 / eps
    size = 1
    while size < need:
        size *= 2
    return size


def heavy_hitters(
    words: DataFrame,
    eps: float,
    candidates: int,
    ms: str = "event_ms",
    size_ms: int = MINUTE_MS,
    slide_ms: int = TEN_SECONDS_MS,
) -> DataFrame:
    """Per sliding window: up to ``candidates`` frequent words with estimated counts, and the window's tokens.

    A frequent-items sketch (``approx_top_k_accumulate``) is built per
    10-second pane, the six pane sketches of a window are merged with
    ``approx_top_k_combine``, and ``approx_top_k_estimate`` lists the window's
    most frequent words.  Estimates are within ``eps`` times the window's
    tokens of the true counts.  The sketch names no word rarer than its error;
    where it names too few, a few others of the window follow, estimated at 1.
    Columns: window_start_ms, tokens, word, est.
    """
    max_items = max_items_for(eps)
    part = F.pmod(F.xxhash64("word"), F.lit(candidates))
    pane = words.groupBy(window_start(F.col(ms), slide_ms).alias("_pane")).agg(
        F.count(F.lit(1)).alias("_tokens"),
        F.expr(f"approx_top_k_accumulate(word, {max_items})").alias("_sk"),
        F.array_compact(F.array(*[F.min(F.when(part == k, F.col("word"))) for k in range(candidates)])).alias("_some"),
    )
    spread = pane.select(
        F.explode(sliding_starts(F.col("_pane"), size_ms, slide_ms)).alias("window_start_ms"), "_tokens", "_sk", "_some"
    )
    merged = spread.groupBy("window_start_ms").agg(
        F.sum("_tokens").alias("tokens"),
        F.expr(f"approx_top_k_combine(_sk, {max_items})").alias("_sk"),
        F.flatten(F.collect_list("_some")).alias("_some"),
    )
    merged = merged.withColumn("_top", F.expr(f"approx_top_k_estimate(_sk, {candidates})"))
    rare = F.expr("transform(array_except(_some, transform(_top, x -> x.item)), w -> struct(w AS item, 1L AS count))")
    items = F.when(F.size("_top") < candidates, F.concat("_top", rare)).otherwise(F.col("_top"))
    listed = merged.select("window_start_ms", "tokens", F.explode(items).alias("_item"))
    return listed.select("window_start_ms", "tokens", F.col("_item.item").alias("word"), F.col("_item.count").alias("est"))
