"""Approximate heavy hitters on a window larger than the sketch."""

from feedpulse.operators import sketches


def test_heavy_hitters_stay_within_bounds_when_the_sketch_is_full(spark):
    """Made-up window with 20,000 distinct words, more than the sketch tracks."""
    from collections import Counter

    from pyspark.sql import functions as F

    rows = []
    for i in range(20_000):
        rows.append((1_000 + (i % 9_000), f"rare{i}"))
    for j, heavy in enumerate(["alpha", "beta", "gamma", "delta"]):
        rows += [(2_000 + k, heavy) for k in range(400 - 60 * j)]
    words = spark.createDataFrame(rows, "event_ms bigint, word string").repartition(6)
    eps = 0.001
    got = sketches.heavy_hitters(words, eps, candidates=20).where(F.col("window_start_ms") == 0).collect()
    exact = Counter(w for _t, w in rows)
    n = sum(exact.values())
    assert got and all(r["tokens"] == n for r in got)
    est = {r["word"]: r["est"] for r in got}
    for w in ["alpha", "beta", "gamma", "delta"]:
        assert abs(est[w] - exact[w]) <= eps * n
    for w, e in est.items():
        assert abs(e - exact[w]) <= eps * n


def test_flat_windows_still_list_words(spark):
    words = spark.range(20_000).selectExpr("concat('w', id) AS word", "5000L AS event_ms")
    rows = sketches.heavy_hitters(words, 0.001, candidates=20).where("window_start_ms = 0").collect()
    assert len({r.word for r in rows}) >= 10
    assert all(abs(r.est - 1) <= 0.001 * r.tokens for r in rows)
