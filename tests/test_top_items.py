"""Top lists of sliding windows, counted and ranked a stretch of time at a time."""

from collections import Counter

from feedpulse.operators import ranking
from feedpulse.plans import words
from helpers import T0, messages, post

SLIDE = 10_000


def test_ranking_gets_a_few_words_of_each_window_not_all(spark, monkeypatch):
    ranked = []

    def seen(df, *args, **kwargs):
        ranked.append(df.count())
        return top_n(df, *args, **kwargs)

    top_n = ranking.top_n
    monkeypatch.setattr(ranking, "top_n", seen)
    text = " ".join(f"w{i}" for i in range(5_000))
    top = words.top_words_of(messages(spark, [post(1, text), post(2, "w7 w7 w9")]))
    rows = [(r.word, r["count"]) for r in top.where(f"label_ms = {T0}").orderBy("rank").collect()]
    assert rows[:4] == [("w7", 3), ("w9", 2), ("w0", 1), ("w1", 1)] and len(rows) == 10
    assert ranked[0] <= 6 * 10 * 16


def test_windows_across_two_stretches_count_every_row_once(spark):
    # Windows from before 1970 on, with ties, over several stretches of ten minutes.
    events = [(ms, f"w{ms // 7 % 13}", "en" if ms % 3 else None) for ms in range(-700_000, 1_300_000, 1_900)]
    counts = Counter()
    for ms, word, lang in events:
        for k in range(6):
            counts[lang, ms // SLIDE * SLIDE - k * SLIDE, word] += 1
    windows = {}
    for (lang, start, word), n in counts.items():
        windows.setdefault((lang, start + 5 * SLIDE), []).append((-n, word))
    expected = {(*window, k + 1, word, -n) for window, found in windows.items() for k, (n, word) in enumerate(sorted(found)[:3])}
    rows = spark.createDataFrame(events, "event_ms long, word string, lang string")
    assert {tuple(r) for r in words.top_of(rows, 3, group=("lang",)).collect()} == expected
