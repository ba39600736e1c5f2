"""Topic decoding, quarantine, language counts and words against a brute-force statement of the rules."""

from collections import Counter

import pytest

from brute import as_text, decoded, floor_to, is_int, user_lang, words
from conftest import data_dir
from feedpulse.plans import counts, topic, words as word_plans

SCALES = ["odd", "sf0.001"]


def table(scale):
    return f"{data_dir(scale)}/post_messages.parquet"


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_decode_records(spark, scale):
    expected = Counter()
    for r in decoded(table(scale)):
        obj = r["obj"]
        if obj is None:
            expected[(r["partition"], r["offset"], "bad_json", None, None, None, None, None, None)] += 1
            continue
        has_lang, lang = user_lang(obj)
        u = obj.get("user")
        uid = u.get("id") if isinstance(u, dict) else None
        status = "ok" if r["event_ms"] is not None else "bad_time"
        expected[
            (
                r["partition"], r["offset"], status, r["event_ms"],
                obj.get("id") if is_int(obj.get("id")) else None,
                "text" in obj, has_lang, lang, uid if is_int(uid) else None,
            )
        ] += 1
    got = bag(topic.decode_records(spark, data_dir(scale)))
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_decode_rejects(spark, scale):
    expected = Counter()
    for r in decoded(table(scale)):
        obj = r["obj"]
        if obj is None:
            reason = "bad_json"
        elif r["event_ms"] is None:
            reason = "bad_time"
        elif user_lang(obj)[0] and "text" not in obj:
            reason = "no_text"
        else:
            continue
        expected[(r["partition"], r["offset"], reason, r["value"])] += 1
    got = bag(topic.decode_rejects(spark, data_dir(scale)))
    assert got == expected


def _language_records(scale):
    for r in decoded(table(scale)):
        if r["event_ms"] is None:
            continue
        has_lang, lang = user_lang(r["obj"])
        if has_lang:
            yield r, lang


@pytest.mark.parametrize("scale", SCALES)
def test_language_counts(spark, scale):
    expected = Counter()
    for r, lang in _language_records(scale):
        expected[(lang, floor_to(r["event_ms"], 10_000))] += 1
    got = counts.language_counts(spark, data_dir(scale)).collect()
    assert {(r["lang"], r["window_start_ms"]): r["count"] for r in got} == dict(expected)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_post_tokens(spark, scale):
    expected = Counter()
    for r, _lang in _language_records(scale):
        if "text" not in r["obj"]:
            continue
        for pos, w in enumerate(words(as_text(r["obj"]["text"]))):
            expected[(r["partition"], r["offset"], pos, w, r["event_ms"])] += 1
    got = bag(topic.post_tokens(spark, data_dir(scale)))
    assert got == expected


def _window_counts(scale):
    per = Counter()
    for r, _lang in _language_records(scale):
        if "text" not in r["obj"]:
            continue
        for w in words(as_text(r["obj"]["text"])):
            last = floor_to(r["event_ms"], 10_000)
            for k in range(6):
                per[(last - k * 10_000, w)] += 1
    return per


@pytest.mark.parametrize("scale", SCALES)
def test_word_counts_and_top_words(spark, scale):
    per = _window_counts(scale)
    got = word_plans.frequent_word_counts(spark, data_dir(scale), min_count=1).collect()
    assert {(r["window_start_ms"], r["word"]): r["count"] for r in got} == dict(per)

    by_label = {}
    for (start, w), c in per.items():
        by_label.setdefault(start + 50_000, []).append((-c, w.encode("utf-8"), w, c))
    expected = set()
    for label, items in by_label.items():
        for rank, (_n, _b, w, c) in enumerate(sorted(items)[:10], start=1):
            expected.add((label, rank, w, c))
    got_top = {tuple(r) for r in word_plans.top_words(spark, data_dir(scale)).collect()}
    assert got_top == expected


@pytest.mark.parametrize("scale", SCALES)
def test_english_posts(spark, scale):
    expected = Counter()
    for r in decoded(table(scale)):
        obj = r["obj"]
        if obj is None or r["event_ms"] is None:
            continue
        u = obj.get("user")
        if isinstance(u, dict) and u.get("lang", None) == "en" and isinstance(u.get("lang"), str):
            uid = u.get("id")
            expected[(r["partition"], r["offset"], r["event_ms"], uid if is_int(uid) else None, r["value"])] += 1
    assert bag(topic.english_posts(spark, data_dir(scale))) == expected
