"""The ranked word and language jobs against brute-force statements over the small tables."""

from collections import Counter, defaultdict

import pytest

from brute import as_text, decoded, is_int, user_lang, words
from conftest import data_dir
from feedpulse.plans import counts, topic
from feedpulse.plans import words as W

SCALES = ["odd", "sf0.001"]


def table(scale):
    return f"{data_dir(scale)}/post_messages.parquet"


def ranked(groups, n, key=lambda item: (-item[1], item[0].encode("utf-8"))):
    """groups: {group: {item: value}} -> {(group, rank, item, value)} for the first n by key."""
    out = set()
    for g, items in groups.items():
        for rank, (item, v) in enumerate(sorted(items.items(), key=key)[:n], start=1):
            out.add((*g, rank, item, v) if isinstance(g, tuple) else (g, rank, item, v))
    return out


def windowed_words(scale, only=None, with_lang=False):
    per = defaultdict(Counter)
    for r in decoded(table(scale)):
        if r["event_ms"] is None:
            continue
        has_lang, lang = user_lang(r["obj"])
        if not has_lang or "text" not in r["obj"]:
            continue
        if only is not None and not only(r["obj"]):
            continue
        last = r["event_ms"] - r["event_ms"] % 10_000
        for w in words(as_text(r["obj"]["text"])):
            for k in range(6):
                label = last - k * 10_000 + 50_000
                per[(lang, label) if with_lang else label][w] += 1
    return per


@pytest.mark.parametrize("scale", SCALES)
def test_rising_words(spark, scale):
    per = windowed_words(scale)
    groups = {}
    for label, now in per.items():
        before = per.get(label - 60_000, Counter())
        rises = {w: (c, before.get(w, 0), c - before.get(w, 0)) for w, c in now.items() if c - before.get(w, 0) > 0}
        if rises:
            groups[label] = rises
    expected = set()
    for label, items in groups.items():
        order = sorted(items.items(), key=lambda kv: (-kv[1][2], kv[0].encode("utf-8")))[:10]
        for rank, (w, (now, before, rise)) in enumerate(order, start=1):
            expected.add((label, rank, w, now, before, rise))
    assert {tuple(r) for r in W.rising_words(spark, data_dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_hashtags_english_and_per_language(spark, scale):
    per = windowed_words(scale)
    tags = {label: {w: c for w, c in ws.items() if w.startswith("#") and len(w) > 1} for label, ws in per.items()}
    tags = {k: v for k, v in tags.items() if v}
    assert {tuple(r) for r in W.top_hashtags(spark, data_dir(scale)).collect()} == ranked(tags, 10)

    def english(obj):
        u = obj.get("user")
        return isinstance(u, dict) and isinstance(u.get("lang"), str) and u["lang"] == "en"

    en = windowed_words(scale, only=english)
    assert {tuple(r) for r in W.english_top_words(spark, data_dir(scale)).collect()} == ranked(en, 10)

    by_lang = windowed_words(scale, with_lang=True)
    got = {tuple(r) for r in W.top_words_per_language(spark, data_dir(scale)).collect()}
    assert got == ranked(by_lang, 10)


@pytest.mark.parametrize("scale", SCALES)
def test_lists_and_messages_agree_with_ranking(spark, scale):
    top = defaultdict(list)
    for r in W.top_words(spark, data_dir(scale)).collect():
        top[r["label_ms"]].append((r["rank"], r["word"], r["count"]))
    import json

    msgs = {r["label_ms"]: r["value"] for r in W.top_words_messages_json(spark, data_dir(scale)).collect()}
    assert set(msgs) == set(top)
    for label, items in top.items():
        doc = json.loads(msgs[label])
        assert doc == {"label": label, "top": [{"word": w, "count": c} for _r, w, c in sorted(items)]}
    texts = {r["label_ms"]: r["value"] for r in W.publish_top_words(spark, data_dir(scale)).collect()}
    for label, items in top.items():
        pairs = ", ".join(f"({w},{c})" for _r, w, c in sorted(items))
        assert texts[label].endswith(f",[{pairs}])")


@pytest.mark.parametrize("scale", SCALES)
def test_language_rollups(spark, scale):
    minute = defaultdict(Counter)
    per10 = defaultdict(Counter)
    post_lang = Counter()
    posters = defaultdict(Counter)
    for r in decoded(table(scale)):
        if r["event_ms"] is None:
            continue
        o = r["obj"]
        has_lang, lang = user_lang(o)
        if has_lang:
            minute[r["event_ms"] - r["event_ms"] % 60_000][lang] += 1
            per10[r["event_ms"] - r["event_ms"] % 10_000][lang] += 1
        if "lang" in o:
            post_lang[(as_text(o["lang"]), r["event_ms"] - r["event_ms"] % 10_000)] += 1
        u = o.get("user")
        if "text" in o and isinstance(u, dict) and is_int(u.get("id")):
            posters[r["event_ms"] - r["event_ms"] % 60_000][u["id"]] += 1
    got = {(r["lang"], r["minute_start_ms"]): (r["count"], round(r["share"], 12))
           for r in counts.language_counts_by_minute(spark, data_dir(scale)).collect()}
    assert got == {(lang, m): (c, round(c / sum(cs.values()), 12)) for m, cs in minute.items() for lang, c in cs.items()}
    assert {tuple(r) for r in counts.top_languages_per_window(spark, data_dir(scale)).collect()} == ranked(per10, 3)
    got = {(r["lang"], r["window_start_ms"]): r["count"] for r in counts.post_language_counts(spark, data_dir(scale)).collect()}
    assert got == dict(post_lang)
    got = {tuple(r) for r in counts.top_posters_per_minute(spark, data_dir(scale)).collect()}
    assert got == ranked(posters, 5, key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("scale", SCALES)
def test_typed_posts(spark, scale):
    def s(x):
        return x if isinstance(x, str) else None

    def i(x):
        return x if is_int(x) else None

    expected = set()
    for r in decoded(table(scale)):
        if r["event_ms"] is None:
            continue
        o = r["obj"]
        u = o.get("user") if isinstance(o.get("user"), dict) else {}
        expected.add((r["partition"], r["offset"], i(o.get("id")), s(o.get("created_at")), s(o.get("text")),
                      i(u.get("id")), s(u.get("screen_name")), s(u.get("lang")), s(o.get("lang")),
                      i(u.get("followers_count")), i(o.get("in_reply_to_status_id")), r["event_ms"], r["msg_ts"]))
    got = set()
    for r in topic.typed_posts(spark, data_dir(scale)).collect():
        t = r["event_time"]
        import datetime

        ms = int(t.replace(tzinfo=datetime.timezone.utc).timestamp()) * 1000 + t.microsecond // 1000
        got.add((*tuple(r)[:11], ms, r["msg_ts"]))
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_top_words_within_bounds(spark, scale):
    from feedpulse.plans import approx

    per = windowed_words(scale)
    got = defaultdict(list)
    for r in approx.approx_top_words(spark, data_dir(scale)).collect():
        got[r["label_ms"]].append((r["rank"], r["word"], r["est"]))
    assert set(got) == set(per)
    eps = 0.001
    for label, counts_ in per.items():
        n = sum(counts_.values())
        exact = sorted(counts_.values(), reverse=True)
        c10 = exact[min(9, len(exact) - 1)]
        listed = sorted(got[label])
        assert [r for r, _w, _e in listed] == list(range(1, min(10, len(counts_)) + 1))
        ests = [e for _r, _w, e in listed]
        assert ests == sorted(ests, reverse=True)
        for _r, w, e in listed:
            assert counts_[w] - eps * n <= e <= counts_[w] + eps * n
            assert counts_[w] >= c10 - 2 * eps * n
        names = {w for _r, w, _e in listed}
        for w, c in counts_.items():
            if c > c10 + 2 * eps * n:
                assert w in names


def test_index_bulk_requests(spark):
    import json

    from feedpulse.plans import index

    rows = index.index_bulk_requests(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        assert json.loads(r["action"]) == {"index": {"_index": "post-stats", "_type": "stats", "_id": r["doc_id"]}}
        assert set(json.loads(r["body"])) == {"count", "lang", "window-start"}
