"""Delivery, lateness, skew, throughput and offset-log jobs against brute-force statements."""

import datetime
from collections import Counter, defaultdict

import pytest

from brute import decoded, is_int, rows, user_lang
from conftest import data_dir
from feedpulse.plans import approx, counts, index, offsets, topic
from test_feed import brute_report, close

SCALES = ["odd", "sf0.001", "sf0.01"]


def table(scale, name="post_messages"):
    return f"{data_dir(scale)}/{name}.parquet"


def ms(ts):
    t = ts.replace(tzinfo=datetime.timezone.utc)
    return int(t.timestamp()) * 1000 + t.microsecond // 1000


def usable(scale):
    return [r for r in decoded(table(scale)) if r["event_ms"] is not None]


@pytest.mark.parametrize("scale", SCALES)
def test_late_records_and_on_time(spark, scale):
    recs = sorted(usable(scale), key=lambda r: (r["msg_ts"], r["partition"], r["offset"]))
    late, seen = set(), None
    on_time = defaultdict(lambda: [0, 0])
    for r in recs:
        wm = None if seen is None else seen - 60_000
        if wm is not None and r["event_ms"] < wm:
            late.add((r["partition"], r["offset"], r["event_ms"], wm, wm - r["event_ms"]))
        has_lang, lang = user_lang(r["obj"])
        if has_lang:
            start = r["event_ms"] - r["event_ms"] % 10_000
            dropped = wm is not None and start + 10_000 <= wm
            on_time[(lang, start)][1 if dropped else 0] += 1
        seen = r["event_ms"] if seen is None else max(seen, r["event_ms"])
    assert {tuple(r) for r in topic.late_records(spark, data_dir(scale)).collect()} == late
    got = {(r["lang"], r["window_start_ms"]): [r["accepted"], r["dropped"]]
           for r in counts.language_counts_on_time(spark, data_dir(scale)).collect()}
    assert got == dict(on_time)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_posts(spark, scale):
    per = defaultdict(list)
    for r in decoded(table(scale)):
        o = r["obj"]
        if o is not None and is_int(o.get("id")) and "text" in o:
            per[o["id"]].append(r)
    expected = set()
    for pid, rs in per.items():
        f = min(rs, key=lambda r: (r["msg_ts"], r["partition"], r["offset"]))
        expected.add((pid, len(rs), f["partition"], f["offset"], f["value"]))
    assert {tuple(r) for r in topic.distinct_posts(spark, data_dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_delays(spark, scale):
    per = defaultdict(list)
    for r in usable(scale):
        per[r["msg_ts"].replace(second=0, microsecond=0)].append(ms(r["msg_ts"]) - r["event_ms"])
    expected = {m: [len(d), max(d), sum(x > 60_000 for x in d), sum(x < 0 for x in d)] for m, d in per.items()}
    got = {r["minute_start"]: [r["records"], r["max_delay_ms"], r["over_60s"], r["negative"]]
           for r in topic.event_delay_by_minute(spark, data_dir(scale)).collect()}
    assert got == expected
    for r in topic.approx_delay_percentiles(spark, data_dir(scale)).collect():
        d = sorted(per[r["minute_start"]])
        n = len(d)
        assert r["records"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_partition_key_skew(spark, scale):
    seen = {}
    for r in rows(table(scale)):
        seen.setdefault((r["partition"], r["offset"]), r["msg_key"])
    per = defaultdict(Counter)
    for (p, _o), k in seen.items():
        per[p][k] += 1
    expected = set()
    for p, c in per.items():
        total = sum(c.values())
        keyed = {k: n for k, n in c.items() if k is not None}
        top = min(keyed.items(), key=lambda kv: (-kv[1], kv[0]))[0] if keyed else None
        expected.add((p, total, sum(keyed.values()), len(keyed), top, keyed[top] / total if top else None))
    assert {tuple(r) for r in topic.partition_key_skew(spark, data_dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("every", [5, 40])
def test_topic_throughput(spark, scale, every):
    seen = {}
    for r in rows(table(scale)):
        seen.setdefault((r["partition"], r["offset"]), r)
    per = defaultdict(list)
    for (p, _o), r in sorted(seen.items()):
        per[p].append((ms(r["msg_ts"]), len(r["value"].encode("utf-8")) if r["value"] is not None else 0))
    got = topic.topic_throughput_report(spark, data_dir(scale), every=every).collect()
    assert close([tuple(r) for r in got], brute_report(per, every))


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_events_jobs(spark, scale):
    ev = rows(table(scale, "events"))
    expected = Counter()
    for r in ev:
        if r["ts"] is not None:
            t = ms(r["ts"])
            expected[(r["event_type"], t - t % 10_000)] += 1
    got = {(r["event_type"], r["window_start_ms"]): r["count"] for r in counts.event_type_counts(spark, data_dir(scale)).collect()}
    assert got == dict(expected)
    pos = defaultdict(lambda: [None, 0])
    for r in ev:
        p = pos[r["event_id"] + 1]
        if r["ts"] is not None:
            p[0] = ms(r["ts"]) if p[0] is None else max(p[0], ms(r["ts"]))
        p[1] += len(r["props"].encode("utf-8")) if r["props"] is not None else 0
    items = [tuple(pos[k]) for k in sorted(pos)]
    assert sorted(pos) == list(range(1, len(pos) + 1))
    got = topic.events_throughput_report(spark, data_dir(scale), every=500).collect()
    assert close([tuple(r) for r in got], brute_report({0: items}, 500))


@pytest.mark.parametrize("scale", SCALES)
def test_offsets(spark, scale):
    commits = {tuple(sorted(r.items())) for r in rows(table(scale, "stream_commits"))}
    commits = [dict(c) for c in commits]
    offsets_by_part = defaultdict(set)
    for r in rows(table(scale)):
        offsets_by_part[r["partition"]].add(r["offset"])
    groups = defaultdict(list)
    for c in commits:
        groups[(c["query_id"], c["partition"])].append(c)
    resume, lag = set(), set()
    for (q, p), cs in groups.items():
        done = [c for c in cs if c["committed_at"] is not None]
        last = max((c["batch_id"] for c in done), default=None)
        if last is None:
            ro = min(c["start_offset"] for c in cs)
        else:
            ro = max(c["end_offset"] for c in done if c["batch_id"] == last)
        resume.add((q, p, last, ro, sum(o >= ro for o in offsets_by_part.get(p, ()))))
        committed = max((c["end_offset"] for c in done), default=None)
        last_at = max((c["committed_at"] for c in cs if c["committed_at"] is not None), default=None)
        log_end = max(offsets_by_part[p]) + 1 if offsets_by_part.get(p) else None
        base = committed if committed is not None else min(c["start_offset"] for c in cs)
        lag.add((q, p, committed, last_at, log_end, None if log_end is None else log_end - base))
    assert {tuple(r) for r in offsets.resume_offsets(spark, data_dir(scale)).collect()} == resume
    assert {tuple(r) for r in offsets.consumer_lag(spark, data_dir(scale)).collect()} == lag

    batches = defaultdict(list)
    for c in commits:
        batches[(c["query_id"], c["run_id"], c["batch_id"])].append(c)
    replayed = set()
    for (q, run, b), cs in batches.items():
        if any(c["committed_at"] is not None for c in cs):
            continue
        for c in {c["partition"]: c for c in cs}.values():
            later = [o for o in commits if o["query_id"] == q and o["batch_id"] == b and o["partition"] == c["partition"]
                     and o["planned_at"] > c["planned_at"]]
            if later:
                f = min(later, key=lambda o: (o["planned_at"], o["run_id"]))
                replayed.add((q, run, b, c["partition"], f["run_id"],
                              f["start_offset"] == c["start_offset"] and f["end_offset"] == c["end_offset"]))
            else:
                replayed.add((q, run, b, c["partition"], None, None))
    assert {tuple(r) for r in offsets.replayed_batches(spark, data_dir(scale)).collect()} == replayed


@pytest.mark.parametrize("scale", SCALES)
def test_index_jobs(spark, scale):
    import json

    from brute import parse

    docs = []
    for r in rows(table(scale, "index_docs")):
        if r["index_name"] != "post-stats":
            continue
        v = parse(r["body"])
        if not isinstance(v, dict):
            continue
        c, lang, ws = v.get("count"), v.get("lang"), v.get("window-start")
        if isinstance(c, str) and c.isascii() and c.isdigit():
            c = int(c)
        if not is_int(c) or not isinstance(lang, str) or not is_int(ws):
            continue
        docs.append((lang, ws, r["indexed_at"], r["doc_uid"], c))
    groups = defaultdict(list)
    for d in docs:
        groups[(d[0], d[1])].append(d)
    kept = {}
    for k, ds in groups.items():
        best = max(ds, key=lambda d: (d[2], d[3]))
        kept[k] = (best[3], best[4], len(ds), len({d[4] for d in ds}) > 1)
    got = {(r["lang"], r["window_start_ms"]): (r["keep_uid"], r["count"], r["copies"], r["conflicting"])
           for r in index.index_dedupe(spark, data_dir(scale)).collect()}
    assert got == kept

    new = {(r["lang"], r["window_start_ms"]): r["count"] for r in counts.language_counts(spark, data_dir(scale)).collect()}
    upsert = set()
    for k in set(new) | set(kept):
        if k in new:
            upsert.add((*k, new[k], "new", kept[k][2] if k in kept else 0))
        else:
            upsert.add((*k, kept[k][1], "kept", kept[k][2] - 1))
    assert {tuple(r) for r in index.upsert_index_counts(spark, data_dir(scale)).collect()} == upsert

    recon = set()
    for k in set(new) | set(kept):
        s, n = kept[k][1] if k in kept else None, new.get(k)
        if s != n:
            recon.add((*k, s, n, (n or 0) - (s or 0)))
    assert {tuple(r) for r in index.index_reconcile(spark, data_dir(scale)).collect()} == recon

    docs_out = index.index_language_counts(spark, data_dir(scale)).collect()
    assert len({r["doc_id"] for r in docs_out}) == len(docs_out)
    for r in docs_out:
        assert json.loads(r["body"]) == {"count": r["count"], "lang": r["lang"], "window-start": r["window_start_ms"]}
        assert r["body"].startswith('{"count":')


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_users_and_words(spark, scale):
    users = defaultdict(lambda: [0, set()])
    for r in usable(scale):
        has_lang, lang = user_lang(r["obj"])
        u = r["obj"].get("user")
        if has_lang and is_int(u.get("id")):
            k = (lang, r["event_ms"] - r["event_ms"] % 60_000)
            users[k][0] += 1
            users[k][1].add(u["id"])
    got = approx.approx_distinct_users(spark, data_dir(scale)).collect()
    assert {(r["lang"], r["minute_start_ms"]) for r in got} == set(users)
    for r in got:
        posts, ids = users[(r["lang"], r["minute_start_ms"])]
        assert r["posts"] == posts
        exact = len(ids)
        assert (r["users_est"] == exact) if exact <= 10 else abs(r["users_est"] - exact) <= 0.05 * exact

    from test_topic_records import _window_counts

    per = _window_counts(scale)
    windows = defaultdict(lambda: [0, 0])
    for (start, _w), c in per.items():
        windows[start][0] += c
        windows[start][1] += 1
    got = approx.approx_distinct_words(spark, data_dir(scale)).collect()
    assert {r["window_start_ms"] for r in got} == set(windows)
    for r in got:
        tokens, distinct = windows[r["window_start_ms"]]
        assert r["tokens"] == tokens
        assert abs(r["distinct_est"] - distinct) <= 0.05 * distinct
