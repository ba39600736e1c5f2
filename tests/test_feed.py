"""Feed classification, notices, redeliveries and the block throughput report."""

import datetime
from collections import Counter, defaultdict

import pytest

from brute import MISSING, is_int, parse, rows
from conftest import data_dir
from feedpulse.operators import throughput as TP
from feedpulse.plans import feed
from feedpulse.sources import tables

SCALES = ["odd", "sf0.001", "sf0.01"]
BLANKS = " \t\n\r"


def lines(scale):
    return rows(f"{data_dir(scale)}/feed_lines.parquet")


def kind(payload):
    v = parse(payload)
    if v is MISSING:
        return "empty" if payload.strip(BLANKS) == "" else "bad_json"
    if isinstance(v, dict) and "text" in v:
        return "kept"
    return "other"


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_ingest_and_rejects(spark, scale):
    kept, rejected = set(), set()
    for r in lines(scale):
        k = kind(r["payload"])
        if k == "kept":
            kept.add((r["line_id"], r["conn_id"], r["seq"], r["payload"]))
        elif k in ("empty", "bad_json"):
            rejected.add((r["line_id"], r["conn_id"], k, r["payload"]))
    assert {tuple(r) for r in feed.ingest_feed_to_topic(spark, data_dir(scale)).collect()} == kept
    assert {tuple(r) for r in feed.feed_rejects(spark, data_dir(scale)).collect()} == rejected


@pytest.mark.parametrize("scale", SCALES)
def test_notices_and_rates(spark, scale):
    notices = defaultdict(lambda: [0, 0, 0, None])
    rates = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in lines(scale):
        minute = r["received_at"].replace(second=0, microsecond=0)
        k = kind(r["payload"])
        v = parse(r["payload"])
        n = notices[minute]
        if isinstance(v, dict) and "text" not in v:
            n[0] += "delete" in v
            n[1] += "limit" in v
            n[2] += "warning" in v
            lim = v.get("limit")
            if isinstance(lim, dict) and is_int(lim.get("track")):
                n[3] = lim["track"] if n[3] is None else max(n[3], lim["track"])
        rt = rates[(r["conn_id"], minute)]
        rt[0] += 1
        rt[1] += k == "kept"
        rt[2] += v is MISSING
        rt[3] += len(r["payload"].encode("utf-8"))
        rt[4] = max(rt[4], r["seq"])
    got = {r["minute_start"]: [r["deletes"], r["limits"], r["warnings"], r["max_track"]]
           for r in feed.feed_notice_counts(spark, data_dir(scale)).collect()}
    assert got == {k: v for k, v in notices.items()}
    got_rates = {(r["conn_id"], r["minute_start"]): [r["lines"], r["kept"], r["bad"], r["bytes"], r["max_seq"]]
                 for r in feed.feed_rate_per_minute(spark, data_dir(scale)).collect()}
    assert got_rates == dict(rates)


@pytest.mark.parametrize("scale", SCALES)
def test_redeliveries(spark, scale):
    groups = defaultdict(list)
    for r in lines(scale):
        if r["payload"] != "":
            groups[r["payload"]].append(r)
    expected = set()
    for p, rs in groups.items():
        if len(rs) >= 2:
            first = min(rs, key=lambda r: (r["received_at"], r["line_id"]))
            expected.add((p, len(rs), first["line_id"], len({r["conn_id"] for r in rs})))
    assert {tuple(r) for r in feed.feed_redeliveries(spark, data_dir(scale)).collect()} == expected


def brute_report(seq_rows, every):
    """seq_rows: per source, ordered list of (time_ms, bytes)."""
    out = set()
    for src, items in seq_rows.items():
        nblocks = len(items) // every
        total = 0
        prev_last = None
        for b in range(nblocks):
            block = items[b * every:(b + 1) * every]
            nbytes = sum(x[1] for x in block)
            total += nbytes
            last = block[-1][0]
            if b > 0:
                el = None if last is None or prev_last is None else last - prev_last
                rps = every * 1000.0 / el if el else None
                mbps = nbytes / 1048576 * 1000.0 / el if el else None
                out.add((src, (b + 1) * every, el, every, rps, mbps, total / 1073741824))
            prev_last = last
    return out


def close(a, b):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a} == {
        tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b
    }


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("every", [7, 50])
def test_ingest_throughput_blocks(spark, scale, every):
    per = defaultdict(list)
    for r in sorted(lines(scale), key=lambda r: (r["conn_id"], r["seq"])):
        if kind(r["payload"]) == "kept":
            t = r["received_at"].replace(tzinfo=datetime.timezone.utc)
            ms = int(t.timestamp()) * 1000 + t.microsecond // 1000
            per[r["conn_id"]].append((ms, len(r["payload"].encode("utf-8"))))
    expected = brute_report(per, every)
    got = feed.ingest_throughput_report(spark, data_dir(scale), every=every).collect()
    assert close([tuple(r) for r in got], expected)


def test_positions_across_chunks(spark):
    """Ranks stay dense and ordered when a group spans many ordering-key chunks."""
    df = spark.range(0, 5000).selectExpr("cast(id % 3 as int) as g", "id * 7 as o")
    ranked = TP.positions(df, "g", "o", chunk=64).collect()
    by = defaultdict(list)
    for r in ranked:
        by[r["g"]].append((r["o"], r["pos"]))
    for items in by.values():
        items.sort()
        assert [p for _o, p in items] == list(range(1, len(items) + 1))


def test_running_total_across_chunks(spark):
    """Running sums stay exact when a group spans many ordering-key chunks."""
    df = spark.range(0, 3000).selectExpr("cast(id % 2 as int) as g", "id * 3 as o", "id % 7 as v")
    got = TP.running_total(df, "g", "o", "total", value="v", chunk=50).collect()
    by = defaultdict(list)
    for r in got:
        by[r["g"]].append((r["o"], r["v"], r["total"]))
    for items in by.values():
        items.sort()
        running = 0
        for _o, v, total in items:
            running += v
            assert total == running
