"""Repeated passages and near-duplicates against brute force."""

import hashlib
import types

import numpy as np
import pyarrow as pa
import xxhash

from corpora import documents, rng
from feedpulse.llm import simhash, substring_dedup

__all__ = ["documents", "rng"]


def cut_by_hand(texts, window=13):
    words = {i: (t or "").encode().split() for i, t in sorted(texts.items())}
    first, result = {}, {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        result[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return result


def passages(rng):
    """Made-up texts of few different words, so that windows repeat, with odd ones."""
    texts = {i: " ".join(rng.choice("ab") for _ in range(rng.choice([0, 5, 13, 40, 60]))) for i in range(120)}
    return texts | {200: None, 201: "", 202: " \n\t ", 203: "x " * 30, 204: "x " * 30, 205: "　é " * 14}


def test_repeated_words_are_cut(documents, rng):
    texts = passages(rng)
    for frequent in (substring_dedup.FREQUENT, 2):
        cut = substring_dedup.digest(substring_dedup.without_repeats(documents(texts, n_words=1, windows=2), frequent=frequent))
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in cut.collect()} == cut_by_hand(texts)


def test_words_that_differ_slightly_are_not_equal(documents):
    """Running numbers in a template; 1234458 and 1234567 share half of their 64-bit hash."""
    numbers = [1234458, 1234567, *range(900000, 900400)]
    texts = {i: f"this is line number {n} of a long file with many equal lines in it" for i, n in enumerate(numbers)}
    cut = substring_dedup.without_repeats(documents(texts)).collect()
    assert len(cut) == len(texts) and not any(r.n_removed for r in cut)


def test_rows_that_share_an_id_or_have_none(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(20)) for x in "ab")
    rows = [(1, a), (2, a + " " + b), (2, b), (2, b), (None, a), (None, b), (3, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    cut = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in substring_dedup.without_repeats(docs).collect())
    assert cut == [(0, 20, 0), (0, 20, 0), (1, 20, 0), (2, 20, 0), (2, 20, 0), (2, 40, 20), (3, 20, 20)]


def test_copies_merge_while_a_shard_is_read(rng, monkeypatch):
    """Small indexes that fill up within a key give the same answers as one index."""
    marks = types.SimpleNamespace(value=substring_dedup.HashFilter({}))
    marks.value.repeated[:] = 255
    texts = [t for t in passages(rng).values() if t] * 3
    tasks = [pa.record_batch({"doc_id": list(range(k, len(texts), 5)), "text": texts[k::5]}) for k in range(5)]
    rows = pa.Table.from_batches([b for task in tasks for b in substring_dedup._emit_segments(iter([task, task]), 13, marks)])
    rows = rows.sort_by("key").combine_chunks()

    def answers():
        found = substring_dedup._search_shards(iter(rows.to_batches(max_chunksize=9)), 13)
        return sorted((c, h) for b in found for c, h in zip(b.column("content").to_pylist(), b.column("holders").to_pylist(), strict=True))

    whole = answers()
    monkeypatch.setattr(substring_dedup, "INDEX_BYTES", 900)
    assert whole and answers() == whole


def test_each_window_costs_one_step_of_the_search(rng, monkeypatch):
    """Made-up word codes in 60 segments of 1 to 8 windows."""
    windows = [rng.randint(1, 8) for _ in range(60)]
    segments = [[rng.randint(0, 1) for _ in range(n + 12)] for n in windows[:30]]
    segments += [(s * 2)[: n + 12] for s, n in zip(segments, windows[30:], strict=True)]
    documents = [rng.randint(0, 99) for _ in segments]
    first = {}
    for words, document in zip(segments, documents, strict=True):
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(document, first.get(key, document))
    steps, extend = [], substring_dedup.SegmentIndex.extend
    monkeypatch.setattr(substring_dedup.SegmentIndex, "extend", lambda self, codes, *at: steps.append(len(codes)) or extend(self, codes, *at))
    bounds = np.cumsum([0, *map(len, segments)])
    index = substring_dedup.SegmentIndex(np.concatenate(segments), bounds, np.array(documents))
    found = index.smallest_documents(np.array(windows), 13)
    assert found.tolist() == [first[tuple(s[k : k + 13])] for s in segments for k in range(len(s) - 12)]
    assert sum(steps) == sum(windows)


def test_kept_words_are_joined_by_one_space(spark):
    """Odd breaks between words, at the edges of a text and around what is removed."""
    a, b = (" ".join(f"{x}{k}" for k in range(13)) for x in "ab")
    texts = [a, b, f"\t é \n\n{a}  {b}\x0b\x0cz ", f"{b}\r\n", "", None, f" x{a}\ty  {a} ", " \n", "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kept = {r.doc_id: r.kept_text for r in substring_dedup.without_repeats(docs).collect()}
    assert kept == {0: a, 1: b, 2: "é z", 3: "", 4: "", 5: "", 6: f"x{a} y", 7: "", 8: "end"}


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_form_components(documents, rng):
    base = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(150)] for _ in range(12)]
    texts = {}
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(150)] = f"q{rng.randrange(99)}"
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: "A b", 203: "a B"}
    prints = {i: fingerprint_by_hand(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            least = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
            if least < group[i]:
                group[i], changed = least, True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(texts, fingerprint=1)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert len(set(group.values())) < len(texts)


def test_thresholds_cover_the_distance():
    import numpy as np

    for rows in (10, 10**5, 10**10):
        both = np.full((64, 64), rows / 4)
        np.fill_diagonal(both, rows / 2)
        plan = simhash.plan_search(rows, both)
        assert sum(threshold + 1 for _, threshold in plan) == simhash.DISTANCE + 1
