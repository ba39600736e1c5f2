"""Properties: the tokenizer on generated text, counting laws, and independence from partitioning."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import words
from conftest import data_dir
from feedpulse.functions.text import split_words
from feedpulse.plans import counts, topic
from feedpulse.plans import words as W

# Text built from spaces, other white space and a few letters and symbols.
texts = st.text(alphabet=st.sampled_from([" ", " ", "\t", "\n", "a", "B", "é", "#", "​", "😀"]), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_split_words_matches_plain_split(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r["w"] for r in df.select(split_words(F.col("t")).alias("w")).collect()]
    assert got == [words(t) for t in batch]


def test_counting_laws(spark):
    base = data_dir("sf0.01")
    tokens = topic.post_tokens(spark, base).count()
    total = W.frequent_word_counts(spark, base, min_count=1).agg(F.sum("count")).first()[0]
    assert total == 6 * tokens
    used = topic.decode_records(spark, base).where("status = 'ok' and has_lang").count()
    assert counts.language_counts(spark, base).agg(F.sum("count")).first()[0] == used


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    Counter(tuple(r) for r in W.top_words(spark, base).collect()),
                    Counter(tuple(r) for r in counts.language_counts(spark, base).collect()),
                    Counter(tuple(r) for r in topic.late_records(spark, base).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


# Made-up JSON values for generated records.  Fractions are quarters: for very
# large or small doubles Python prints "3.4e+38" where a JSON tree prints
# "3.4E38", a difference of the plain-Python statement, not of the jobs.
_scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 2**40), st.integers(-2000, 2000).map(lambda i: i / 4),
    st.text(alphabet=["a", "b", " ", "1", "\\", '"', "é"], max_size=4),
)
_values = st.one_of(_scalars, st.lists(_scalars, max_size=2), st.dictionaries(st.sampled_from(["x", "lang"]), _scalars, max_size=2))
_times = st.one_of(st.integers(0, 2**41), st.integers(0, 2**41).map(str), st.sampled_from(["", "12x", " 5", "+7", "1.5"]), _values)
_users = st.one_of(_values, st.fixed_dictionaries({}, optional={"lang": _values, "id": _values, "name": _values}))


@st.composite
def _records(draw):
    import json as _json

    pairs = []
    for key, strategy in (("timestamp_ms", _times), ("text", _values), ("user", _users), ("id", _values), ("junk", _values)):
        if draw(st.booleans()):
            pairs.append((key, draw(strategy)))
    if pairs and draw(st.booleans()):
        pairs.append((pairs[0][0], draw(_values)))  # a repeated key: the later value counts
    body = ",".join(f"{_json.dumps(k)}:{_json.dumps(v)}" for k, v in pairs)
    return "{" + body + "}"


@settings(max_examples=15, deadline=None)
@given(st.lists(_records(), min_size=1, max_size=25))
def test_decode_matches_plain_rules_on_generated_records(spark, values):
    from brute import event_ms, is_int, parse, user_lang
    from feedpulse.operators import records
    from helpers import messages

    got = {r["offset"]: tuple(r)[2:] for r in records.decode_records(messages(spark, values)).collect()}
    for i, v in enumerate(values):
        obj = parse(v)
        u = obj.get("user")
        has_lang, lang = user_lang(obj)
        uid = u.get("id") if isinstance(u, dict) else None
        ms = event_ms(obj)
        want = ("ok" if ms is not None else "bad_time", ms, obj.get("id") if is_int(obj.get("id")) else None,
                "text" in obj, has_lang, lang, uid if is_int(uid) else None)
        assert got[i] == want, v


@st.composite
def _payloads(draw):
    import json as _json

    kind = draw(st.sampled_from(["object", "value", "blank", "cut", "trailing"]))
    if kind == "object":
        keys = draw(st.lists(st.sampled_from(["text", "delete", "limit", "warning", "x"]), max_size=3))
        return "{" + ",".join(f'"{k}":{_json.dumps(draw(_values))}' for k in keys) + "}"
    if kind == "value":
        return _json.dumps(draw(_values))
    if kind == "blank":
        return draw(st.text(alphabet=[" ", "\t", "\n", "\r"], max_size=3))
    whole = _json.dumps({"text": draw(_scalars)})
    if kind == "cut":
        return whole[: draw(st.integers(1, len(whole) - 1))]
    # Trailing text that does not itself end with a closing brace; a stray
    # closing brace is the known gap, pinned down in the test below.
    return whole + draw(st.sampled_from([" x", " 1", "[]", '"s"', " {"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(_payloads(), min_size=1, max_size=25))
def test_feed_classes_match_plain_rules_on_generated_lines(spark, payloads):
    from brute import MISSING, parse
    from feedpulse.operators.feed import classify

    lines = spark.createDataFrame(list(enumerate(payloads)), "line_id bigint, payload string")
    got = {r["line_id"]: (r["is_json"], r["is_kept"], r["reason"]) for r in classify(lines, ["line_id"]).collect()}
    for i, p in enumerate(payloads):
        v = parse(p)
        ok = v is not MISSING
        reason = None if ok else ("empty" if p.strip(" \t\n\r") == "" else "bad_json")
        assert got[i] == (ok, isinstance(v, dict) and "text" in v, reason), p


def test_object_followed_by_a_closing_brace_is_rejected(spark):
    from feedpulse.operators.feed import classify

    lines = spark.createDataFrame([(0, '{"text": null}}'), (1, '{"text":1}{"x":2}')], "line_id bigint, payload string")
    assert all(r["reason"] == "bad_json" for r in classify(lines, ["line_id"]).collect())
