"""Hand-made records with known answers: words, counts, lists, messages and documents."""

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.text import split_words
from feedpulse.functions.time import from_ms
from feedpulse.operators import index as IX
from feedpulse.operators import records
from feedpulse.plans.counts import language_counts_of
from feedpulse.functions.render import json_message, text_message
from feedpulse.plans.words import lists_of, top_words_of
from helpers import T0, messages

# Made-up records: two English, one German, a null language, an empty user,
# a null text, a deletion notice and a line that is not JSON.
GOLDEN = [
    '{"timestamp_ms":"1704067201000","text":"a b a","user":{"lang":"en"}}',
    '{"timestamp_ms":"1704067209999","text":"b  c ","user":{"lang":"en"}}',
    '{"timestamp_ms":"1704067210000","text":"A a","user":{"lang":"de"}}',
    '{"timestamp_ms":"1704067205000","text":"c","user":{"lang":null}}',
    '{"timestamp_ms":"1704067212000","text":"skipped","user":{}}',
    '{"timestamp_ms":"1704067215000","text":null,"user":{"lang":"EN"}}',
    '{"delete":{"id":1}}',
    "not json",
]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb\nc", ["a\tb\nc"]),
        ("a \n", ["a", "\n"]),
        ("x​y  Ω", ["x​y", "", "Ω"]),
    ],
)
def test_split_words(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(split_words(F.col("t")).alias("w")).first()["w"]
    assert got == expected


def test_golden_counts_lists_and_messages(spark):
    msgs = messages(spark, GOLDEN)
    statuses = {r["offset"]: r["status"] for r in records.decode_records(msgs).collect()}
    assert statuses[7] == "bad_json" and statuses[6] == "bad_time" and statuses[0] == "ok"

    counts = {(r["lang"], r["window_start_ms"] - T0): r["count"] for r in language_counts_of(msgs).collect()}
    assert counts == {("en", 0): 2, ("null", 0): 1, ("de", 10_000): 1, ("EN", 10_000): 1}

    ranked = top_words_of(msgs)
    lists = {r["label_ms"] - T0: [(x["word"], x["count"]) for x in r["top"]] for r in lists_of(ranked).collect()}
    full = [("a", 3), ("b", 2), ("c", 2), ("", 1), ("A", 1), ("null", 1)]
    assert lists == {
        0: [("a", 2), ("b", 2), ("c", 2), ("", 1)],
        10_000: full, 20_000: full, 30_000: full, 40_000: full, 50_000: full,
        60_000: [("A", 1), ("a", 1), ("null", 1)],
    }

    rendered = lists_of(ranked).where(F.col("label_ms") == T0 + 60_000).select(
        text_message(from_ms(F.col("label_ms")), F.col("top")).alias("m"),
        json_message(F.col("label_ms"), F.col("top")).alias("j"),
    ).first()
    assert rendered["m"] == "Mon Jan 01 00:01:00 UTC 2024 - (Mon Jan 01 00:01:00 UTC 2024,[(A,1), (a,1), (null,1)])"
    assert rendered["j"] == (
        '{"label":1704067260000,"top":[{"word":"A","count":1},{"word":"a","count":1},{"word":"null","count":1}]}'
    )

    docs = IX.index_documents(language_counts_of(msgs)).where("lang = 'en'").first()
    assert docs["body"] == '{"count":2,"lang":"en","window-start":1704067200000}'


def test_repeated_keys_last_wins_and_copies_count_once(spark):
    # Made-up: the later "text" wins, and the same record stored twice counts once.
    v = '{"timestamp_ms":1704067201000,"text":"old","text":"new","user":{"lang":"en"}}'
    msgs = messages(spark, [v]).unionByName(messages(spark, [v]))
    words = [r["word"] for r in records.post_tokens(msgs).collect()]
    assert words == ["new"]


def test_repeated_object_key_keeps_its_last_value(spark):
    # Made-up: "user" repeated, first as an object with a language, then as false.
    vals = [
        '{"timestamp_ms":1,"user":{"lang":"en"},"user":false}',
        '{"timestamp_ms":1,"user":{"lang":"en"},"user":{"id":5}}',
        '{"timestamp_ms":1,"user":false,"user":{"lang":"de"}}',
    ]
    got = {r["offset"]: (r["has_lang"], r["user_lang"], r["user_id"]) for r in records.decode_records(messages(spark, vals)).collect()}
    assert got == {0: (False, None, None), 1: (False, None, 5), 2: (True, "de", None)}


def test_time_forms(spark):
    # Made-up timestamps in every form the feed produces.
    forms = ['1704067201000', '"1704067201000"', '"17040672x"', '""', "null", '"n/a"', "1.5", '" 1704067201000"', '"+1"']
    vals = ['{"timestamp_ms":%s,"user":{"lang":"en"},"text":"a"}' % f for f in forms] + ['{"user":{"lang":"en"}}']
    got = {r["offset"]: r["status"] for r in records.decode_records(messages(spark, vals)).collect()}
    assert [got[i] for i in range(len(vals))] == ["ok", "ok"] + ["bad_time"] * 8


def test_object_shapes(spark):
    vals = ["[1,2]", "5", '"s"', "", "   ", '{"a":1', '{"timestamp_ms":1} trailing', '  {"timestamp_ms":1}\n', None]
    got = {r["offset"]: r["status"] for r in records.decode_records(messages(spark, vals)).collect()}
    assert [got[i] for i in range(len(vals))] == ["bad_json"] * 7 + ["ok", "bad_json"]


def test_step_functions_reproduce_the_golden_answers(spark):
    from feedpulse.operators import steps

    posts = steps.with_event_time(steps.with_post(messages(spark, GOLDEN)))
    with_lang = steps.keep_with_language(posts)
    counts = {(r["lang"], r["window_start_ms"] - T0): r["count"] for r in steps.language_counts(with_lang).collect()}
    assert counts == {("en", 0): 2, ("null", 0): 1, ("de", 10_000): 1, ("EN", 10_000): 1}
    english = steps.keep_language(with_lang).select("offset").collect()
    assert sorted(r["offset"] for r in english) == [0, 1]
    words = steps.tokenize(steps.select_text(steps.keep_with_text(with_lang)))
    top = steps.top_words(steps.rewindow(steps.word_counts(words)))
    msg = steps.top_words_messages(top).where(F.col("label_ms") == T0 + 60_000).first()["value"]
    assert msg == "Mon Jan 01 00:01:00 UTC 2024 - (Mon Jan 01 00:01:00 UTC 2024,[(A,1), (a,1), (null,1)])"
    rejected = {r["offset"]: r["reason"] for r in steps.rejects(steps.with_post(messages(spark, GOLDEN))).collect()}
    assert rejected == {6: "bad_time", 7: "bad_json"}


def test_feed_values_with_trailing_text_are_rejected(spark):
    from feedpulse.plans.feed import rejected_lines

    # Made-up feed lines: whole JSON values, and values followed by more text.
    payloads = ["2", "2 errors", '"s"', '"s" x', "true", "truex", "null", "-0.5e3", "01", "[1] x", '{"a":1} x', " [] "]
    lines = spark.createDataFrame(
        [(i, 0, i + 1, p) for i, p in enumerate(payloads)], "line_id bigint, conn_id int, seq bigint, payload string"
    )
    bad = {r["payload"] for r in rejected_lines(lines).collect()}
    assert bad == {"2 errors", '"s" x', "truex", "01", "[1] x", '{"a":1} x'}


def test_fail_on_bad_messages(spark):
    from pyspark.errors import PySparkException

    from feedpulse.operators import steps

    ok = steps.with_post(messages(spark, GOLDEN[:6]), on_error="fail").count()
    assert ok == 6
    with pytest.raises(PySparkException):
        steps.with_post(messages(spark, GOLDEN), on_error="fail").collect()


def test_notice_keys_count_whatever_their_values(spark):
    from feedpulse.operators.feed import classify

    # Made-up notices: a limit without an object value still counts as a limit.
    payloads = ['{"limit":5}', '{"limit":{"track":7}}', '{"delete":null}', '{"text":1,"limit":{"track":9}}', "[1]", "{}"]
    lines = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "line_id bigint, payload string")
    got = {r["line_id"]: (r["is_json"], r["is_object"], r["is_kept"], r["has_limit"], r["has_delete"], r["track"])
           for r in classify(lines, ["line_id"]).collect()}
    assert got == {
        0: (True, True, False, True, False, None),
        1: (True, True, False, True, False, 7),
        2: (True, True, False, False, True, None),
        3: (True, True, True, True, False, 9),
        4: (True, False, False, False, False, None),
        5: (True, True, False, False, False, None),
    }


def test_step_messages_in_json(spark):
    import json

    from feedpulse.operators import steps

    posts = steps.with_event_time(steps.with_post(messages(spark, GOLDEN)))
    words = steps.tokenize(steps.select_text(steps.keep_with_text(steps.keep_with_language(posts))))
    top = steps.top_words(steps.rewindow(steps.word_counts(words)))
    msg = steps.top_words_messages(top, style="json").where(F.col("label_ms") == T0).first()["value"]
    assert json.loads(msg) == {
        "label": T0,
        "top": [{"word": "a", "count": 2}, {"word": "b", "count": 2}, {"word": "c", "count": 2}, {"word": "", "count": 1}],
    }
    with pytest.raises(ValueError):
        steps.top_words_messages(top, style="xml")
