"""The analytics job's steps as DataFrame functions, one per step, for streams and tables alike.

A pipeline starts from raw messages (a ``value`` string column), parses them
once with :func:`with_post`, and chains the other steps::

    posts = with_watermark(with_event_time(with_post(messages)))
    english = keep_language(keep_with_language(posts))
    counts = language_counts(keep_with_language(posts))
    words = tokenize(select_text(keep_with_language(posts)))

Every step is a built-in Spark expression; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import json as J
from feedpulse.functions.text import split_words
from feedpulse.functions.render import text_message
from feedpulse.functions.time import from_ms
from feedpulse.operators import ranking
from feedpulse.operators.windows import MINUTE_MS, TEN_SECONDS_MS, label_ms
from feedpulse.session import prepare

POST = "post"


def with_post(messages: DataFrame, column: str = "value", on_error: str = "reject") -> DataFrame:
    """Add ``post``: the message parsed as a JSON object (VARIANT), NULL when it is not one.

    With ``on_error="fail"`` a message that is not one JSON object stops the
    job with an error instead; the default keeps it with a NULL ``post`` for
    :func:`rejects`.  The parsed value comes out of a one-row generator, so
    later filters on ``post`` are not pushed below it and the message is
    parsed only once.
    """
    prepare(messages.sparkSession)
    post = J.parse_object(F.col(column))
    if on_error == "fail":
        post = F.when(post.isNull(), F.raise_error(F.lit("message is not one JSON object"))).otherwise(post)
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    return messages.select("*", F.inline(F.array(F.struct(post.alias(POST)))))


def rejects(posts: DataFrame) -> DataFrame:
    """Rows whose message is not a JSON object or has no usable event time, with ``reason``."""
    p = F.col(POST)
    reason = F.when(p.isNull(), F.lit("bad_json")).when(
        J.digits_or_int(p, "$.timestamp_ms").isNull(), F.lit("bad_time")
    )
    return posts.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop(POST)


def keep_with_text(posts: DataFrame) -> DataFrame:
    """Posts holding a top-level ``text`` key, even with a null value."""
    return posts.where(J.has_key(F.col(POST), "$.text"))


def keep_with_language(posts: DataFrame) -> DataFrame:
    """Posts whose ``user`` object holds the key ``lang``.

    When the posts carry ``event_time``, the filter also mentions it, so it
    stays above a watermark and filtered posts still advance event time.
    """
    cond = J.has_key(F.col(POST), "$.user.lang")
    if "event_time" in posts.columns:
        cond = cond | F.col("event_time").isNull()
    return posts.where(cond)


def keep_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose ``user.lang`` is exactly the JSON string ``lang`` (case and spaces matter)."""
    return posts.where(J.json_string(F.col(POST), "$.user.lang") == F.lit(lang))


def with_language(posts: DataFrame, column: str = "value") -> DataFrame:
    """Add ``lang``: ``user.lang`` as text (JSON null is ``"null"``, objects and arrays ``""``).

    ``column`` is the message text the posts were parsed from.
    """
    return posts.withColumn("lang", J.as_text(F.col(POST), "$.user.lang", F.col(column)))


def select_text(posts: DataFrame, column: str = "value") -> DataFrame:
    """Add ``text``: the top-level ``text`` as text (JSON null is ``"null"``).

    ``column`` is the message text the posts were parsed from.
    """
    return posts.withColumn("text", J.as_text(F.col(POST), "$.text", F.col(column)))


def tokenize(posts: DataFrame, column: str = "text") -> DataFrame:
    """One row per word of ``column``, split on single spaces, in ``word``."""
    return posts.withColumn("word", F.explode(split_words(F.col(column))))


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_ms`` and ``event_time`` from ``timestamp_ms``; posts without a usable time are dropped."""
    ms = J.digits_or_int(F.col(POST), "$.timestamp_ms")
    return posts.withColumn("event_ms", ms).where(F.col("event_ms").isNotNull()).withColumn(
        "event_time", from_ms(F.col("event_ms"))
    )


def with_watermark(posts: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Tolerate ``delay`` of disorder in event time; windows close when the watermark passes them."""
    return posts.withWatermark("event_time", delay)


def language_counts(posts: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Posts per language and tumbling window: count, lang, window_start_ms.

    Posts that already have ``lang`` are counted by it.
    """
    posts = posts if "lang" in posts.columns else with_language(posts)
    counts = posts.groupBy(F.window("event_time", size), "lang").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("count", "lang", F.unix_millis("window.start").alias("window_start_ms"))


def word_counts(words: DataFrame, size: str = "60 seconds", slide: str = "10 seconds", panes: bool = False) -> DataFrame:
    """Words per sliding window: window_start_ms, word, count.

    With ``panes`` words are counted once per ``slide`` and these counts are summed
    over the windows, so a stream moves and keeps one row per word and slide instead of one
    per window.  A stream then drops a late word once its slide has closed,
    also from windows that are still open.
    """
    one = F.count(F.lit(1))
    if panes:
        words = words.groupBy(F.window("event_time", slide).alias("pane"), "word").agg(one.alias("n"))
        words, one = words.select(F.window_time("pane").alias("event_time"), "word", "n"), F.sum("n")
    counts = words.groupBy(F.window("event_time", size, slide), "word").agg(one.alias("count"))
    return counts.select(F.unix_millis("window.start").alias("window_start_ms"), "word", "count")


def rewindow(counts: DataFrame, size_ms: int = MINUTE_MS, slide_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Label each sliding window's counts with the slide-long window that receives them.

    A window result carries the time ``end - 1 ms``, which falls in the
    tumbling window starting at ``end - slide``: that start is the label.
    """
    return counts.withColumn("label_ms", label_ms(F.col("window_start_ms"), size_ms, slide_ms))


def top_words(labelled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words per label (count descending, then word): label_ms, rank, word, count."""
    ranked = ranking.top_n(labelled, ["label_ms"], [F.desc("count"), F.asc("word")], n)
    return ranked.select("label_ms", "rank", "word", "count")


def top_words_messages(ranked: DataFrame, style: str = "text") -> DataFrame:
    """One message per label: ``label_ms`` and ``value``, as text (``style="text"``) or JSON."""
    lists = ranking.ranked_list(ranked, ["label_ms"], "rank", ["word", "count"], "top")
    if style == "text":
        return lists.select("label_ms", text_message(from_ms(F.col("label_ms")), F.col("top")).alias("value"))
    if style == "json":
        return lists.select("label_ms", F.to_json(F.struct(F.col("label_ms").alias("label"), "top")).alias("value"))
    raise ValueError("style must be 'text' or 'json'")

