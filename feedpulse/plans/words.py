"""Batch jobs of the word branch: sliding word counts and ranked top lists.

Words come from :func:`feedpulse.operators.records.post_tokens` rules: usable
records with a user language and a ``text`` key, split on single spaces.
Counts cover 60-second windows sliding by 10 seconds; a list is labelled with
its window's end minus 10 seconds.

Counting goes through 10-second panes (one partial count per word and pane,
then spread to the six windows), so only per-pane counts are replicated.
The top lists count and rank together (:mod:`feedpulse.operators.top_items`), so
the counts of whole windows are never sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import text as T
from feedpulse.functions.render import json_message, text_message
from feedpulse.functions.time import from_ms
from feedpulse.operators import ranking, records
from feedpulse.operators.top_items import top_items
from feedpulse.operators.windows import MINUTE_MS, TEN_SECONDS_MS, label_ms, sliding_counts
from feedpulse.session import prepare, published
from feedpulse.sources import tables

TOP_N = 10


def words_of(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of each record: ``*keep``, ``event_ms``, ``word``."""
    return recs.select(*keep, "event_ms", F.explode(T.split_words(F.col("text"))).alias("word"))


def word_counts_of(words: DataFrame, keys: tuple[str, ...] = ("word",)) -> DataFrame:
    """Counts per key and sliding window: ``*keys``, ``window_start_ms``, ``count``."""
    return sliding_counts(words, list(keys), size_ms=MINUTE_MS, slide_ms=TEN_SECONDS_MS)


def top_of(
    words: DataFrame,
    n: int = TOP_N,
    item: str = "word",
    group: tuple[str, ...] = (),
) -> DataFrame:
    """Count items and rank them per label (and ``group``): ``*group``, label_ms, rank, item, count."""
    ranked = top_items(words, item, n, group, size_ms=MINUTE_MS, slide_ms=TEN_SECONDS_MS)
    return ranked.select(*group, label_ms(F.col("window_start_ms")).alias("label_ms"), "rank", item, "count")


def _post_words(spark: SparkSession, base: str, with_lang: bool = False) -> DataFrame:
    recs = records.text_records(tables.post_messages(spark, base), with_lang=with_lang)
    return words_of(recs, ("lang",) if with_lang else ())


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word in 60 s windows sliding by 10 s, with window bounds as timestamps."""
    prepare(spark)
    counts = word_counts_of(_post_words(spark, base))
    return counts.select(
        from_ms(F.col("window_start_ms")).alias("window_start"),
        from_ms(F.col("window_start_ms") + MINUTE_MS).alias("window_end"),
        "word",
        "count",
    )


def frequent_word_counts(spark: SparkSession, base: str, min_count: int = 5) -> DataFrame:
    """Sliding-window word counts of at least ``min_count``."""
    prepare(spark)
    counts = word_counts_of(_post_words(spark, base))
    return counts.where(F.col("count") >= min_count).select("window_start_ms", "word", "count")


def top_words_of(messages: DataFrame, n: int = TOP_N) -> DataFrame:
    """label_ms, rank, word, count of the top ``n`` words of every label."""
    words = words_of(records.text_records(messages))
    return top_of(words, n)


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent words of every 10-second label."""
    prepare(spark)
    return top_words_of(tables.post_messages(spark, base))


def lists_of(ranked: DataFrame) -> DataFrame:
    """One row per label: ``label_ms`` and ``top``, the (word, count) pairs in rank order."""
    return ranking.ranked_list(ranked, ["label_ms"], "rank", ["word", "count"], "top")


def top_words_lists(spark: SparkSession, base: str) -> DataFrame:
    """The top-ten list of every label as one nested row: label (timestamp), top."""
    prepare(spark)
    lists = lists_of(top_words_of(tables.post_messages(spark, base)))
    return lists.select(from_ms(F.col("label_ms")).alias("label"), "top")


def text_messages_of(messages: DataFrame) -> DataFrame:
    """The text message of every label's top words: label_ms, value."""
    lists = lists_of(top_words_of(messages))
    return lists.select("label_ms", text_message(from_ms(F.col("label_ms")), F.col("top")).alias("value"))


def publish_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Publish the text message of every label and return what was published: label_ms, value."""
    prepare(spark)
    return published(text_messages_of(tables.post_messages(spark, base)), "top-words")


def top_words_messages_json(spark: SparkSession, base: str) -> DataFrame:
    """The JSON message of every label: label_ms, value."""
    prepare(spark)
    lists = lists_of(top_words_of(tables.post_messages(spark, base)))
    return lists.select("label_ms", json_message(F.col("label_ms"), F.col("top")).alias("value"))


def english_top_words(spark: SparkSession, base: str, lang: str = "en") -> DataFrame:
    """Top-ten words per label over records whose user.lang is exactly the string ``lang``."""
    prepare(spark)
    tagged = records.located(tables.post_messages(spark, base))
    d = records.decode(
        tagged, ["event_ms", "has_text", "user_lang_string", "text"], keep=["partition", "offset", records.LOCATION]
    )
    d = records.usable(d).where(F.col("has_text") & (F.col("user_lang_string") == F.lit(lang)))
    recs = records.first_copies(d.select("partition", "offset", "event_ms", "text", records.LOCATION), tagged)
    return top_of(words_of(recs))


def top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Top-ten hashtags (words starting with ``#`` and longer than it) per label."""
    prepare(spark)
    tags = _post_words(spark, base).where(T.is_hashtag(F.col("word"))).withColumnRenamed("word", "tag")
    return top_of(tags, item="tag")


def top_words_per_language(spark: SparkSession, base: str) -> DataFrame:
    """Top-ten words per user language and label."""
    prepare(spark)
    return top_of(_post_words(spark, base, with_lang=True), group=("lang",))


def rising_words(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """Per label, the ``n`` words whose count grew most against the window one minute earlier.

    Each pane count is added to the six windows that hold it as ``now`` and to
    the six windows one minute later as ``before``; one aggregation then gives
    both counts for every (window, word), with no self-join.
    """
    prepare(spark)
    words = _post_words(spark, base)
    pane = words.groupBy("word", (F.col("event_ms") - F.pmod("event_ms", F.lit(TEN_SECONDS_MS))).alias("pane")).agg(
        F.count(F.lit(1)).alias("c")
    )
    pane_start = F.col("pane")
    zero = F.lit(0).cast("bigint")
    steps = range(MINUTE_MS // TEN_SECONDS_MS)
    # Each pane count is "now" in the six windows holding the pane and
    # "before" in the six windows one minute later.
    as_now = [
        F.struct((pane_start - F.lit(k * TEN_SECONDS_MS)).alias("window_start_ms"), F.col("c").alias("now"), zero.alias("before"))
        for k in steps
    ]
    as_before = [
        F.struct(
            (pane_start - F.lit(k * TEN_SECONDS_MS - MINUTE_MS)).alias("window_start_ms"), zero.alias("now"), F.col("c").alias("before")
        )
        for k in steps
    ]
    spread = pane.select("word", F.inline(F.array(*as_now, *as_before)))
    both = spread.groupBy("word", "window_start_ms").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    both = both.where(F.col("now") > 0).withColumn("rise", F.col("now") - F.col("before")).where(F.col("rise") > 0)
    both = both.withColumn("label_ms", label_ms(F.col("window_start_ms")))
    ranked = ranking.top_n(both, ["label_ms"], [F.desc("rise"), F.asc("word")], n)
    return ranked.select("label_ms", "rank", "word", "now", "before", "rise")
