"""The analytics job as Structured Streaming queries.

A decode stage reads the topic once and writes narrow decoded records; each
branch streams from them, stamps event time and applies a one-minute
watermark.  The branches:

* the archive writes English records into minute folders (no window, so late
  records are archived too);
* language counts close 10-second windows and index one document per count;
* word counts close 60-second windows sliding by 10 seconds, and each batch of
  closed windows is ranked into top-ten lists and published.

Filters that follow the watermark mention the event-time column, so Catalyst
keeps them above it: records without a language still advance event time.  Every query has its own checkpoint and resumes
from its committed offsets and window state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.time import from_ms
from feedpulse.operators import index as IX
from feedpulse.operators import records, steps
from feedpulse.functions.render import json_message, text_message
from feedpulse.plans.words import TOP_N, lists_of
from feedpulse.sinks import archive
from feedpulse.session import prepare_streaming

WATERMARK = "1 minute"
AVAILABLE_NOW = {"availableNow": True}


# What the decode stage keeps of every record; the message itself is kept only
# for the language the archive stores and for rejects.
DECODED_FIELDS = ["event_ms", "has_lang", "user_lang", "has_text", "text", "user_lang_string"]
DECODED_SCHEMA = (
    "partition INT, offset BIGINT, msg_ts TIMESTAMP, value STRING, is_object BOOLEAN, event_ms BIGINT, "
    "has_lang BOOLEAN, user_lang STRING, has_text BOOLEAN, text STRING, user_lang_string STRING, reason STRING"
)


def decode_topic(messages: DataFrame, lang: str = "en") -> DataFrame:
    """Topic records with every field the branches read; ``value`` only for ``lang`` records and rejects."""
    d = records.decode(messages, DECODED_FIELDS, keep=["partition", "offset", "msg_ts", "value"])
    d = d.withColumn("reason", records.reject_reason())
    needed = (F.col("user_lang_string") == F.lit(lang)) | F.col("reason").isNotNull()
    return d.withColumn("value", F.when(needed, F.col("value")))


def _decoded(source: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """Usable decoded records from raw topic messages, or as they are when already decoded."""
    if "event_ms" in source.columns:
        return records.usable(source)
    return records.usable(records.decode(source, fields, keep=keep))


def stamped(messages: DataFrame, fields: list[str], keep: list[str] | None = None, delay: str = WATERMARK) -> DataFrame:
    """Decoded usable records with ``event_time`` and an event-time watermark.

    ``messages`` are raw topic records, or records already decoded by
    :func:`decode_topic` (then nothing is parsed again).
    """
    keep = keep or ["partition", "offset"]
    d = _decoded(messages, ["event_ms", *fields], keep)
    return steps.with_watermark(d.withColumn("event_time", from_ms(F.col("event_ms"))), delay)


def _after_watermark(cond) -> F.Column:
    """A filter that stays above the watermark: it mentions the event-time column."""
    return cond | F.col("event_time").isNull()


def language_count_stream(messages: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Closed 10-second windows per language: count, lang, window_start_ms."""
    d = stamped(messages, ["has_lang", "user_lang"], delay=delay).where(_after_watermark(F.col("has_lang")))
    return steps.language_counts(d.select("event_time", F.col("user_lang").alias("lang")))


def word_count_stream(messages: DataFrame, delay: str = WATERMARK, panes: bool = False) -> DataFrame:
    """Closed sliding windows per word: window_start_ms, word, count.

    ``panes`` keeps a sixth of the state but drops more late words, see :func:`steps.word_counts`.
    """
    d = stamped(messages, ["has_lang", "has_text", "text"], delay=delay)
    d = d.where(_after_watermark(F.col("has_lang") & F.col("has_text")))
    return steps.word_counts(steps.tokenize(d.select("event_time", "text")), panes=panes)


def rank_closed_windows(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top-n lists of a batch of closed windows: label_ms, top, text and JSON messages.

    One watermark governs the query, so all rows of a window close in the
    same micro-batch and ranking a batch ranks whole windows.
    """
    lists = lists_of(steps.top_words(steps.rewindow(counts), n))
    return lists.select(
        "label_ms",
        "top",
        text_message(from_ms(F.col("label_ms")), F.col("top")).alias("message"),
        json_message(F.col("label_ms"), F.col("top")).alias("json"),
    )


def _session(df: DataFrame) -> None:
    prepare_streaming(df.sparkSession)


def _query(writer, trigger: dict | None, name: str | None):
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer


def start_archive(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    lang: str = "en",
    trigger: dict | None = None,
    clock: str = "event",
) -> StreamingQuery:
    """Archive records whose user.lang is exactly ``lang`` into event-time minute folders.

    Copies of a record (same partition and offset) are written once, and no
    record is too late: the query keeps no state and has no watermark.
    ``clock`` picks the minute: event time (the default, repeatable),
    arrival time or the processing wall clock.
    """
    _session(messages)
    d = _decoded(messages, ["event_ms", "user_lang_string"], ["partition", "offset", "msg_ts", "value"])
    d = d.where(F.col("event_ms").isNotNull() & (F.col("user_lang_string") == F.lit(lang)))
    return archive.stream_minute_buckets(archive.with_bucket(d, clock), path, checkpoint, trigger=trigger)


def start_rejects(decoded: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine the records of :func:`decode_topic` that cannot be used: partition, offset, reason, value."""
    _session(decoded)
    rejects = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
    writer = rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _query(writer, trigger, None).start(path)


def start_language_counts(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Language counts of closed windows, appended to Parquet at ``path``."""
    _session(messages)
    counts = language_count_stream(messages)
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _query(writer, trigger, name).start(path)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped language-count stream still holds, with their counts so far: lang, window_start_ms, count.

    They are read from the state in the stream's checkpoint, which stays as it is.
    """
    state = spark.read.format("statestore").load(checkpoint)
    key = state.schema["key"].dataType
    lang = next(f.name for f in key.fields if f.dataType.typeName() == "string")
    window = next(f.name for f in key.fields if f.dataType.typeName() == "struct")
    count = state.schema["value"].dataType.fields[0].name
    return state.select(
        F.col("key")[lang].alias("lang"), F.unix_millis(F.col("key")[window]["start"]).alias("window_start_ms"), F.col("value")[count].alias("count")
    )


def start_index(
    messages: DataFrame,
    index_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    endpoint: str | None = None,
) -> StreamingQuery:
    """Index one document per closed (language, window) count; ids make replays idempotent.

    With ``endpoint`` the documents are sent to that index in bulk requests, and
    those it refuses for good go to a table of dead letters at ``index_path``, so one
    bad document doesn't stop the stream.  Without it all are appended to the file
    stand-in at ``index_path``.
    """
    _session(messages)
    from feedpulse.sinks.index import bulk_client, deliver, write_dead_letters, write_index_files

    docs = IX.index_documents(language_count_stream(messages))

    def write(batch: DataFrame, batch_id: int) -> None:
        if endpoint:
            write_dead_letters(deliver(batch, bulk_client(endpoint)), index_path, batch_id)
        else:
            write_index_files(batch, index_path, batch_id)

    writer = docs.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return _query(writer, trigger, None).start()


def start_word_counts(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, panes: bool = False
) -> StreamingQuery:
    """Sliding word counts of closed windows, appended to Parquet at ``path``."""
    _session(messages)
    counts = word_count_stream(messages, panes=panes)
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _query(writer, trigger, None).start(path)


def start_top_words(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    n: int = TOP_N,
    trigger: dict | None = None,
    publish=None,
) -> StreamingQuery:
    """Rank every batch of closed sliding windows and write the top lists and messages below ``path``.

    ``publish``, when given, also receives each batch's text messages as a
    ``value`` column, and the batch id, to send them to the word-count topic.
    Each batch has its own folder, so a batch that runs again replaces its lists.
    """
    _session(messages)
    counts = word_count_stream(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        lists = rank_closed_windows(batch, n).persist()
        try:
            lists.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
            if publish is not None:
                publish(lists.select(F.col("message").alias("value")), batch_id)
        finally:
            lists.unpersist()

    writer = counts.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return _query(writer, trigger, None).start()


def start_decoder(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the topic once into narrow records at ``path`` (Parquet), for the branches to stream from.

    The query is stateless and its file sink commits each batch exactly once.
    """
    _session(messages)
    writer = decode_topic(messages).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _query(writer, trigger, None).start(path)


def read_decoded(spark, path: str) -> DataFrame:
    """The decode stage's output as a stream."""
    return spark.readStream.schema(DECODED_SCHEMA).parquet(path)


def start_analytics_job(
    messages: DataFrame,
    out: str,
    checkpoints: str,
    trigger: dict | None = None,
    index_endpoint: str | None = None,
    publish_top_words=None,
    decode_once: bool = True,
) -> list[StreamingQuery]:
    """Fan the topic out to the archive, the count index and the top-word lists.

    With ``decode_once`` (the default) the topic is read and decoded by one
    query into ``out/decoded``, and the three branches stream from there, so
    the messages are read and parsed once however many branches there are.
    Each branch is its own query with its own checkpoint and watermark.
    Outputs go to ``out/archive``, ``out/index`` (unless ``index_endpoint``
    names a live index) and ``out/top_words``; ``publish_top_words`` also
    receives the top-word messages, e.g. to send them to a topic.  Records that
    cannot be used go to ``out/rejects`` with their reason.

    With an ``availableNow`` trigger the decode stage runs to completion
    before the branches start, so they see everything it decoded.
    """
    trigger = trigger or AVAILABLE_NOW
    started: list[StreamingQuery] = []
    source = messages
    if decode_once:
        decoder = start_decoder(messages, os.path.join(out, "decoded"), os.path.join(checkpoints, "decoded"), trigger)
        started.append(decoder)
        if trigger.get("availableNow"):
            decoder.awaitTermination()
        source = read_decoded(messages.sparkSession, os.path.join(out, "decoded"))
    rejects = source if decode_once else decode_topic(messages)
    return started + [
        start_rejects(rejects, os.path.join(out, "rejects"), os.path.join(checkpoints, "rejects"), trigger),
        start_archive(source, os.path.join(out, "archive"), os.path.join(checkpoints, "archive"), trigger=trigger),
        start_index(
            source, os.path.join(out, "index"), os.path.join(checkpoints, "index"), trigger=trigger,
            endpoint=index_endpoint,
        ),
        start_top_words(
            source, os.path.join(out, "top_words"), os.path.join(checkpoints, "top_words"), trigger=trigger,
            publish=publish_top_words,
        ),
    ]
