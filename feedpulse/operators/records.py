"""Decoding topic messages into the fields the analytics job uses.

A topic record is one ``(partition, offset)``; a stored row that repeats both
is a copy of the same record.  Decoding parses each message once into a
VARIANT and reads the few fields the jobs use.  Copies are removed after
parsing, in one of two ways: jobs that keep only narrow decoded fields drop
equal rows with a hash ``distinct`` (:func:`distinct_records`); jobs that keep
text or the whole message find repeated keys with a key-only pass and keep
the first copy in place (:func:`first_copies`), so payloads never move.

Record rules shared by the jobs:

* ``bad_json``: the message is NULL or not a single JSON object;
* ``bad_time``: top-level ``timestamp_ms`` is absent, null, or neither a JSON
  integer nor a string of decimal digits;
* ``ok``: everything else; ``event_ms`` is then the event time.

A record *has a language* when ``user`` is an object holding the key
``lang``; the language is that value as text (see
:func:`feedpulse.functions.json.as_text`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import json as J
from feedpulse.functions.text import split_words
from feedpulse.session import prepare, stored

# Fields that decode() can add: the JSON path each reads and how it is read.
# A path is a top-level key, or ("user", key) for a key of the user object.
_FIELDS = {
    "event_ms": (("timestamp_ms",), J.digits_or_int_of),
    "post_id": (("id",), J.int_of),
    "has_text": (("text",), Column.isNotNull),
    "has_lang": (("user", "lang"), Column.isNotNull),
    "user_lang": (("user", "lang"), J.text_of),
    "user_id": (("user", "id"), J.int_of),
    "text": (("text",), J.text_of),
    "post_lang": (("lang",), J.text_of),
    "has_post_lang": (("lang",), Column.isNotNull),
    # Typed fields: the value only when the JSON type matches.
    "text_string": (("text",), J.string_of),
    "user_lang_string": (("user", "lang"), J.string_of),
    "post_lang_string": (("lang",), J.string_of),
    "created_at": (("created_at",), J.string_of),
    "screen_name": (("user", "screen_name"), J.string_of),
    "followers": (("user", "followers_count"), J.int_of),
    "reply_to": (("in_reply_to_status_id",), J.int_of),
}


def _schema(fields: list[str]) -> str:
    """The ``from_json`` schema reading the top-level keys ``fields`` need.

    Every key is read as a VARIANT, nested ones included: a key repeated with
    a value of another type (an object, then ``false``) must keep its last
    value, which a struct-typed field would not.
    """
    top: list[str] = []
    for name in fields:
        key = _FIELDS[name][0][0]
        if key not in top:
            top.append(key)
    return ", ".join(f"`{key}` VARIANT" for key in top)


def decode(
    messages: DataFrame,
    fields: Iterable[str],
    keep: Iterable[str] = ("partition", "offset"),
    value: str = "value",
) -> DataFrame:
    """Add ``is_object`` and the requested decoded ``fields`` to the kept columns.

    ``is_object`` is true when the message is one JSON object.  Fields are NULL
    for other messages.

    Only the keys the fields need are read (``from_json`` with those keys
    declared as VARIANT).  The decoded fields are emitted by a
    one-row generator rather than a projection: Catalyst would otherwise push
    later filters below the projection and copy the parse into every
    predicate that reads a decoded field, parsing each message several times.
    """
    prepare(messages.sparkSession)
    keep = list(keep)
    fields = list(fields)
    schema = _schema(fields)
    text = F.col(value)
    parsed = messages.select(
        *keep,
        text.alias("_text"),
        J.object_fields(text, schema).alias("_j"),
    )
    j = F.col("_j")
    is_object = j.isNotNull()

    def field(name):
        path, read = _FIELDS[name]
        node = j[path[0]] if len(path) == 1 else J.node(j[path[0]], f"$.{path[1]}")
        if read is J.text_of:
            # Fractional numbers print from the text itself; read only for such values.
            return F.when(is_object, J.text_of(node, J.string_at(F.col("_text"), path)))
        return F.when(is_object, read(node))

    rec = F.struct(is_object.alias("is_object"), *[field(name).alias(name) for name in fields])
    return parsed.select(*keep, F.inline(F.array(rec)))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``.

    Stored copies of a record are whole-row equal, so removing duplicate rows
    of any projection that includes the record key keeps exactly one per
    record.  All columns are grouping keys, which keeps the aggregation on the
    hash path and lets each task drop its local copies before the shuffle.
    """
    return df.distinct()


# Place of a stored row: its file and its row number in it.
LOCATION = "_loc"


def located(messages: DataFrame) -> DataFrame:
    """Tag every stored row with its place in ``_loc``.

    The place is recomputed for each use and must come out the same, so it is
    read from the file, not from how tasks happen to split it.  Rows that come
    from no file are numbered in order; their partitions are fixed.
    """
    try:
        return messages.withColumn(LOCATION, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return messages.withColumn(LOCATION, F.monotonically_increasing_id())


def first_copies(rows: DataFrame, tagged: DataFrame) -> DataFrame:
    """Keep one row per ``(partition, offset)`` without moving the rows.

    ``rows`` are derived row by row from ``tagged`` (see :func:`located`) and
    carry its ``_loc``.  Copies of a record are whole-row equal, so keeping the
    copy with the first place keeps exactly one.  Only the record keys are
    shuffled to find repeated keys; that set is stored once, so Spark knows its
    size and broadcasts it if it is small.  Records then stay where they were
    read and their payloads never cross the network.
    """
    counts = tagged.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min(LOCATION).alias("_first")
    )
    repeated = stored(counts.where(F.col("_copies") > 1).select("partition", "offset", "_first"), "copies")
    joined = rows.join(repeated, ["partition", "offset"], "left")
    keep = F.col("_first").isNull() | (F.col(LOCATION) == F.col("_first"))
    return joined.where(keep).drop("_first", LOCATION)


def usable(df: DataFrame) -> DataFrame:
    """Records that are JSON objects with a usable event time."""
    return df.where(F.col("is_object") & F.col("event_ms").isNotNull())


def status() -> Column:
    """``bad_json``, ``bad_time`` or ``ok`` for decoded rows."""
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("event_ms").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def reject_reason() -> Column:
    """Why a decoded row cannot be used; NULL if it can."""
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("event_ms").isNull(), F.lit("bad_time"))
        .when(F.col("has_lang") & ~F.col("has_text"), F.lit("no_text"))
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """One row per record with its parse status and the fields the jobs use."""
    fields = ["event_ms", "post_id", "has_text", "has_lang", "user_lang", "user_id"]
    d = distinct_records(decode(messages, fields))
    ok_obj = F.col("is_object")
    return d.select(
        "partition",
        "offset",
        status().alias("status"),
        *[
            F.when(ok_obj, F.col(c)).alias(c)
            for c in ["event_ms", "post_id", "has_text", "has_lang", "user_lang", "user_id"]
        ],
    )


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Records the analytics job cannot use, each with the first reason it fails.

    ``bad_json`` and ``bad_time`` as in :func:`decode_records`; ``no_text`` when
    the record has a language but no top-level ``text`` key.  Records merely
    lacking a language are filtered, not rejected.  The message is copied.
    """
    tagged = located(messages)
    d = decode(tagged, ["event_ms", "has_text", "has_lang"], keep=["partition", "offset", "value", LOCATION])
    rejected = d.select("partition", "offset", reject_reason().alias("reason"), "value", LOCATION).where(
        F.col("reason").isNotNull()
    )
    return first_copies(rejected, tagged)


def language_records(messages: DataFrame, require_text: bool = False) -> DataFrame:
    """Distinct usable records that have a language: partition, offset, event_ms, lang.

    With ``require_text`` only records that also hold a top-level ``text`` key count.
    """
    d = usable(decode(messages, ["event_ms", "has_lang", "user_lang", "has_text"]))
    keep = F.col("has_lang") & F.col("has_text") if require_text else F.col("has_lang")
    d = d.where(keep).select("partition", "offset", "event_ms", F.col("user_lang").alias("lang"))
    return distinct_records(d)


def text_records(messages: DataFrame, with_lang: bool = False) -> DataFrame:
    """Distinct usable records with a language and a ``text`` key.

    Columns: partition, offset, event_ms, text (and lang when ``with_lang``).
    """
    tagged = located(messages)
    fields = ["event_ms", "has_lang", "has_text", "user_lang", "text"]
    d = usable(decode(tagged, fields, keep=["partition", "offset", LOCATION]))
    d = d.where(F.col("has_lang") & F.col("has_text"))
    cols = ["partition", "offset", "event_ms", "text", LOCATION]
    if with_lang:
        cols.append(F.col("user_lang").alias("lang"))
    return first_copies(d.select(*cols), tagged)


def post_tokens(messages: DataFrame) -> DataFrame:
    """One row per word of every usable record with a language and a text key.

    Columns: partition, offset, pos (0-based), word, event_ms.
    """
    recs = text_records(messages)
    return recs.select(
        "partition",
        "offset",
        F.posexplode(split_words(F.col("text"))).alias("pos", "word"),
        "event_ms",
    )


def english_posts(messages: DataFrame, lang: str = "en") -> DataFrame:
    """Records whose ``user.lang`` is exactly the JSON string ``lang``.

    Comparison is exact (case and white space matter); the top-level ``lang``
    plays no part.  Columns: partition, offset, event_ms, user_id, msg_ts, value.
    """
    tagged = located(messages)
    d = decode(
        tagged,
        ["event_ms", "user_lang_string", "user_id"],
        keep=["partition", "offset", "msg_ts", "value", LOCATION],
    )
    kept = d.where(F.col("event_ms").isNotNull() & (F.col("user_lang_string") == F.lit(lang)))
    return first_copies(kept.select("partition", "offset", "event_ms", "user_id", "msg_ts", "value", LOCATION), tagged)


def typed_posts(messages: DataFrame) -> DataFrame:
    """A typed, flat row of the main fields for every usable record.

    A field is NULL unless the JSON value at its path has the expected type.
    """
    tagged = located(messages)
    d = decode(
        tagged,
        [
            "post_id", "created_at", "text_string", "user_id", "screen_name",
            "user_lang_string", "post_lang_string", "followers", "reply_to", "event_ms",
        ],
        keep=["partition", "offset", "msg_ts", LOCATION],
    )
    d = d.where(F.col("event_ms").isNotNull()).select(
        "partition",
        "offset",
        "post_id",
        "created_at",
        F.col("text_string").alias("text"),
        "user_id",
        "screen_name",
        F.col("user_lang_string").alias("user_lang"),
        F.col("post_lang_string").alias("lang"),
        "followers",
        "reply_to",
        F.timestamp_millis("event_ms").alias("event_time"),
        "msg_ts",
        LOCATION,
    )
    return first_copies(d, tagged)
