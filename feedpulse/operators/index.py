"""The language-count search index: document shape, cleanup and merge.

A count document is ``{"count":n,"lang":"..","window-start":epoch_ms}``.  Its
id is derived from the language and window start, so writing the same count
twice replaces the document instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import json as J
from feedpulse.session import prepare

INDEX_NAME = "post-stats"
DOC_TYPE = "stats"


def doc_id(lang: Column, window_start_ms: Column) -> Column:
    """A deterministic id per (lang, window start): SHA-256 of an unambiguous encoding.

    The language is JSON-encoded (quoted and escaped) before the window
    start is appended, so different pairs never share an encoding.
    """
    key = F.concat(F.to_json(F.array(lang)), F.lit("|"), window_start_ms.cast("string"))
    return F.sha2(key, 256)


def body(count: Column, lang: Column, window_start_ms: Column) -> Column:
    """The document JSON with keys in the order count, lang, window-start."""
    return F.to_json(
        F.struct(count.alias("count"), lang.alias("lang"), window_start_ms.alias("window-start"))
    )


def index_documents(counts: DataFrame) -> DataFrame:
    """Add doc_id and body to language counts (count, lang, window_start_ms)."""
    return counts.select(
        doc_id(F.col("lang"), F.col("window_start_ms")).alias("doc_id"),
        "count",
        "lang",
        "window_start_ms",
        body(F.col("count"), F.col("lang"), F.col("window_start_ms")).alias("body"),
    )


def stored_counts(docs: DataFrame, index_name: str = INDEX_NAME) -> DataFrame:
    """Readable documents of ``index_name``: doc_uid, indexed_at, lang, window_start_ms, count.

    A document is readable when its body is one JSON object whose ``count`` is
    a JSON integer or a digit string, ``lang`` a JSON string and
    ``window-start`` a JSON integer.
    """
    return body_counts(docs.where(F.col("index_name") == index_name), ["doc_uid", "indexed_at"])


def body_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the count, lang and window_start_ms of every readable ``body``."""
    prepare(docs.sparkSession)
    d = docs.select(*keep, J.parse_object(F.col("body")).alias("_v"))
    v = F.col("_v")
    rec = F.struct(
        J.digits_or_int(v, "$.count").alias("count"),
        J.json_string(v, "$.lang").alias("lang"),
        J.json_int(v, "$['window-start']").alias("window_start_ms"),
    )
    d = d.select(*keep, F.inline(F.array(rec)))
    return d.where(F.col("count").isNotNull() & F.col("lang").isNotNull() & F.col("window_start_ms").isNotNull())


def dedupe(stored: DataFrame) -> DataFrame:
    """One row per (lang, window): the latest document (ties: greatest uid), copies, conflicts."""
    latest = F.struct("indexed_at", "doc_uid")
    return stored.groupBy("lang", "window_start_ms").agg(
        F.max_by(F.struct("doc_uid", "count"), latest).alias("_keep"),
        F.count(F.lit(1)).alias("copies"),
        (F.min("count") != F.max("count")).alias("conflicting"),
    ).select(
        "lang",
        "window_start_ms",
        F.col("_keep.doc_uid").alias("keep_uid"),
        F.col("_keep.count").alias("count"),
        "copies",
        "conflicting",
    )


def superseded(stored: DataFrame) -> DataFrame:
    """Documents to delete, each with the one kept for its language and window.

    Columns: doc_uid, kept_uid, lang, window_start_ms.
    """
    kept = dedupe(stored).select("lang", "window_start_ms", F.col("keep_uid").alias("kept_uid"))
    others = stored.join(kept, ["lang", "window_start_ms"]).where(F.col("doc_uid") != F.col("kept_uid"))
    return others.select("doc_uid", "kept_uid", "lang", "window_start_ms")
