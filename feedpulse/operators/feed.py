"""Classifying raw feed lines, as the ingest job sees them.

A line is *kept* when its payload is one JSON object holding the top-level key
``text`` (JSON null counts as present; a nested ``text`` does not).  A line is
*rejected* when its payload is not one JSON value: ``empty`` when it is empty
or only white space, ``bad_json`` otherwise.  Lines that parse but are not
kept (notices, arrays, scalars) are neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import json as J
from feedpulse.session import prepare


def blank(payload: Column) -> Column:
    """Empty or only JSON white space."""
    return F.coalesce(payload.rlike("^[ \t\n\r]*$"), F.lit(True))


# The keys of a feed object the jobs read: a post's text, and the notices.
NOTICE_SCHEMA = "`text` VARIANT, `delete` VARIANT, `limit` VARIANT, `warning` VARIANT"


def classify(lines: DataFrame, keep: list[str], payload: str = "payload") -> DataFrame:
    """Add line classes and notice fields to the ``keep`` columns.

    Added: ``is_json`` (one JSON value), ``is_object``, ``is_kept`` (an object
    with a top-level ``text`` key), ``reason`` (``empty`` or ``bad_json`` for
    unparsable lines, else NULL), ``has_delete``, ``has_limit``,
    ``has_warning`` and ``track`` (``limit.track`` when a JSON integer).

    Only the keys above are read from objects (``from_json``).  Fields come out
    of a one-row generator so that later filters do not copy the parsing.
    """
    prepare(lines.sparkSession)
    p = F.col(payload)
    parsed = lines.select(
        *keep,
        p.alias("_text"),
        J.object_fields(p, NOTICE_SCHEMA).alias("_j"),
        blank(p).alias("_blank"),
    )
    j = F.col("_j")
    is_object = j.isNotNull()
    # Other lines (arrays, scalars, junk) are parsed whole.
    is_json = F.when(is_object, F.lit(True)).otherwise(J.parse_value(F.col("_text")).isNotNull())
    fields = [
        is_json.alias("is_json"),
        is_object.alias("is_object"),
        F.coalesce(j["text"].isNotNull(), F.lit(False)).alias("is_kept"),
        F.when(~is_json, F.when(F.col("_blank"), F.lit("empty")).otherwise(F.lit("bad_json"))).alias("reason"),
        F.coalesce(j["delete"].isNotNull(), F.lit(False)).alias("has_delete"),
        F.coalesce(j["limit"].isNotNull(), F.lit(False)).alias("has_limit"),
        F.coalesce(j["warning"].isNotNull(), F.lit(False)).alias("has_warning"),
        J.json_int(j["limit"], "$.track").alias("track"),
    ]
    return parsed.select(*keep, F.inline(F.array(F.struct(*fields))))


def deleted_posts(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """The posts that deletion notices name: post_id, each once.

    A notice is one JSON object whose ``delete.status.id`` is a JSON integer.
    """
    prepare(lines.sparkSession)
    notice = J.object_fields(F.col(payload), "`delete` VARIANT")
    post_id = J.json_int(notice["delete"], "$.status.id").alias("post_id")
    ids = lines.select(F.inline(F.array(F.struct(post_id))))
    return ids.where(F.col("post_id").isNotNull()).distinct()
