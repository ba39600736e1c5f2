"""Rendering top-word lists as outbound messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions.time import java_date_text


def text_message(label: Column, top: Column) -> Column:
    """``D - (D,[(w1,c1), (w2,c2)])`` with D the label as ``EEE MMM dd HH:mm:ss zzz yyyy``.

    The label's date is followed by the whole (date, list) pair, so it
    appears twice; words are written unescaped.
    """
    d = java_date_text(label)
    pairs = F.array_join(
        F.transform(top, lambda x: F.concat(F.lit("("), x["word"], F.lit(","), x["count"].cast("string"), F.lit(")"))),
        ", ",
    )
    return F.concat(d, F.lit(" - ("), d, F.lit(",["), pairs, F.lit("])"))


def json_message(label_ms: Column, top: Column) -> Column:
    """Compact JSON ``{"label":L,"top":[{"word":w,"count":c},...]}``, words JSON-escaped."""
    return F.to_json(F.struct(label_ms.alias("label"), top.alias("top")))
