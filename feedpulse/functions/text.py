"""Word splitting as the word count sees it.

Text is split on the single space character U+0020 only.  Leading and interior
empty pieces are kept as the word "", trailing empty pieces are dropped, the
empty text gives one word "" and a text of only spaces gives none.  Tabs,
newlines, case, punctuation and every other character are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """ARRAY<STRING> of the words of ``text`` (NULL text gives NULL).

    ``rtrim`` without a trim set removes only U+0020, which is exactly the
    run of trailing empty pieces that splitting must drop.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def is_hashtag(word: Column) -> Column:
    """A word that starts with ``#`` and has at least one character after it."""
    return word.startswith("#") & (F.char_length(word) > 1)
