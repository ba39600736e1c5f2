"""Quality rules with a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps the
measurements and one bit for each failed rule, so a policy is only a mask: a new
policy, or the effect of dropping a rule, is computed from the ledger without
reading texts again.

A null text has no words.  Repeated rows and null ids are kept as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window that counts as repeated.
WINDOW = 8

#: Name and failure condition over the measurements; the order gives the bits and never changes.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "too_long": "n_words > 1000000",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2025-1": ("few_words", "repeated_words", "many_symbols"),
    "2025-2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "word_length"),
}
CURRENT = "2025-2"


def mask(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeated_words(row: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words inside windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash.  Only texts in which a hash repeats
    have their windows sorted.
    """
    hashes = F.expr(
        f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64("
        + ", ".join(f"words[i + {k}]" for k in range(WINDOW))
        + ")))"
    )
    row = row.withColumn("windows", hashes)
    ordered = F.expr(
        "if(size(array_distinct(windows)) = size(windows), NULL,"
        " sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))))"
    )
    row = row.withColumn("ordered", ordered).drop("windows")
    again = F.expr(
        "sort_array(transform(filter(ordered, (w, k) -> coalesce(get(ordered, k - 1).h = w.h, false)"
        " OR coalesce(get(ordered, k + 1).h = w.h, false)), w -> w.i))"
    )
    row = row.withColumn("again", again).drop("ordered")
    covered = F.expr(
        f"coalesce(aggregate(transform(again, (at, k) -> least({WINDOW}, coalesce(get(again, k + 1) - at, {WINDOW}))),"
        " 0L, (n, x) -> n + x), 0L)"
    )
    return row.withColumn("n_repeat_words", covered).drop("again")


def _measured(texts: DataFrame) -> DataFrame:
    """Add the measurements and ``failed`` to a frame with the columns ``row`` and ``text``."""
    row = texts.select("row", F.coalesce("text", F.lit("")).alias("text"))
    row = row.select(
        "row",
        "text",
        F.array_remove(F.split("text", BREAKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"),
    )
    row = row.select(
        "row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    row = _repeated_words(row).drop("words")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    row = row.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))
    # A generator keeps later filters from being rewritten over the texts, which would measure them again.
    return row.select("row", F.inline(F.array(F.struct(*MEASURES))))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failed")


def ledger(documents: DataFrame) -> DataFrame:
    """doc_id, the measurements, and ``failed`` with one bit for each failed rule."""
    return _measured(documents.select(F.col("doc_id").alias("row"), "text")).select(F.col("row").alias("doc_id"), *MEASURES)


def passes(policy: str = CURRENT, failed: str = "failed") -> Column:
    """True where a ledger row passes the policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def passing(documents: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The documents that pass, with all their columns."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text")
    return _measured(rows).where(passes(policy)).select("row.*")


def ablation(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would pass without it.

    Documents are first counted by their failure bits, so at most
    ``2 ** len(RULES)`` rows are looked at per rule.
    """
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]]))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.expr("bits & r.bit") != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.expr("bits = r.bit"), F.col("count"))), F.lit(0)).alias("n_failed_alone"),
        )
    )
