"""Batch jobs over the language-count index: documents to write, cleanup, merge, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import index as IX
from feedpulse.plans.counts import language_counts_of
from feedpulse.session import prepare, scratch_folder, stored
from feedpulse.sinks.index import read_index_files, write_index_files
from feedpulse.sources import tables


def index_language_counts(spark: SparkSession, base: str) -> DataFrame:
    """Index one document per language count and return the index: doc_id, count, lang, window_start_ms, body."""
    prepare(spark)
    path = scratch_folder(spark, "index")
    write_index_files(IX.index_documents(language_counts_of(tables.post_messages(spark, base))), path)
    docs = IX.body_counts(read_index_files(spark, path), ["doc_id", "body"])
    return docs.select("doc_id", "count", "lang", "window_start_ms", "body")


def index_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Write the stats index with one document per language and window; return those kept, with copies and conflicts."""
    prepare(spark)
    docs = tables.index_docs(spark, base)
    clean_index(docs, scratch_folder(spark, "index-cleaned"))
    return IX.dedupe(IX.stored_counts(docs))


def clean_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index to ``path`` without superseded documents and return those left out."""
    deleted = stored(IX.superseded(IX.stored_counts(docs)), "index-deleted")
    docs.join(deleted.select("doc_uid"), "doc_uid", "left_anti").write.parquet(path)
    return deleted


def index_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Delete every document of the stats index that a later one for its language and window supersedes."""
    prepare(spark)
    return clean_index(tables.index_docs(spark, base), scratch_folder(spark, "index-cleaned"))


def merged_counts(docs: DataFrame, new: DataFrame) -> DataFrame:
    """One row per language and window of the index or the new counts: the new count if there is one, else the latest.

    ``source`` is ``new`` or ``kept``; ``replaced`` counts the stored documents
    that the row supersedes.
    """
    kept = IX.dedupe(IX.stored_counts(docs))
    joined = new.alias("n").join(kept.alias("k"), ["lang", "window_start_ms"], "full_outer")
    is_new = F.col("n.count").isNotNull()
    copies = F.coalesce(F.col("k.copies"), F.lit(0))
    return joined.select(
        "lang",
        "window_start_ms",
        F.when(is_new, F.col("n.count")).otherwise(F.col("k.count")).alias("count"),
        F.when(is_new, F.lit("new")).otherwise(F.lit("kept")).alias("source"),
        F.when(is_new, copies).otherwise(copies - 1).cast("bigint").alias("replaced"),
    )


def merge_index(docs: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Write the merged index to ``path``, one document id per language and window, and return the merged counts."""
    merged = stored(merged_counts(docs, new), "index-merged")
    write_index_files(IX.index_documents(merged), path)
    return merged


def upsert_index_counts(spark: SparkSession, base: str) -> DataFrame:
    """Merge the counts of the topic into the stats index and return what it then holds."""
    prepare(spark)
    new = language_counts_of(tables.post_messages(spark, base))
    return merge_index(tables.index_docs(spark, base), new, scratch_folder(spark, "index"))


def index_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Windows and languages whose stored count differs from the count recomputed from the topic."""
    prepare(spark)
    indexed = IX.dedupe(IX.stored_counts(tables.index_docs(spark, base))).select(
        "lang", "window_start_ms", F.col("count").alias("stored")
    )
    recomputed = language_counts_of(tables.post_messages(spark, base)).select(
        "lang", "window_start_ms", F.col("count").alias("recomputed")
    )
    both = indexed.join(recomputed, ["lang", "window_start_ms"], "full_outer")
    differs = ~F.col("stored").eqNullSafe(F.col("recomputed"))
    return both.where(differs).select(
        "lang",
        "window_start_ms",
        "stored",
        "recomputed",
        (F.coalesce(F.col("recomputed"), F.lit(0)) - F.coalesce(F.col("stored"), F.lit(0))).alias("diff"),
    )


def index_bulk_requests(spark: SparkSession, base: str) -> DataFrame:
    """The bulk request lines the index writer sends for each language count: doc_id, action, body.

    The action line names the index, the type and the document id, so sending
    the same counts again replaces documents instead of adding copies.
    """
    prepare(spark)
    docs = IX.index_documents(language_counts_of(tables.post_messages(spark, base)))
    action = F.to_json(
        F.struct(
            F.struct(
                F.lit(IX.INDEX_NAME).alias("_index"), F.lit(IX.DOC_TYPE).alias("_type"), F.col("doc_id").alias("_id")
            ).alias("index")
        )
    )
    return docs.select("doc_id", action.alias("action"), "body")
