"""From raw documents to token files for training.

Each stage takes all documents that the stage before kept.  All but the last
return the columns of ``documents``; the last returns one row for each document
in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import decontamination, mixing, quality_rules, simhash, token_files
from feedpulse.session import materialize, prepare, scratch_folder
from feedpulse.sources.tables import documents, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the current quality policy."""
    prepare(spark)
    return quality_rules.passing(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    prepare(spark)
    groups = simhash.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    prepare(spark)
    return decontamination.decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents left out go, repeated ones come as often as they are taken."""
    prepare(spark)
    sized = docs.select("doc_id", F.array("source").alias("sources"), mixing.word_count().alias("size"))
    chosen = mixing.select_passes(materialize(sized, "sizes"))[0]
    passes = chosen.groupBy("doc_id").agg(F.max("passes").alias("passes")).where("passes > 0")
    passes = passes.select(F.col("doc_id").alias("_taken"), "passes")
    joined = docs.join(passes, docs["doc_id"].eqNullSafe(passes["_taken"]))
    times = F.explode(F.sequence(F.lit(1), passes["passes"])).alias("_pass")
    return joined.select(*[docs[c] for c in docs.columns], times).drop("_pass")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return the place of each document in them."""
    prepare(spark)
    return token_files.encode_to_files(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_distinct),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written as Parquet and read again."""
    docs, folder = documents(spark, sf_dir), scratch_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
