"""The corpus operators applied to the stored tables, one function for each job.

Every function takes the session and the folder of the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings``, and reads its tables whole.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import (
    decontamination,
    licences,
    merkle,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
)
from feedpulse.session import materialize, prepare, stored
from feedpulse.sources.tables import documents, read_table


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 13-word windows of earlier documents."""
    return substring_dedup.digest(substring_dedup.without_repeats(documents(prepare(spark), base)))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the number of edits."""
    return decontamination.contaminated(documents(prepare(spark), base), read_table(spark, base, "benchmark"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint and the group of near-duplicates of each document."""
    return simhash.near_duplicates(documents(prepare(spark), base))


def tokens_in_files(spark: SparkSession, base: str) -> DataFrame:
    """Place, number and checksum of each document's tokens, as read back from the token files."""
    return token_files.encode_to_files(documents(prepare(spark), base))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The probability that a document is good, from its text, its source and its language section."""
    docs = documents(prepare(spark), base)
    sites = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    return quality_classifier.classify(sites, read_table(spark, base, "labels"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence paragraphs of the documents and their licence family."""
    return licences.find_licences(documents(prepare(spark), base))


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Measurements and failed rules of each document, and whether the current policy keeps it."""
    rows = quality_rules.ledger(documents(prepare(spark), base))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes().alias("kept"), "failed",
    )


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data.digest(personal_data.personal_data(documents(prepare(spark), base)))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized = documents(prepare(spark), base).select("doc_id", F.array("source").alias("sources"), mixing.word_count().alias("size"))
    return mixing.mix(materialize(sized, "sizes"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(prepare(spark), base, "pages"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, by a model that learns from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by 5 are held out from training.
    """
    docs, labels = documents(prepare(spark), base), read_table(spark, base, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code and error of each embedding, the error of all embeddings with its label, and a hash of the codebooks."""
    codes, books = vector_codes.compress(read_table(prepare(spark), base, "embeddings"), "embedding", "vec_id", "label")
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def documents_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Each document's leaf and proof in a Merkle manifest, and a check that the proofs reveal changed rows.

    For the check, one is added to ``n_chars`` of the documents whose id has a CRC-32
    divisible by 7.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    more = (F.col("n_chars").cast("decimal(20,0)") + 1).alias("n_chars")
    altered = merkle.leaf_hash([more if c == "n_chars" else F.col(c) for c in columns])
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, altered)
    proved = merkle.manifest(documents(prepare(spark), base), columns, "lang", "doc_id", kept=altered)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = proved.withColumn("folded_root", merkle.fold(F.coalesce("kept", "leaf"), F.col("proof")))
    return folded.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
