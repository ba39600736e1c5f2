"""Document quality from the text and from the site it comes from.

A logistic regression on hashed byte trigrams scores every document.  It is
trained on a sample of at most ``TRAINING_ROWS`` labelled documents.  The
documents of a host, and of each path below it, then add what is known about
their site by hierarchical empirical Bayes: the expected share of good documents
of a host is shrunk toward the share of the corpus, and that of a path toward
its host.  The strength of each prior is estimated from how much the groups
differ, so sites with few documents say little.

Null and empty texts have no trigram and get the score of the bias alone.  A null
host or path is a group of its own.  Repeated rows count and are kept.  Without
labels of both kinds every document gets an even score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import blocks, load8, text_buffer
from feedpulse.session import materialize

TRAINING_ROWS = 2000
BUCKETS = 4096
#: Documents below this probability of being good are dropped; losing a good one costs more than keeping a bad one.
LEAST = 0.25


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte trigram, and the bounds of each text; trigrams may reach into the next text."""
    data, bounds = text_buffer(texts)
    grams = (load8(data)[:-1] & np.uint64(0xFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
    return (grams >> np.uint64(52)).astype(np.int64), bounds


def shares(texts: pa.Array) -> np.ndarray:
    """For each text, the square roots of its trigrams' relative frequencies."""
    buckets, bounds = _trigrams(texts)
    counts = np.stack([np.bincount(buckets[a:b], minlength=BUCKETS) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    return np.sqrt(counts / np.maximum(np.diff(bounds), 1)[:, None]).astype(np.float32)


def fit(rows: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 20.0, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression by gradient descent; both classes weigh the same."""
    weights, bias = np.zeros(BUCKETS, np.float32), 0.0
    if not 0 < good.sum() < len(good):
        return weights, bias
    share = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum()).astype(np.float32)
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-(rows @ weights + bias))) - good) * share
        weights -= rate * (rows.T @ error + decay * weights)
        bias -= rate / 10 * float(error.sum())
    return weights, bias


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit the model on labelled documents (doc_id, quality 0 or 1), sampled by a hash of their id."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch({"quality": block.column("quality").cast(pa.int64()), "row": [r.tobytes() for r in shares(block.column("text"))]})

    found = sample.mapInArrow(measure, "quality long, row binary").collect()
    matrix = np.frombuffer(b"".join(r.row for r in found), np.float32).reshape(-1, BUCKETS)
    return fit(matrix, np.array([r.quality > 0 for r in found], bool))


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id, host, path and ``p_text``, the probability by the text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for block in blocks(iter([batch])):
                rows = [shares(block.column("text").slice(a, 256)) @ weights for a in range(0, block.num_rows, 256)]
                p = 1 / (1 + np.exp(-(np.concatenate(rows).astype(np.float64) + bias)))
                yield pa.record_batch([*(block.column(c) for c in ("doc_id", "host", "path")), pa.array(p)], ["doc_id", "host", "path", "p_text"])

    schema = documents.select("doc_id", "host", "path").schema.add("p_text", "double")
    return documents.select("doc_id", "host", "path", "text").mapInArrow(apply, schema)


def _strength(groups: DataFrame, prior: str) -> Column:
    """How many documents the prior weighs, by the method of moments, as a one-row frame.

    Compares the spread of the groups' means around the prior with the spread
    that their sizes alone would give.
    """
    spread = F.sum(F.expr(f"n * power(good / n - {prior}, 2) - {prior} * (1 - {prior})")) / F.sum("n")
    even = F.sum(F.expr(f"n * {prior} * (1 - {prior})")) / F.sum("n")
    return groups.agg(F.greatest(F.lit(1.0), F.least(F.lit(1e6), even / F.greatest(spread, F.lit(1e-9)))).alias("k"))


def _odds(p: str) -> Column:
    held = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def with_sites(scored: DataFrame, least: float = LEAST) -> DataFrame:
    """Add ``p_site``, ``p_good`` and ``kept`` to stored scores."""
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p_text").alias("good")), "sites")
    total = paths.agg((F.sum("good") / F.sum("n")).alias("p_all"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).crossJoin(F.broadcast(total))
    hosts = hosts.crossJoin(F.broadcast(_strength(hosts, "p_all"))).select(
        F.col("host").alias("of"), "p_all", F.expr("(good + k * p_all) / (n + k)").alias("p_host")
    )
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    sites = sites.crossJoin(F.broadcast(_strength(sites, "p_host"))).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "p_all", (F.col("good") + F.col("k") * F.col("p_host")).alias("weighed"), (F.col("n") + F.col("k")).alias("weight")
    )
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    # A document says nothing about its own site.
    scored = scored.join(sites, same).withColumn("p_site", (F.col("weighed") - F.col("p_text")) / (F.col("weight") - 1))
    scored = scored.withColumn("p_site", F.coalesce("p_site", "p_all"))
    good = 1 / (1 + F.exp(-(_odds("p_text") + _odds("p_site") - _odds("p_all"))))
    joined = scored.withColumn("p_good", good)
    return joined.select("doc_id", "host", "path", "p_text", "p_site", "p_good", (F.col("p_good") >= least).alias("kept"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, host, path, the probabilities of being good by text, by site and by both, and ``kept``.

    ``documents`` has doc_id, host, path and text.
    """
    return with_sites(materialize(score(documents, train(documents, labels)), "scores"))
