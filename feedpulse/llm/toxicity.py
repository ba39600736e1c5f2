"""Toxicity of documents, and the sentences that cause it.

Labels are known for whole documents only, so the model learns from many instances:
a document is toxic if at least one of its sentences is.  The probabilities of its
sentences are combined by noisy-or, ``1 - (1 - p1) * (1 - p2) * ...``, and the
weights are fitted to the labels through it.  The same weights then score each
sentence, which locates the offending ones.

A sentence ends at ``.``, ``!``, ``?`` or a line break.  Its features are its words
and their beginnings, in lower case and hashed; each counts once for a sentence.

1. Up to ``TRAINING_ROWS`` labelled documents are sampled by a hash of their id.
2. Features are counted over the sample.  The ``FEATURES`` that speak most for one
   kind of documents are kept, so a sentence shrinks to a few numbers.
3. The weights are fitted on the driver to these sentences and sent to all tasks.

Null and empty texts have no sentence and get the score of a sentence without any
known feature.  Repeated rows are scored like others.  Without labels of both kinds
the score is the share of toxic labels, or 0 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.textblocks import Words, blocks, load8, mixed, text_buffer
from feedpulse.session import stored

TRAINING_ROWS = 20_000
FEATURES = 4096
#: Bits of a feature's hash.
BITS = 20
#: Bytes of a word's beginning, each a feature of its own.
BEGINNINGS = (4, 5, 6)
#: Documents of the sample that must hold a feature.
LEAST_DOCUMENTS = 3
#: Sentences of this probability or more are reported.
OFFENDING = 0.3

_FEATURE = (1 << BITS) - 1
_INSIDE = np.ones(256, bool)
_INSIDE[:128] = [chr(c).isalnum() for c in range(128)]
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


class Sentences:
    """The sentences of a block of texts that hold a word, and their features."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, _INSIDE)
        self.data, owner, at = words.data, words.owners(), words.starts
        self.ends = np.flatnonzero(_ENDS[self.data])
        place = np.searchsorted(self.ends, at)
        new = np.ones(len(at), bool)
        new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
        #: For each sentence, its text and the first byte of its first word.
        self.text, self.first = owner[new], at[new]
        sentence = np.cumsum(new) - 1
        view, length = load8(self.data), words.ends - at
        found, where = [words.hashes()], [sentence]
        for size in BEGINNINGS:
            longer = length > size
            start = view[at[longer]] & np.uint64((1 << 8 * size) - 1)
            found.append(mixed((start + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)))
            where.append(sentence[longer])
        features = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
        #: Each different feature of each sentence as ``sentence << BITS | feature``.
        self.pairs = np.concatenate(where) << BITS | features

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentence and feature of each pair whose feature is marked."""
        pairs = np.unique(self.pairs[features[self.pairs & _FEATURE]])
        return pairs >> BITS, pairs & _FEATURE

    def spans(self, some: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where sentences begin and end in their texts, in code points; ``bounds`` are those of the texts."""
        text, first = self.text[some], self.first[some]
        last = np.append(self.ends, len(self.data))[np.searchsorted(self.ends, first)] + 1
        points = np.concatenate([[0], np.cumsum(self.data & 0xC0 != 0x80)])
        return points[first] - points[bounds[text]], points[np.minimum(last, bounds[text + 1])] - points[bounds[text]]


class Model(NamedTuple):
    """``weights`` by feature; ``bias`` is that of every sentence."""

    weights: np.ndarray
    bias: float


def _lower(text: str = "text"):
    """Lower case, with as many code points as before."""
    return F.lower(F.translate(text, "İ", "i"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, how many toxic and other documents of a block hold it."""
    for block in blocks(batches):
        found = Sentences(block.column("text"))
        held = np.unique(found.text[found.pairs >> BITS] << BITS | found.pairs & _FEATURE)
        toxic = block.column("toxic").to_numpy() > 0
        features, which = np.unique(held & _FEATURE, return_inverse=True)
        bad = np.bincount(which, toxic[held >> BITS], len(features)).astype(np.int64)
        yield pa.record_batch({"feature": features, "bad": bad, "good": np.bincount(which, minlength=len(features)) - bad})


def _shrink(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's label, number of sentences and marked features by sentence."""
    marked = np.zeros(1 << BITS, bool)
    marked[features] = True
    for block in blocks(batches):
        found = Sentences(block.column("text"))
        sentence, feature = found.known(marked)
        cuts = np.searchsorted(found.text[sentence], np.arange(block.num_rows + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x)) for x in (sentence, feature)]
        sentences = np.bincount(found.text, minlength=block.num_rows)
        yield pa.record_batch([block.column("toxic"), pa.array(sentences), *lists], ["toxic", "sentences", "sentence", "feature"])


def _softplus(z):
    return np.logaddexp(0, z)


def fit(rows: list, share: float, rounds: int = 300, rate: float = 0.1, decay: float = 2e-5) -> Model:
    """Fit weights and bias to the labels by gradient descent with a step size for each weight (Adam).

    ``rows`` are documents as :func:`_shrink` returns them.
    """
    toxic = np.array([r.toxic > 0 for r in rows])
    features = np.unique(np.concatenate([np.asarray(r.feature, np.int64) for r in rows]))
    documents, sentences, entries = [], [], []
    for d, row in enumerate(rows):
        own, which = np.unique(np.asarray(row.sentence, np.int64), return_inverse=True)
        sentences.append(which + len(documents))
        entries.append(np.searchsorted(features, row.feature))
        documents.extend([d] * len(own))
    document, sentence, entry = np.array(documents, np.int64), np.concatenate(sentences).astype(np.int64), np.concatenate(entries).astype(np.int64)
    blank = np.maximum([r.sentences for r in rows], 1) - np.bincount(document, minlength=len(rows))
    theta = np.zeros(len(features) + 1)
    average = float(np.mean(np.maximum([r.sentences for r in rows], 1)))
    theta[-1] = np.log(np.expm1(-np.log1p(-share) / average))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, theta[entry], len(document)) + theta[-1]
        # The chance that no sentence is toxic is exp(-total).
        total = np.bincount(document, _softplus(z), len(rows)) + blank * _softplus(theta[-1])
        slope = np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-9)), 1) / len(rows)
        each = slope[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(entry, each[sentence], len(features)) + decay * theta[:-1], 0)
        gradient[-1] = each.sum() + (slope * blank).sum() / (1 + np.exp(-theta[-1]))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(1 << BITS, np.float32)
    weights[features] = theta[:-1]
    return Model(weights, float(theta[-1]))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the model to labelled documents (doc_id, toxic 0 or 1); of several labels of one document the highest counts."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = stored(documents.select("doc_id", _lower().alias("text")).join(chosen, "doc_id").select("text", "toxic"), "sample")
    bad, good = sample.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    if not bad or not good:
        return Model(np.zeros(1 << BITS, np.float32), 30.0 if bad else -30.0)
    counted = sample.mapInArrow(_count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    contrast = F.expr(f"abs(bad / {bad} - good / {good}) / sqrt((bad + good) * ({bad + good + 1} - bad - good))")
    best = counted.where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS).orderBy(contrast.desc(), "feature").limit(FEATURES)
    features = np.array([r.feature for r in best.select("feature").collect()], np.int64)
    small = sample.mapInArrow(lambda batches: _shrink(batches, features), "toxic long, sentences long, sentence array<long>, feature array<long>")
    return fit(small.collect(), bad / (bad + good))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    marked = model.weights != 0
    for block in blocks(batches):
        found = Sentences(block.column("text"))
        sentence, feature = found.known(marked)
        z = np.bincount(sentence, model.weights[feature], len(found.text)) + model.bias
        total = np.bincount(found.text, _softplus(z), block.num_rows)
        total[np.bincount(found.text, minlength=block.num_rows) == 0] = _softplus(model.bias)
        p = 1 / (1 + np.exp(-z))
        bad = np.flatnonzero(p >= OFFENDING)
        _, bounds = text_buffer(block.column("text"))
        start, end = found.spans(bad, bounds)
        cuts = np.searchsorted(found.text[bad], np.arange(block.num_rows + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end), pa.array(p[bad])], ["start", "end", "score"])
        yield pa.record_batch([block.column("doc_id"), pa.array(-np.expm1(-total)), pa.ListArray.from_arrays(pa.array(cuts), spans)], ["doc_id", "score", "sentences"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (the probability that the text is toxic) and its offending sentences.

    A sentence has its start and end in code points, the end exclusive, and its own
    score, which is ``OFFENDING`` or more.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, sentences array<struct<start: long, end: long, score: double>>"
    return documents.select("doc_id", _lower().alias("text")).mapInArrow(lambda batches: _score(batches, shared.value), schema)
