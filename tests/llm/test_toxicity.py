"""Toxicity on documents with invented insults."""

import pytest

from corpora import documents, rng
from feedpulse.llm import toxicity

__all__ = ["documents", "rng"]

INSULTS = ("grobnik", "zlavender", "ÉPOUNARD")  # made up for the test


@pytest.fixture
def make(rng):
    words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 7))) for _ in range(400)]

    def text(toxic):
        sentences = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(1, 12))]
        if toxic:
            k = rng.randrange(len(sentences))
            sentences[k] = f"İs {rng.choice(INSULTS)}{rng.choice(['', 's', 'ish'])}, {sentences[k]}"
        return "".join(s + rng.choice([". ", "!", "\n"]) for s in sentences)

    return text


def test_held_out_documents_and_their_sentences(spark, documents, make):
    texts = {i: make(i % 4 == 0) for i in range(1200)}
    texts |= {5000: None, 5001: "", 5002: "...\n!", 5003: make(False) * 300, 5004: make(False) * 300 + texts[4] + make(False)}
    docs = documents(texts, score=1, sentences=2, toxic=3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(1, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs.union(docs.where("doc_id = 8")), toxicity.train(docs, labels)).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    right = [(found[i].score >= 0.5) == (i % 4 == 0) for i in range(800, 1200)]
    assert sum(right) >= 0.98 * len(right)
    assert max(found[i].score for i in (5000, 5001, 5002, 5003)) < 0.5 <= found[5004].score
    for i in range(800, 1200, 4):
        for s in found[i].sentences:
            sentence = texts[i][s.start : s.end]
            assert any(insult[:4] in sentence for insult in INSULTS)
            assert sentence.rstrip(" ")[-1] in ".!\n" and not any(end in sentence[:-1] for end in ".!\n")


def test_labels_of_one_kind_or_none(spark, documents):
    docs = documents({1: "one word", 2: None})
    for labels, least, most in (([(1, 1)], 0.99, 1), ([(1, 0)], 0, 0.01), ([], 0, 0.01)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(least <= r.score <= most for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs.limit(0), model).count() == 0
