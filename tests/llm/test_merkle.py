"""The manifest against a plain tree, on invented rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from corpora import COLUMNS, documents, rng
from feedpulse.llm import merkle

__all__ = ["documents", "rng"]

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(nodes[a : a + fanout]) for a in range(0, len(nodes), fanout)]
    return nodes[0]


def leaf_of(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[c] for c in FIELDS))


@pytest.mark.parametrize(("fanout", "height"), [(2, 12), (2, 1), (3, 2)])
def test_proofs_lead_to_the_root_of_a_plain_tree(spark, rng, fanout, height):
    rows = [(i, rng.choice(["é", "", None, "a:b"]), rng.choice(["en", "en", "en", None, "Z", "é"]), None, rng.choice([None, 5])) for i in range(90)]
    rows += [rows[0], rows[0], (None, "x", "en", "s", 1), (None, "y", "en", "s", 1), (7, "z" * 50000, "only", "s", 1)]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS leaf", "2 AS root", "3 AS grp")
    found = merkle.manifest(docs, FIELDS, "lang", "doc_id", fanout=fanout, height=height)
    found = found.withColumn("again", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    groups = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append(((row.doc_id is not None, row.doc_id or 0), leaf_of(row)))
    subroots = {g: root_of([leaf for _, leaf in sorted(leaves)], fanout) for g, leaves in groups.items()}
    root = root_of([subroots[g] for g in sorted(subroots, key=lambda g: (g is not None, (g or "").encode()))], fanout)
    assert sorted(r.leaf for r in found) == sorted(leaf for leaves in groups.values() for _, leaf in leaves)
    assert all(r.root == r.again == root and r.subroot == subroots[r.grp] for r in found)


def test_a_changed_row_leads_elsewhere(documents):
    docs = documents({1: "a", 2: "b", 3: None})
    changed = merkle.leaf_hash([F.col("doc_id"), F.upper("text")])
    found = merkle.manifest(docs, ["doc_id", "text"], "lang", "doc_id", kept=changed).withColumn("again", merkle.fold(F.col("kept"), F.col("proof")))
    assert {r.key: r.again == r.root for r in found.collect()} == {1: False, 2: False, 3: True}


def test_one_row_and_no_rows(documents):
    docs = documents({1: "a"})
    row = merkle.manifest(docs, ["text"], "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.manifest(docs.limit(0), ["text"], "lang", "doc_id").count() == 0
