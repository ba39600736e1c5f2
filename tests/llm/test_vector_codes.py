"""Vector codes against plain product quantisation, on invented vectors."""

import math

import numpy as np
import pytest

from corpora import rng
from feedpulse.llm import vector_codes

__all__ = ["rng"]

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(256 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for _, v, _ in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def near(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        held = [[near(p, v[p])[1] for v in cut] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, j in zip(cut, held[p], strict=True) if j == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [[near(p, v[p]) for p in range(parts)] for v in cut]
    return [(r[0], "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for r, f in zip(rows, found, strict=True)], books


@pytest.mark.parametrize(("parts", "entries", "count"), [(4, 8, 700), (2, 5, 90), (8, 64, 20)])
def test_codes_match_a_plain_search(spark, rng, parts, entries, count):
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)], i % 3) for i in range(count)]
    rows += [(count + i, [0.5] * 8, None) for i in range(count // 2)] + [(3, [0.25] * 8, 1), (None, [-9.0] * 8, 1)]
    odd = [(-5, None, 1), (-4, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-2, [float("inf")] + [0.0] * 7, 1), (5, [0.0] * 3, 1), (-6, [], 1)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS id", "2 AS code").repartition(3)
    coded, books = vector_codes.compress(vectors, "embedding", "vec_id", "label", parts, entries)
    want, want_books = plain(rows, parts, entries, 2)
    got = [(r.id, r.code, r.error) for r in coded.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert books.tolist() == want_books


def test_codes_stand_for_close_vectors(spark, rng):
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)], None) for i in range(200)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), "embedding", "vec_id", "label", 4, 64)
    for row in coded.collect():
        back = vector_codes.expand([row.code], books)[0]
        points = np.floor(np.array([*np.float32(rows[row.id][1]), 0, 0], np.float64) * 256)
        assert row.error == ((back * 256 - points) ** 2).sum() and row.error < 8 * 128**2


def test_no_vectors(spark):
    coded, _ = vector_codes.compress(spark.createDataFrame([(1, None, 1)], SCHEMA), "embedding", "vec_id", "label")
    assert coded.count() == 0


@pytest.mark.parametrize("dims", [2, 3])
def test_hilbert_order_takes_single_steps(dims):
    """On a full grid, neighbours on the curve are neighbours in space."""
    points = np.stack(np.meshgrid(*[np.arange(8)] * dims), axis=-1).reshape(-1, dims)
    order = vector_codes.hilbert_order(points)
    assert sorted(order) == list(range(len(points)))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_of_few_or_equal_points():
    for points in (np.zeros((5, 3), np.int64), np.array([[7]]), np.arange(40).reshape(2, 20)):
        assert sorted(vector_codes.hilbert_order(points)) == list(range(len(points)))
