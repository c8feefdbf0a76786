"""Whitening and codes of vectors against plain versions in whole numbers; all vectors are made up for the tests."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from paysentry.llm.vector_codes import dot_products, nearest, vector_codes
from paysentry.llm.whitening import covariance, pair_squares, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, n int, code string"
BIG = 2**60 + 1


def made_up_vectors(n=90, size=9, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size)) @ rng.normal(size=(size, size))
    x[:, 1] += 1000
    rows = [(BIG + i, [float(c) for c in v], i % 3 if i % 4 else None, 0, "x") for i, v in enumerate(x)]
    rows += [rows[5], rows[5], (None, rows[7][1], 1, 0, "x")]
    odd = [None, [1.0, None] + [0.0] * (size - 2), [math.nan] * size, [0.0] * (size - 1) + [math.inf], [1.0], []]
    return rows, [(i, v, 1, 0, "x") for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def vectors(spark):
    good, odd = made_up_vectors()
    return good, spark.createDataFrame(odd + good, SCHEMA).repartition(4)


def test_whitened_values_have_unit_covariance(vectors):
    good, df = vectors
    got = whiten(df, components=5).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, *_ in good], dtype=object)
    n, total = len(x), x.sum(0)
    centred = ((n * x - total) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 5 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    expected = {}
    for (i, *_), row, c in zip(good, x, centred):
        expected.setdefault(i, (int(((n * row - total) ** 2).sum()), np.abs(c @ axes[:, ::-1][:, :5]) / np.sqrt(values[::-1][:5])))
    for r in got:
        deviation, white = expected[r.vec_id]
        assert r.deviation == deviation and abs(abs(r.whitened) - white[r.component - 1]) < 1e-6
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9


def test_covariance_is_exact_however_large_the_entries_are():
    y = np.array([[2**34, 1, -5], [2**34 + 1, 3, 5], [2**34 + 5, 2, 0]])
    squares, rest = pair_squares(y).astype(object), y.sum(0).astype(object)
    v = covariance(squares, rest, 3)
    mean = [Fraction(int(s), 3) for s in y.sum(0)]
    for i in range(3):
        for j in range(3):
            exact = sum((int(r[i]) - mean[i]) * (int(r[j]) - mean[j]) for r in y) / 3
            assert v[i, j] == pytest.approx(float(exact), rel=1e-15)


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    got = {(r.vec_id, r.component): r for r in whiten(same).collect()}
    assert len(got) == 4 and abs(got[1, 1].whitened) == pytest.approx(1) and got[1, 2].whitened is None and got[1, 2].explained == 0
    for empty in (same.limit(0), spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")):
        assert whiten(empty).count() == 0 and vector_codes(empty.selectExpr("*", "1 as label")).count() == 0


def plain_codes(rows, parts, entries, rounds):
    size = len(rows[0][1])
    x = [[math.floor(1024 * c) for c in v] for _, v, *_ in rows]
    cuts = [(p * size // parts, (p + 1) * size // parts) for p in range(parts)]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))[:entries]
    books = [[x[i][a:b] for i in first] for a, b in cuts]

    def place(v, book):
        return min((sum((p - q) ** 2 for p, q in zip(v, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for k, (a, b) in enumerate(cuts):
            at = [place(v[a:b], books[k])[1] for v in x]
            books[k] = [[sum(c) // at.count(i) for c in zip(*(v[a:b] for v, j in zip(x, at) if j == i))] if i in at else e
                        for i, e in enumerate(books[k])]
    found = [[place(v[a:b], books[k]) for k, (a, b) in enumerate(cuts)] for v in x]
    text = ",".join(str(c) for book in books for e in book for c in e)
    return [("".join(f"{i:02x}" for _, i in f), sum(e for e, _ in f)) for f in found], hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_a_plain_version(vectors):
    good, df = vectors
    for entries in (7, 256):
        got = vector_codes(df, entries=entries).collect()
        expected, digest = plain_codes(good, 4, entries, 4)
        by_label = {}
        for (_, _, label, *_), (_, error) in zip(good, expected):
            by_label[label] = by_label.get(label, 0) + error
        key = lambda t: tuple(str(v) for v in t)
        assert sorted(((r.vec_id, r.code, r.error, r.label_error) for r in got), key=key) == sorted(
            ((i, code, error, by_label[label]) for (i, _, label, *_), (code, error) in zip(good, expected)), key=key)
        assert {r.codebooks_sha256 for r in got} == {digest}


def test_products_are_exact_beyond_float64():
    rng = np.random.default_rng(2)
    for reach in (10, 2**20, 2**27, 2**39):
        a, b = rng.integers(-reach, reach, (6, 40)), rng.integers(-reach, reach, (5, 40))
        exact = a.astype(object) @ b.astype(object).T
        assert (dot_products(a, b, object) == exact).all()
        apart = [[sum((int(p) - int(q)) ** 2 for p, q in zip(x, y)) for y in b] for x in a]
        at, distance = nearest(a, b)
        assert [int(i) for i in at] == [r.index(min(r)) for r in apart] and [int(d) for d in distance] == [min(r) for r in apart]
    assert nearest(np.array([[1, 1]]), np.array([[0, 0], [2, 2], [0, 2]]))[0][0] == 0
