"""Exact whitening against other ways to the same numbers, on made-up vectors."""

import math

import numpy as np
import pytest

from sendwave.llm import whitening
from sendwave.llm.queries import whitened_rows


def _table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")


def test_polynomial_has_the_matrix_as_root(spark):
    rng = np.random.default_rng(1)
    half = rng.integers(-50, 50, (7, 5)).astype(object)
    matrix = half.dot(half.T)  # of rank 5
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial[-1] == 1 and polynomial[:2] == [0, 0] and polynomial[-2] == -np.trace(matrix)
    power, total = np.diag([1] * 7).astype(object), np.zeros((7, 7), dtype=object)
    for c in polynomial:
        total, power = total + c * power, power.dot(matrix)
    assert not total.any()


def test_roots_are_counted_and_isolated():
    roots = [9, 7, 7, 7, 2, 0]
    polynomial = [int(c) for c in np.poly(roots).round()[::-1]]
    assert [whitening.roots_above(polynomial, p) for p in (-1, 0, 1, 2, 6, 7, 8, 9)] == [6, 5, 5, 4, 4, 1, 1, 0]
    unit = 1 << whitening.ROOT_BITS
    assert whitening.largest_roots(polynomial, 6) == [(9 * unit, 1), (7 * unit, 3), (2 * unit, 1)]
    assert whitening.largest_roots(polynomial, 1) == [(9 * unit, 1)]


def test_close_roots_keep_their_vectors_apart():
    # The roots of the upper block differ by less than doubles can tell from these entries.
    big = 10**20
    matrix = np.array([[big, 1, 0], [1, big, 0], [0, 0, 5]], dtype=object)
    unit = 1 << whitening.ROOT_BITS
    for root, want in (((big + 1) * unit, [1, 1, 0]), ((big - 1) * unit, [1, -1, 0]), (5 * unit, [0, 0, 1])):
        got = whitening.null_vectors(matrix, root, 1)[0]
        assert abs(abs(got @ want) / math.hypot(*want) - 1) < 1e-15


@pytest.mark.parametrize("kind", ["plain", "few", "repeated"])
def test_whitening_agrees_with_floating_point(spark, kind):
    rng = np.random.default_rng(4)
    vectors = {
        "plain": rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.3, 0.2],
        "few": rng.normal(size=(4, 6)),
        "repeated": [sign * row for row in np.eye(5) for sign in (1, -1)],
    }[kind]
    odd = [None, [None] * len(vectors[0]), [float("nan")] * len(vectors[0]), [float("inf")] * len(vectors[0]), [], [1.0]]
    rows = whitened_rows(_table(spark, [*vectors, *odd]), 4).collect()
    whole = np.floor(np.array(vectors) * 64) + 1_000_000
    apart = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(whole))
    values, directions = values[::-1], directions[:, ::-1]
    k = min(4, len(whole) - 1, int((values > 1e-6).sum()))
    assert len(rows) == k * len(whole) and {r.component for r in rows} == set(range(1, k + 1))
    got = np.zeros((len(whole), k))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(whole) and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        exact = [len(whole) * int(x) - int(s) for x, s in zip(whole[r.vec_id], whole.sum(axis=0))]
        assert r.deviation == sum(x * x for x in exact)
    if kind != "repeated":
        want = apart @ directions[:, :k] / np.sqrt(values[:k])
        assert np.allclose(np.abs((got * want).mean(axis=0)), 1)


def test_no_variance_gives_no_rows(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]):
        assert whitened_rows(_table(spark, vectors), 4).collect() == []
