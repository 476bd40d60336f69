"""Whitened embeddings against a dense eigendecomposition."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from ledgerline.llm.whitening import bidiagonalise, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, x string, id string"


def test_bidiagonal_matrix_has_the_singular_values_also_repeated_and_zero_ones():
    random = np.random.default_rng(1)
    basis = np.linalg.qr(random.standard_normal((40, 12)))[0], np.linalg.qr(random.standard_normal((12, 12)))[0]
    for values in ([5.0] * 12, [9, 9, 9, 1, 1, 0, 0, 0, 0, 0, 0, 0], list(range(12, 0, -1)), 10.0 ** -np.arange(12)):
        x = basis[0] * np.array(values, float) @ basis[1].T
        v, b = bidiagonalise(lambda w: x.T @ (x @ w), 12)
        assert np.allclose(v.T @ v, np.eye(12), atol=1e-12)
        assert np.allclose(np.linalg.svd(b)[1][:4], np.sort(values)[::-1][:4], rtol=1e-12, atol=1e-9)
        assert np.allclose(v @ b.T @ b @ v.T, x.T @ x, atol=1e-10 * max(values) ** 2)


def test_equal_to_a_dense_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 9)) * np.arange(1, 10) / 7).tolist()
    rows = [(i, v, "a", None) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, None, "b") for i, v in enumerate(vectors[:40])] + [rows[0]]
    unusable = [None, [None] * 9, [float("nan")] + [0.0] * 8, [0.0] * 8 + [float("-inf")]]
    docs = spark.createDataFrame(rows + [(2000 + i, v, "a", "b") for i, v in enumerate(unusable)], SCHEMA)
    found = whitened_vectors(docs).collect()
    assert len(found) == 4 * len(rows)

    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    e, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, axes = e[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes / np.sqrt(e)
    signs = {r.component: np.sign(r.whitened * expected[0][r.component - 1]) for r in found if r.id == 0}
    for r in found:
        i, k = r.id % 1000, r.component - 1
        assert r.n == n
        assert int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert r.whitened == pytest.approx(signs[r.component] * expected[i][k], abs=1e-9)
        assert r.explained == pytest.approx(e[k] / e.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_large_entries_stay_exact_and_short_vectors_end_in_zeros(spark):
    vectors = [[3e9, 0.0], [-3e9], [1.0, 2.0], []]
    docs = spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], SCHEMA)
    found = whitened_vectors(docs).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 8
    x = [[int(256 * c) for c in v] + [0] * (2 - len(v)) for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    assert {r.id: int(r.deviation) for r in found} == {
        i: int(sum(Fraction(4 * a - s) ** 2 for a, s in zip(v, sums))) for i, v in enumerate(x)
    }


def test_tables_without_variance_give_no_components(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], None, None) for i in range(3)], SCHEMA)
    assert whitened_vectors(same).count() == 0
    assert whitened_vectors(same.limit(0)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, None, None, None), (2, [], None, None)], SCHEMA)).count() == 0
