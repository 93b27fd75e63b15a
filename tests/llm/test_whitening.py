"""Exact eigenvalues and whitened vectors against numpy and plain arithmetic."""

from fractions import Fraction

import numpy as np

from salesfact.llm.polynomials import (coefficient_bound, joined_residues, largest_roots, null_vectors,
                                       polynomial_modulo, primes_for)
from salesfact.llm.whitening import fit_whitening, identity_error, scatter_sums, whiten


def polynomial(matrix: np.ndarray) -> list[int]:
    return joined_residues({p: polynomial_modulo(matrix, p) for p in primes_for(2 * coefficient_bound(matrix))})


def test_characteristic_polynomial_by_hand():
    assert polynomial(np.array([[2, 1], [1, 2]], object)) == [3, -4, 1]
    zeros_below = np.array([[2, 0, 1], [0, 5, 0], [1, 0, 2]], object)      # needs a later pivot
    assert polynomial(zeros_below) == [-15, 23, -9, 1]
    roots, places = largest_roots([-15, 23, -9, 1], 9)
    assert [round(Fraction(r, 1 << places), 9) for r in roots] == [5, 3, 1]


def test_repeated_and_missing_eigenvalues():
    basis = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = basis.T @ np.diag(np.array([7, 7, 2, 0], object)) @ basis      # eigenvalues times 4
    roots, places = largest_roots(polynomial(matrix), 4)
    assert [round(r / 2 ** places, 6) for r in roots] == [28, 28, 8]
    vectors = null_vectors(matrix, roots, places)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [28, 28, 8], atol=1e-12)


def test_sums_are_exact_for_large_numbers(spark):
    rows = [[3e15, -7.25], [-1e30, 0.5], [1.5], [0.001, 123456.789]]
    sums = scatter_sums(spark.createDataFrame([(r,) for r in rows], "embedding array<double>"))
    whole = [[1, *(int(np.floor(1024 * x)) for x in r), *[0] * (2 - len(r))] for r in rows]
    assert sums.tolist() == [[sum(r[i] * r[j] for r in whole) for j in range(3)] for i in range(3)]


def test_whitened_vectors(spark):
    chance = np.random.default_rng(1)
    data = chance.normal(size=(300, 6)) @ chance.normal(size=(6, 6)) + 1000
    rows = [(n, x.tolist(), "x") for n, x in enumerate(data)] + [
        (300, None, None), (301, [1.0, None], None), (302, [float("nan")], None), (303, [float("inf")], None),
        (0, data[0].tolist(), "again"), (None, data[1].tolist(), None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    fitted = fit_whitening(vectors, 4)
    found = whiten(vectors, fitted)
    assert identity_error(found, 4) < 1e-12
    whole = np.floor(1024 * np.vstack([data, data[:2]]))
    centred = whole - whole.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    assert np.allclose(fitted.variances, variance[:1:-1], rtol=1e-12)
    assert np.allclose(fitted.explained, variance[:1:-1] / variance.sum(), rtol=1e-12)
    expected = centred @ axes[:, :1:-1] / np.sqrt(variance[:1:-1])
    rows = found.collect()
    assert len(rows) == 302 and sum(r.vec_id is None for r in rows) == 1
    signs = np.sign(np.array(rows[5].whitened) * expected[rows[5].vec_id])
    ints = whole.astype(int)
    deviation = ((302 * ints - ints.sum(0)) ** 2).sum(1)
    for row in rows:
        at = 301 if row.vec_id is None else row.vec_id
        assert np.allclose(row.whitened * signs, expected[at], atol=1e-9)
        assert row.deviation == int(deviation[at])


def test_vectors_that_span_little_or_nothing(spark):
    kind = "vec_id long, embedding array<float>"
    none, equal = spark.createDataFrame([], kind), spark.createDataFrame([(1, [0.5, 2.0])] * 3, kind)
    line = spark.createDataFrame([(n, [float(n), -2.0 * n, 1.0]) for n in range(5)], kind)
    assert whiten(none, fit_whitening(none)).count() == 0
    assert [(r.whitened, r.deviation) for r in whiten(equal, fit_whitening(equal)).collect()] == [([], 0)] * 3
    fitted = fit_whitening(line)
    assert len(fitted.variances) == 1 and identity_error(whiten(line, fitted), 1) < 1e-12
