"""Exact polynomials and roots against known matrices; whitened vectors against NumPy."""

from fractions import Fraction

import numpy as np
import pytest

from slidekit.llm.exact_eigen import characteristic_polynomial, eigenvectors, largest_roots, roots_above
from slidekit.llm.whitening import fit_whitening, identity_error, whiten

ROWS = "vec_id long, embedding array<double>"


def exact_polynomial(matrix):
    """Coefficients by the trace recurrence of Faddeev and LeVerrier, in fractions."""
    size = len(matrix)
    a = np.array([[Fraction(x) for x in row] for row in matrix], dtype=object)
    unit = np.array([[Fraction(int(i == j)) for j in range(size)] for i in range(size)], dtype=object)
    m, out = unit, [1]
    for k in range(1, size + 1):
        product = a.dot(m)
        out.append(int(-sum(product[i, i] for i in range(size)) / k))
        m = product + unit * out[-1]
    return out


@pytest.mark.parametrize("rank", [0, 1, 3, 7])
def test_polynomial_of_a_scatter_matrix(spark, rank):
    x = np.random.default_rng(rank).integers(-10**6, 10**6, (7, rank)).astype(object)
    matrix = (x.dot(x.T) if rank else np.zeros((7, 7), dtype=object)).tolist()
    matrix = [[int(v) for v in row] for row in matrix]
    assert characteristic_polynomial(spark, matrix) == exact_polynomial(matrix)


def test_roots_with_multiplicity_and_of_any_size():
    wanted = [10**30, 5000, 5000, 7, 3, 0]
    polynomial = [1]
    for r in wanted:
        polynomial = [a - r * b for a, b in zip([*polynomial, 0], [0, *polynomial], strict=True)]
    assert [roots_above(polynomial, at, 0) for at in (0, 3, 4999, 5000, 10**30)] == [5, 4, 3, 1, 0]
    assert [float(Fraction(m, 2**b)) for m, b in largest_roots(polynomial, 9)] == pytest.approx(wanted[:5], rel=1e-15)


def test_a_double_root_gets_an_orthonormal_basis():
    matrix = [[5, 0, 0, 0], [0, 9, 0, 0], [0, 0, 5, 0], [0, 0, 0, 1]]
    found = eigenvectors(matrix, [(9, 0), (5, 0), (5, 0), (1, 0)])
    assert found @ found.T == pytest.approx(np.eye(4), abs=1e-15)
    assert np.array(matrix) @ found[1] == pytest.approx(5 * found[1], abs=1e-14)


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(0, 1, (300, 6)) @ draw.normal(0, 1, (6, 6)) + [0, 5, -9, 1e5, 0, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    # Made-up faults: these rows do not count.
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [1.0]), (904, []),
           (905, [float("inf")] + [0.0] * 5), (906, [1e300] * 6)]
    df = spark.createDataFrame(rows + rows[:1] + odd, ROWS).repartition(5)
    model = fit_whitening(df, components=4)
    grid = np.floor(np.vstack([x, x[:1]]) * 1024)
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    got = whiten(df, model)
    found = got.collect()
    assert len(found) == 301 == model.n
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-9)
    want = (grid - grid.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    exact = grid.astype(np.int64).astype(object)
    total = exact.sum(axis=0)
    for r in found:
        assert np.abs(r.whitened) == pytest.approx(np.abs(want[r.vec_id]), abs=1e-7)
        assert int(r.deviation) == ((exact[r.vec_id] * 301 - total) ** 2).sum()
    assert identity_error(got, 4) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.5, 2.0]) for i in range(4)], ROWS)
    assert [(r.deviation, r.whitened) for r in whiten(same, fit_whitening(same)).collect()] == [(0, [])] * 4
    empty = same.limit(0)
    assert whiten(empty, fit_whitening(empty)).count() == 0
