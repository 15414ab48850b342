"""Linear fits from moments against NumPy on the rows themselves."""

import numpy as np
import pytest

from slidekit.operators.grams import (correlations, descend, group_moments, least_squares, squared_error,
                                      standardised)
from slidekit.plans.linear import held_out_errors


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    x = draw.normal(2, 1, (90, 4))
    x[:, 3] = x[:, 2]  # a repeated feature: many fits are equally good
    y = x @ [1, -2, 0.5, 0.5] + draw.normal(0, 0.3, 90)
    return np.array(["a", "b", "c"])[np.arange(90) % 3 * (np.arange(90) > 9)], x, y


def _moments(spark, rows, keep=slice(None)):
    data = [(str(g), x.tolist(), float(y)) for g, x, y in zip(*(v[keep] for v in rows), strict=True)]
    return group_moments(spark.createDataFrame(data, "g string, features array<double>, label double").repartition(4),
                         "g", 4)


def test_each_group_is_predicted_by_the_others(spark, rows):
    group, x, y = rows
    found = {r.g: r for r in held_out_errors(_moments(spark, rows).selectExpr("g", "1L n_slides", "moments"), "g").collect()}
    z, predicted = np.column_stack((np.ones(90), x)), np.zeros(90)
    for g in "abc":
        predicted[group == g] = z[group == g] @ np.linalg.lstsq(z[group != g], y[group != g], rcond=None)[0]
    for g in ["a", "b", "c", None]:
        own = slice(None) if g is None else group == g
        error = np.mean((y[own] - predicted[own]) ** 2)
        assert found[g].n == len(y[own]) and found[g].n_slides == (3 if g is None else 1)
        assert (found[g].mse, found[g].r2, found[g].pearson_r) == pytest.approx(
            (error, 1 - error / y[own].var(), np.corrcoef(y[own], predicted[own])[0, 1]), abs=1e-9)


def test_one_group_alone_cannot_be_predicted(spark, rows):
    alone = _moments(spark, rows, slice(0, 10)).selectExpr("g", "2L n_slides", "moments")
    got = held_out_errors(alone, "g").collect()
    assert [(r.n, r.mse, r.r2, r.pearson_r) for r in got] == [(10, None, None, None)] * 2
    assert held_out_errors(alone.limit(0), "g").count() == 0


def test_fit_error_and_correlations_from_moments(spark, rows):
    _, x, y = rows
    z = np.column_stack((np.ones(90), x, np.full(90, 0.1), y))
    m = z.T @ z
    w = least_squares(m)
    assert squared_error(m, w) == pytest.approx(((z[:, :-1] @ w - y) ** 2).sum(), abs=1e-9)
    r = correlations(m)
    assert r[:4] == pytest.approx([np.corrcoef(c, y)[0, 1] for c in x.T], abs=1e-10) and np.isnan(r[4])


def test_descent_on_moments_equals_descent_on_rows(rows):
    _, x, y = rows
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack((np.ones(90), (x - mean) / std))
    train, held_out = (np.column_stack((np.ones(len(p)), p, q)).T @ np.column_stack((np.ones(len(p)), p, q))
                       for p, q in ((x[:80], y[:80]), (x[80:], y[80:])))
    w, history = descend(standardised(train, mean, std), standardised(held_out, mean, std), 30, 0.01)
    v, losses = np.append(y[:80].mean(), np.zeros(4)), []
    for _ in range(30):
        error = z[:80] @ v - y[:80]
        v = v - 0.01 * 2 * z[:80].T @ error / 80
        losses.append((np.mean(error**2), np.mean((z[80:] @ v - y[80:]) ** 2)))
    assert w == pytest.approx(v, abs=1e-10)
    assert np.array(history) == pytest.approx(np.array(losses), abs=1e-9)
