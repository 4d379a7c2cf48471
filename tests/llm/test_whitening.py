"""Whitening against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from dukaflow.llm import whitening as wh

SCHEMA = "vec_id long, vector array<double>, n string"


def applied(spark, rows, **options):
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA).select("vec_id", wh.whole_steps("vector"))
    model = wh.fit(vectors.select(vectors.columns[1]), **options)
    return model, wh.whitened(vectors, model).collect()


def plain(rows, components=4):
    """Eigenvalues of the covariance of the distinct vectors in steps, and each row on the eigenvectors."""
    x = np.floor(np.array([v for _, v in rows]) * 256)
    fitted = np.unique(x, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return len(fitted), values, (x - fitted.mean(axis=0)) @ axes / np.sqrt(values), ((len(fitted) * x - fitted.sum(axis=0)) ** 2).sum(axis=1)


def test_equals_the_eigendecomposition(spark):
    random = np.random.default_rng(3)
    data = random.standard_normal((400, 12)) * np.linspace(1, 3, 12) @ random.standard_normal((12, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist()) for i in range(50)]
    model, found = applied(spark, rows)
    n, values, want, distances = plain(rows)
    assert model.n == n == 400 and model.identity_error < 1e-9
    assert np.allclose(model.deviations**2, values, rtol=1e-10)
    got = np.zeros_like(want)
    place = {i: at for at, (i, _) in enumerate(rows)}
    for r in found:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == distances[place[r.vec_id]]
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-8


def test_components_that_tie_are_all_found(spark):
    """Plus and minus each axis: all directions have the same variance."""
    rows = [(2 * i + s, [float((2 * s - 1) * (i == k)) for k in range(6)]) for i in range(6) for s in (0, 1)]
    model, found = applied(spark, rows)
    assert len(model.components) == 4 and len(found) == 48 and model.identity_error < 1e-9
    assert np.allclose(model.explained, 1 / 6)


def test_odd_vectors(spark):
    rows = [(1, None), (2, [math.nan, 1.0]), (3, [math.inf, 1.0]), (4, [None, 1.0]), (5, [1.0, 2.0]), (None, [3.0, 2.0]), (5, [1.0, 2.0])]
    model, found = applied(spark, rows)
    assert (model.n, len(model.components)) == (2, 1)  # the second entry never varies
    assert sorted((r.vec_id or 0, round(abs(r.whitened), 9)) for r in found) == [(0, 1), (5, 1), (5, 1)]
    assert applied(spark, rows[:5])[1] == [] and applied(spark, [])[1] == []
    # shorter vectors are filled up, and distances beyond 64 bits are null
    model, found = applied(spark, [(1, [1e12]), (2, [0.0, 1.0]), (3, [])])
    assert {r.vec_id: r.deviation for r in found}[1] is None and len(model.sums) == 2


@pytest.mark.parametrize("dimensions", [1, 3, 40])
def test_bidiagonalisation_alone(dimensions):
    random = np.random.default_rng(dimensions)
    rows = random.standard_normal((60, dimensions)) * np.geomspace(1, 100, dimensions)
    axes, values = wh.principal_components(lambda partial: partial(rows), dimensions, float((rows**2).sum()), 4)
    _, want, right = np.linalg.svd(rows, full_matrices=False)
    assert np.allclose(values, want[:4], rtol=1e-12)
    assert np.allclose(np.abs((axes * right[: len(axes)]).sum(axis=1)), 1, atol=1e-12)
