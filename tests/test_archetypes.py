"""Archetype scoring and fitting on a planted case with a known optimum.

The data are the 66 integer points of the triangle ``f1, f2 >= 0``,
``f1 + f2 <= 10``.  With three archetypes the optimum is the three corners,
with zero error; they are also the only hull vertices.
"""

from __future__ import annotations

import numpy as np
import pytest

from matchscope.operators import archetypes as arch
from matchscope.operators import kernels
from matchscope.operators.fitting import best_of, fit_models
from matchscope.operators.kernels import convex_hull_vertices, simplex_weights

FEATS = ["f1", "f2"]
CORNERS = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])


def _triangle(spark, extra=()):
    pts = [(a, b) for a in range(11) for b in range(11) if a + b <= 10] + list(extra)
    rows = [(i, "S", i, float(a), float(b)) for i, (a, b) in enumerate(pts)]
    return spark.createDataFrame(rows, "matchid long, segment string, anchor_eventid long, f1 double, f2 double")


def test_simplex_weights_closed_form():
    X = np.array([[2.0, 3.0], [10.0, 10.0], [-3.0, -4.0]])
    W = simplex_weights(X, CORNERS)
    np.testing.assert_allclose(W, [[0.5, 0.2, 0.3], [0.0, 0.5, 0.5], [1.0, 0.0, 0.0]], atol=1e-12)


def test_simplex_weights_are_optimal_on_random_problems():
    rng = np.random.default_rng(0)
    for k, d in ((2, 3), (4, 14), (10, 14)):
        A, X = rng.normal(size=(k, d)), rng.normal(size=(300, d)) * 2
        W = simplex_weights(X, A)
        assert (W >= 0).all() and np.allclose(W.sum(axis=1), 1.0)
        # KKT: the gradient is equal on the support and no smaller off it.
        grad = W @ A @ A.T - X @ A.T
        for g, w in zip(grad, W):
            on = w > 1e-12
            assert np.ptp(g[on]) < 1e-8 and (g[~on] >= g[on].min() - 1e-8).all()


def test_rows_that_share_archetypes_share_their_solutions(monkeypatch):
    """Many rows need no linear system of their own, and get the same weights as one by one."""
    rng = np.random.default_rng(3)
    A, X = rng.normal(size=(5, 14)), rng.normal(size=(200, 14)) * 2
    alone = np.vstack([simplex_weights(x[None], A) for x in X])
    monkeypatch.setattr(kernels, "_solve_support", None)
    np.testing.assert_allclose(simplex_weights(X, A), alone, atol=1e-10)


def test_many_rows_are_solved_in_few_exchanges():
    rng = np.random.default_rng(5)
    A, X = rng.normal(size=(8, 14)), rng.normal(size=(2_000, 14))
    W, unsolved = kernels._exchanged_weights(A @ A.T, X @ A.T, -1e-12, most=12)
    assert len(unsolved) == 0
    np.testing.assert_allclose(W[:50], np.vstack([simplex_weights(x[None], A) for x in X[:50]]), atol=1e-10)


def test_an_archetype_has_no_weight_on_the_others():
    X = np.random.default_rng(7).normal(size=(500, 14))
    assert (simplex_weights(X, X[:5])[:5] == np.eye(5)).all()


def test_archetypes_that_depend_on_each_other_keep_the_least_error():
    rng = np.random.default_rng(6)
    corners, X = rng.normal(size=(3, 14)), rng.normal(size=(500, 14))
    A = np.vstack([corners, corners.mean(axis=0), corners[:1]])
    W = simplex_weights(X, A)
    assert (W >= 0).all() and np.allclose(W.sum(axis=1), 1.0)
    least = ((X - simplex_weights(X, corners) @ corners) ** 2).sum(axis=1)
    np.testing.assert_allclose(((X - W @ A) ** 2).sum(axis=1), least, atol=1e-8)


def test_hull_vertices_of_the_triangle():
    pts = np.array([(a, b) for a in range(11) for b in range(11) if a + b <= 10], dtype=float)
    got = sorted(map(tuple, convex_hull_vertices(pts)))
    assert got == [(0.0, 0.0), (0.0, 10.0), (10.0, 0.0)]


def test_scoring_against_the_corners(spark):
    z = _triangle(spark, extra=[(10, 10), (-3, -4)])
    scored = {r["anchor_eventid"]: r for r in arch.score_rows(z, CORNERS, FEATS).collect()}
    assert len(scored) == 68
    w, r = scored[66]["weights"], scored[66]["reconstruction"]
    np.testing.assert_allclose(w, [0, 0.5, 0.5], atol=1e-12)
    np.testing.assert_allclose(r, [5, 5], atol=1e-12)
    assert scored[66]["sse"] == pytest.approx(50)
    assert scored[67]["sse"] == pytest.approx(25)
    inside = [s["sse"] for i, s in scored.items() if i < 66]
    assert max(inside) < 1e-18


def test_percentiles_of_the_corners(spark):
    z = _triangle(spark)
    got = {(r["archetype"], r["feature"]): r["percentile"] for r in arch.archetype_percentiles(z, CORNERS, FEATS).collect()}
    assert got[(1, "f1")] == pytest.approx(100 * 11 / 66)
    assert got[(2, "f1")] == pytest.approx(100.0)


def test_fit_recovers_the_planted_corners(spark):
    z = _triangle(spark).cache()
    starts = {(3, 1): np.array([[3.0, 3.0], [5.0, 1.0], [1.0, 5.0]]), (2, 1): np.array([[3.0, 3.0], [5.0, 1.0]])}
    models = fit_models(z, starts, max_iter=40, tol=1e-9, features=FEATS)
    m3 = best_of(models, 3)
    assert m3.sse < 1e-6
    np.testing.assert_allclose(m3.archetypes, CORNERS[np.lexsort(CORNERS.T[::-1])], atol=1e-3)
    for m in models.values():
        errors = [sse for _, sse, _ in m.history]
        assert all(b <= a + 1e-9 for a, b in zip(errors, errors[1:])), errors
    # Every archetype is a convex combination of data rows: inside the triangle.
    for m in models.values():
        A = m.archetypes
        assert (A >= -1e-9).all() and (A.sum(axis=1) <= 10 + 1e-9).all()


def test_a_fit_needs_few_passes(spark):
    """Skewed features, whose far rows pull the archetypes on for many small steps of fixed weights."""
    X = np.random.default_rng(5).lognormal(sigma=0.8, size=(1500, 6))
    feats = [f"f{i}" for i in range(6)]
    rows = [(i, "S", i, *x) for i, x in enumerate(X.tolist())]
    z = spark.createDataFrame(rows, "matchid long, segment string, anchor_eventid long, " + ", ".join(f"{f} double" for f in feats)).coalesce(2).cache()
    model = fit_models(z, {(4, 1): X[:4]}, tol=1e-7, features=feats)[4, 1]
    assert model.converged and model.iterations <= 30
    W = simplex_weights(X, model.archetypes)
    assert model.sse == pytest.approx(((X - W @ model.archetypes) ** 2).sum())
    assert model.sse < 0.25 * (X * X).sum()


def test_standardize_constant_and_spread_features(spark):
    df = spark.createDataFrame([(1, "S", i, float(a), 7.0) for i, a in enumerate([1, 2, 3])],
                               "matchid long, segment string, anchor_eventid long, f1 double, f2 double")
    moments = arch.collect_moments(arch.feature_moments(df, FEATS))
    z = sorted((r["f1"], r["f2"]) for r in arch.standardize(df, moments, FEATS).collect())
    assert z == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
