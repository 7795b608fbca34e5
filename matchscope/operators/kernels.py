"""Numerical kernels that run inside Spark tasks on Arrow batches.

The module is serialized by value with the task closures (see the end of the
file), so executors need NumPy but not this package installed.

Exact simplex-constrained least squares for many rows at once:

For each row ``x`` and a small matrix ``A`` (k x d) find ``w >= 0`` with
``sum(w) = 1`` minimizing ``||x - w A||^2``.  This is the weight step of
archetypal analysis.  The solver is a primal active-set method run in lockstep
over all rows of an Arrow batch: each round solves the equality-constrained
problem on every row's support, and rows that are done leave.  With ``A`` shared by
many rows, the solution on a support is one linear function of the row, so it is
worked out once per support and looked up by every row.  Such rows exchange all
wrong members of their supports at once, which takes few rounds; the active-set
method solves those that this leaves.
"""

from __future__ import annotations

import sys

import numpy as np


def _systems(G: np.ndarray, P: np.ndarray) -> np.ndarray:
    """The optimality conditions (n x k+1 x k+1) of ``w G w / 2 - B w`` with ``sum(w) = 1`` on each support of ``P``."""
    n, k = P.shape
    K = np.zeros((n, k + 1, k + 1))
    K[:, :k, :k] = G * (P[:, :, None] & P[:, None, :])
    K[:, :k, :k] += np.eye(k)[None, :, :] * (~P)[:, :, None]
    K[:, :k, k] = P
    K[:, k, :k] = P
    return K


def _solve_support(G: np.ndarray, B: np.ndarray, P: np.ndarray) -> np.ndarray:
    """Minimize ``w G w / 2 - B w`` with ``sum(w) = 1`` on each row's support ``P``.

    ``G`` is k x k, shared by all rows, or n x k x k, one per row.
    """
    n, k = P.shape
    K = _systems(G, P)
    rhs = np.ones((n, k + 1))
    rhs[:, :k] = np.where(P, B, 0.0)
    try:
        sol = np.linalg.solve(K, rhs[..., None])[..., 0]
    except np.linalg.LinAlgError:
        # Affinely dependent archetypes on a support: take the least-norm split.
        sol = (np.linalg.pinv(K) @ rhs[..., None])[..., 0]
    return np.where(P, sol[:, :k], 0.0)


def support_inverses(G: np.ndarray, P: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``M`` and ``c`` with :func:`_solve_support` ``= M[s] B + c[s]`` for each support ``P[s]``, none of them empty."""
    k = len(G)
    K = _systems(G, P)
    try:
        inverse = np.linalg.inv(K)
    except np.linalg.LinAlgError:
        inverse = np.linalg.pinv(K)
    return inverse[:, :k, :k] * (P[:, :, None] & P[:, None, :]), inverse[:, :k, k] * P


def _exchanged_weights(G: np.ndarray, B: np.ndarray, floor: float, most: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Weights of many rows with a shared ``G``, and the numbers of the rows that ``most`` exchanges did not solve.

    ``floor`` is the least slope, a little below zero, that counts as not lowering the error.

    Every row starts with all archetypes.  Each exchange drops those with a negative
    weight and takes in those that would lower the error, all at once.  A support's
    number has its members as bits; its weights, and the slopes of the error along the
    archetypes off it, are one linear function of the row.
    """
    n, k = B.shape
    P = (np.arange(2 ** k)[:, None] >> np.arange(k) & 1).astype(bool)
    P[0, 0] = True  # no row has the empty support
    K = _systems(G, P)
    try:
        inverse = np.linalg.inv(K)
    except np.linalg.LinAlgError:
        inverse = np.linalg.pinv(K)
    inverse[:, :, :k] *= P[:, None, :]
    off = np.tensordot(inverse[:, :k] * P[:, :, None], G, (1, 0)).transpose(0, 2, 1) + inverse[:, k:]
    off[:, :, :k] -= np.eye(k)
    linear = np.where(P[:, :, None], inverse[:, :k], off)
    slopes, constants, least = np.ascontiguousarray(linear[:, :, :k]), linear[:, :, k], np.where(P, 1e-14, floor)  # a weight that is only rounding counts as none
    bits = 2.0 ** np.arange(k)

    W = np.zeros((n, k))
    rows, left, support = np.arange(n), B, np.full(n, 2 ** k - 1)
    for step in range(most):
        if not rows.size:
            break
        found = left @ slopes[-1].T if step == 0 else np.einsum("nij,nj->ni", slopes[support], left)
        found += constants[support]
        wrong = ((found < least[support]) @ bits).astype(int)
        done = wrong == 0
        W[rows[done]] = found[done] * P[support[done]]
        rows, left, support = rows[~done], left[~done], (support ^ wrong)[~done]
    # Where archetypes depend on each other, the linear functions can be far off.
    slope = W @ G - B
    slope -= (W * slope) @ np.ones((k, 1))
    off = (np.abs(W @ np.ones(k) - 1.0) > 1e-9) | ((np.where(W > 0.0, np.abs(slope), -slope) > -1e3 * floor) @ np.ones(k) > 0.0)
    return W, np.flatnonzero(off)


def simplex_weights(X: np.ndarray, A: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """Weights (n x k) of each row of ``X`` (n x d) over the archetypes ``A``.

    ``A`` is k x d, shared by all rows, or n x k x d, one matrix per row.
    """
    X = np.asarray(X, dtype=float)
    A = np.asarray(A, dtype=float)
    per_row = A.ndim == 3
    n, k = X.shape[0], A.shape[-2]
    if n == 0:
        return np.zeros((0, k))
    if k == 1:
        return np.ones((n, 1))
    if per_row:
        G = np.einsum("nkd,njd->nkj", A, A)
        B = np.einsum("nd,nkd->nk", X, A)
    else:
        G = A @ A.T
        B = X @ A.T
    scale = max(1.0, float(np.abs(G).max()), float(np.abs(B).max()))

    def solve(i: np.ndarray) -> np.ndarray:
        return _solve_support(G[i] if per_row else G, B[i], P[i])

    # Start at the nearest archetype: a feasible vertex.
    P = np.zeros((n, k), dtype=bool)
    diag = np.diagonal(G, axis1=1, axis2=2) if per_row else np.diag(G)[None, :]
    P[np.arange(n), (diag - 2.0 * B).argmin(axis=1)] = True
    W = P.astype(float)

    def gradient(i: np.ndarray) -> np.ndarray:
        return (np.einsum("nk,nkj->nj", W[i], G[i]) if per_row else W[i] @ G) - B[i]

    rows = np.arange(n)
    if not per_row and 2 ** k <= n:
        exchanged, rows = _exchanged_weights(G, B, -tol * scale)
        exchanged[rows] = W[rows]
        W = exchanged

    # A row is done when no archetype would lower its error, or rounding hides what it would gain.
    grad = gradient(rows)
    while rows.size:
        on = P[rows]
        nu = np.where(on, grad, 0.0).sum(axis=1) / on.sum(axis=1)
        mu = np.where(on, np.inf, grad - nu[:, None])
        entering = mu.argmin(axis=1)
        viol = mu[np.arange(rows.size), entering] < -tol * scale
        rows, grad, entering = rows[viol], grad[viol], entering[viol]
        # The error is ``w (w G - 2 B) / 2``, up to a constant.
        before = (W[rows] * (grad - B[rows])).sum(axis=1)
        P[rows, entering] = True
        idx = rows
        for _ in range(k + 1):
            if not idx.size:
                break
            S = solve(idx)
            neg = P[idx] & (S < 0.0)
            ok = ~neg.any(axis=1)
            W[idx[ok]] = S[ok]
            if ok.all():
                break
            bad = idx[~ok]
            Wb, Sb, nb = W[bad], S[~ok], neg[~ok]
            ratio = np.where(nb, Wb / np.where(nb, Wb - Sb, 1.0), np.inf)
            alpha = ratio.min(axis=1)
            Wn = Wb + alpha[:, None] * (Sb - Wb)
            drop = (nb & (ratio <= alpha[:, None])) | (P[bad] & (Wn <= 0.0))
            Wn[drop] = 0.0
            P[bad] &= ~drop
            # Keep at least one archetype in every support.
            empty = ~P[bad].any(axis=1)
            if empty.any():
                keep = Wb[empty].argmax(axis=1)
                P[bad[empty], keep] = True
                Wn[empty] = 0.0
                Wn[empty, keep] = 1.0
            W[bad] = Wn
            idx = bad
        grad = gradient(rows)
        improved = (W[rows] * (grad - B[rows])).sum(axis=1) < before
        rows, grad = rows[improved], grad[improved]
    W = np.clip(W, 0.0, None)
    return W / W.sum(axis=1, keepdims=True)


def convex_hull_vertices(points: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull (monotone chain); collinear points are not vertices."""
    pts = np.unique(points, axis=0)
    if len(pts) <= 2:
        return pts

    def half(seq):
        out: list = []
        for p in seq:
            while len(out) >= 2:
                (x1, y1), (x2, y2) = out[-2], out[-1]
                if (x2 - x1) * (p[1] - y1) - (y2 - y1) * (p[0] - x1) <= 0:
                    out.pop()
                else:
                    break
            out.append(tuple(p))
        return out

    lower, upper = half(pts), half(pts[::-1])
    return np.array(lower[:-1] + upper[:-1], dtype=float)


def ship_by_value(module: str) -> None:
    """Send a module's functions along with the tasks that call them."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module])


ship_by_value(__name__)
