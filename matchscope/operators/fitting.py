"""Distributed archetypal analysis (Cutler and Breiman, 1994).

Archetypes are convex combinations of data rows; every row is approximated by
a convex combination of archetypes.  The fit never moves the data.  Each
iteration is one job over all rows:

1. Each task solves every row's weights for every model still being fitted
   (vectorized simplex solver on Arrow batches) and emits only sums: the squared
   error, its slope and its curvature as a function of the archetypes.  It also
   picks the data rows that lie furthest where each archetype is heading.
2. A model's sums meet in one task, which adds them up and moves its archetypes to the
   least value of the quadratic function so described, within the convex hulls
   of the data rows picked so far (see :mod:`matchscope.operators.descent`).

A move that raised the error is drawn back, so the error of the archetypes kept
never rises.  The state of a fit depends on k, d and the number of iterations,
never on the number of rows.  All models of a sweep share each pass over the
cached table.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.operators import descent
from matchscope.operators.archetypes import seed_rows
from matchscope.operators.kernels import simplex_weights
from matchscope.schemas import FEATURES, SEGMENT_KEY


log = logging.getLogger(__name__)


@dataclass
class ArchetypeModel:
    """One fit: archetypes (k x d), its error and the per-iteration history."""

    k: int
    restart: int
    archetypes: np.ndarray
    sse: float = float("inf")
    iterations: int = 0
    converged: bool = False
    history: list = field(default_factory=list)  # (iteration, sse, archetypes)


def spread_rows(z: DataFrame, least_rows: int = 1_000, most_rows: int = 50_000) -> DataFrame:
    """Hash-spread the model matrix over enough tasks to use every core.

    Every pass solves each row's weights for every model being fitted, so the
    passes are CPU bound, while a stored matrix of a million short rows may be
    read as a handful of splits.  The row count sets the number of tasks: a
    small matrix uses every core, as long as each task gets ``least_rows``, and
    no task of a large one gets more than about ``most_rows``.  The key columns
    are unique per row, so the spread is even whatever the matches look like.
    """
    rows = z.count()
    cores = z.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, math.ceil(rows / least_rows)), math.ceil(rows / most_rows), 1)
    return z.repartition(tasks, *SEGMENT_KEY)


def total_errors(z: DataFrame, models: dict[int, np.ndarray], features: Sequence[str] = FEATURES) -> dict[int, float]:
    """Each model's squared error over all rows of ``z``, in one pass."""
    feats = list(features)

    def errors(batches):
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=float)
            yield pd.DataFrame([(key, float(((X - simplex_weights(X, A) @ A) ** 2).sum())) for key, A in models.items()], columns=["model", "sse"])

    summed = z.select(*feats).mapInPandas(errors, "model int, sse double").groupBy("model").agg(F.sum("sse").alias("sse")).collect()
    return {**dict.fromkeys(models, 0.0), **{r["model"]: r["sse"] for r in summed}}


def _advance_all(z: DataFrame, fits: dict[int, dict], tol: float, feats: list[str]) -> dict[int, dict]:
    """Measure every fit's trial archetypes over all rows and move them, in one job.

    A fit's sums over all parts of the data are added up in one task as they arrive.
    """

    def blocks(batches, least_rows=50_000):
        """The rows in fewer and larger matrices, as some of the work is the same for each."""
        held = []
        for pdf in batches:
            held.append(pdf[feats].to_numpy(dtype=float))
            if sum(map(len, held)) >= least_rows:
                yield np.vstack(held)
                held = []
        if any(map(len, held)):
            yield np.vstack(held)

    def sums(batches):
        totals: dict[int, tuple] = {}
        for X in blocks(batches):
            for number, fit in fits.items():
                totals[number] = _joined(totals.get(number), (descent.measure(X, fit["trial"]), descent.candidates(X, fit)))
        for number, (total, found) in totals.items():
            yield pd.DataFrame({"model": [number], "sums": [total.tobytes()], "found": [found.tobytes()]})

    def moved(batches):
        totals: dict[int, tuple] = {}
        for pdf in batches:
            for number, total, found in pdf.itertuples(index=False):
                part = np.frombuffer(total), np.frombuffer(found).reshape(-1, len(feats) + 1)
                totals[number] = _joined(totals.get(number), part)
        for number, part in totals.items():
            yield pd.DataFrame({"model": [number], "fit": [pickle.dumps(descent.advance(fits[number], *part, tol))]})

    def _joined(a, b):
        return b if a is None else (a[0] + b[0], descent.better(a[1], b[1]))

    parts = z.select(*feats).mapInPandas(sums, "model int, sums binary, found binary")
    tasks = min(max(fits) + 1, z.sparkSession.sparkContext.defaultParallelism)
    done = parts.repartitionById(tasks, F.col("model") % tasks).mapInPandas(moved, "model int, fit binary").collect()
    return {r["model"]: pickle.loads(r["fit"]) for r in done}


def fit_models(
    z: DataFrame,
    starts: dict[tuple[int, int], np.ndarray],
    max_iter: int = 1000,
    tol: float = 1e-4,
    features: Sequence[str] = FEATURES,
) -> dict[tuple[int, int], ArchetypeModel]:
    """Fit one model per ``(k, restart)`` from its starting rows, sharing passes.

    A fit ends when two iterations in a row lower its error by at most the share
    ``tol`` (of a millionth of the first error, where hardly any is left);
    one that ``max_iter`` ends is not ``converged``.  ``z`` should be cached or
    stored: every iteration reads it once.
    """
    models = {key: ArchetypeModel(k=key[0], restart=key[1], archetypes=np.array(A, dtype=float)) for key, A in starts.items()}
    fits = {key: descent.new_fit(A) for key, A in starts.items()}
    for it in range(max_iter + 1):
        active = [key for key, m in models.items() if not m.converged]
        if not active:
            break
        moved = _advance_all(z, {n: fits[key] for n, key in enumerate(active)}, tol, list(features))
        for n, key in enumerate(active):
            m = models[key]
            if n not in moved:  # there are no rows
                m.sse, m.converged = 0.0, True
                continue
            fits[key] = moved[n]
            m.sse, m.archetypes, _ = moved[n]["best"]
            m.iterations, m.converged = it, moved[n]["converged"]
            m.history.append((it, m.sse, m.archetypes))
    for m in models.values():
        order = _order(m.archetypes)
        m.archetypes = m.archetypes[order]
        m.history = [(it, sse, A[order]) for it, sse, A in m.history]
        if not m.converged:
            log.warning("k=%d, restart %d still improved after %d iterations", m.k, m.restart, max_iter)
    return models


def _order(A: np.ndarray) -> np.ndarray:
    """The order of archetypes by their coordinates, so that their numbering is stable."""
    return np.lexsort(A.T[::-1])


def starting_rows(z: DataFrame, ks: Sequence[int], restarts: Sequence[int], seed: int = 1986,
                  features: Sequence[str] = FEATURES) -> dict[tuple[int, int], np.ndarray]:
    """Seed rows of every ``(k, restart)``: the first k picks of that restart."""
    kmax = max(ks)
    out = {}
    for r in restarts:
        picks = seed_rows(z, kmax, r, seed)
        rows = picks.join(z, SEGMENT_KEY).orderBy("pick").select(*features).collect()
        X = np.array([list(row) for row in rows], dtype=float)
        for k in ks:
            out[(k, r)] = X[np.arange(k) % max(len(X), 1)]  # fewer rows than archetypes repeat
    return out


def archetype_sweep(z: DataFrame, ks: Sequence[int] = range(2, 11), restarts: Sequence[int] = (1, 2, 3),
                    seed: int = 1986, max_iter: int = 1000, tol: float = 1e-4) -> dict[tuple[int, int], ArchetypeModel]:
    """Fit every k with every restart; all models share each pass over ``z``."""
    return fit_models(z, starting_rows(z, ks, restarts, seed), max_iter, tol)


def best_of(models: dict[tuple[int, int], ArchetypeModel], k: int) -> ArchetypeModel:
    """The restart with the lowest error for ``k`` (smallest restart on ties)."""
    return min((m for m in models.values() if m.k == k), key=lambda m: (m.sse, m.restart))


def matched_distance(a: np.ndarray, b: np.ndarray) -> float:
    """How far two sets of k archetypes are apart, whatever their order.

    The root of the mean squared distance of pairs, for the one-to-one pairing
    that makes it least.  It is found exactly by going through the subsets of
    ``b``: the first archetypes of ``a`` are paired with each subset of as many.
    """
    cost = ((a[:, None] - b[None]) ** 2).sum(axis=2)
    least = {0: 0.0}
    for row in cost:
        further: dict[int, float] = {}
        for taken, total in least.items():
            for j, step in enumerate(row.tolist()):
                if not taken >> j & 1:
                    key = taken | 1 << j
                    further[key] = min(further.get(key, math.inf), total + step)
        least = further
    return math.sqrt(min(least.values()) / len(a))
