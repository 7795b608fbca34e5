"""Model inputs and archetype scoring: moments, z-scores, weights, diagnostics.

The feature table is turned into a model matrix (window time in minutes,
then the 13 counts and deltas).  Per-feature moments are one aggregate pass;
the 28 numbers come back to the driver and are applied as literals.  Scoring
rows against a k x 14 archetype matrix runs in ``mapInPandas`` with the
vectorized simplex solver, one Arrow batch at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.operators.kernels import convex_hull_vertices, simplex_weights
from matchscope.schemas import FEATURES, SEGMENT_KEY


def model_matrix(features: DataFrame) -> DataFrame:
    """Identifiers and the 14 model features as doubles, window time in minutes."""
    return features.select(
        *SEGMENT_KEY,
        (F.col("timestamp") / F.lit(60000.0)).alias("timestamp"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES[1:]],
    )


def feature_moments(matrix: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows, mean and sample standard deviation of each feature (one pass)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    wide = matrix.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("n").alias("n"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"))
        for c in features
    ]))
    return wide.select(stack)


def collect_moments(moments: DataFrame) -> dict[str, tuple[float, float]]:
    """The moments as ``{feature: (mean, sd)}`` (14 pairs)."""
    return {r["feature"]: (r["mean"], r["stddev"]) for r in moments.collect()}


def standardize(matrix: DataFrame, moments: dict[str, tuple[float, float]], features: Sequence[str] = FEATURES) -> DataFrame:
    """Z-score each feature; a constant feature (or fewer than two rows) gives 0."""
    cols = []
    for c in features:
        mean, sd = moments[c]
        if sd is None or not math.isfinite(sd) or sd == 0.0 or mean is None:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return matrix.select(*SEGMENT_KEY, *cols)


def _as_matrix(archetypes, features: Sequence[str] = FEATURES) -> np.ndarray:
    A = np.asarray(archetypes, dtype=float)
    if A.ndim != 2 or A.shape[1] != len(features):
        raise ValueError(f"archetypes must be k x {len(features)}")
    return A


def score_rows(z: DataFrame, archetypes, features: Sequence[str] = FEATURES, with_values: bool = False) -> DataFrame:
    """Weights, reconstruction and squared error of every standardized row.

    Returns the identifiers, ``weights`` (k doubles in archetype order),
    ``reconstruction`` (the weighted sum of archetypes) and ``sse``; before
    them ``standardized``, the row's own values, if asked for.
    """
    A = _as_matrix(archetypes, features)
    feats = list(features)
    schema = T.StructType([
        *[f for f in z.schema.fields if f.name in SEGMENT_KEY],
        *[T.StructField("standardized", T.ArrayType(T.DoubleType())) for _ in range(with_values)],
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("reconstruction", T.ArrayType(T.DoubleType())),
        T.StructField("sse", T.DoubleType()),
    ])

    def score(batches):
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=float)
            W = simplex_weights(X, A)
            R = W @ A
            out = pdf[SEGMENT_KEY].copy()
            if with_values:
                out["standardized"] = list(X)
            out["weights"] = list(W)
            out["reconstruction"] = list(R)
            out["sse"] = ((X - R) ** 2).sum(axis=1)
            yield out

    return z.select(*SEGMENT_KEY, *feats).mapInPandas(score, schema)


def reconstruction_error_ranking(scored: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` segments with the largest error (distributed top-k), ranked 1..n."""
    top = scored.select(*SEGMENT_KEY, "sse").orderBy(F.desc("sse"), *SEGMENT_KEY).limit(n)
    w = Window.orderBy(F.desc("sse"), *SEGMENT_KEY)
    # The window runs over the n rows the top-k left.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SEGMENT_KEY, "sse")


def archetype_percentiles(z: DataFrame, archetypes, features: Sequence[str] = FEATURES) -> DataFrame:
    """Percentile of each archetype value within its feature's standardized data.

    All k x 14 counts are conditional counts of one aggregate pass; features are
    matched by name.
    """
    A = _as_matrix(archetypes, features)
    feats = list(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(A.shape[0]):
        for i, c in enumerate(feats):
            aggs.append(F.count_if(F.col(c) <= F.lit(float(A[j, i]))).alias(f"a{j}_{i}"))
    wide = z.agg(*aggs)
    rows = [
        F.struct(
            F.lit(j + 1).alias("archetype"), F.lit(c).alias("feature"), F.lit(float(A[j, i])).alias("value"),
            (F.lit(100.0) * F.col(f"a{j}_{i}") / F.col("n")).alias("percentile"),
        )
        for j in range(A.shape[0]) for i, c in enumerate(feats)
    ]
    return wide.select(F.inline(F.array(*rows)))


def parallel_coordinates(z: DataFrame, archetypes, features: Sequence[str] = FEATURES) -> DataFrame:
    """Segments and archetypes in long form with each feature scaled to 0..1.

    Scaling bounds are the smallest and largest standardized value over
    segments and archetypes together (one aggregate pass, 28 numbers).
    """
    A = _as_matrix(archetypes, features)
    feats = list(features)
    bounds = z.agg(*[F.min(c).alias(f"lo_{c}") for c in feats], *[F.max(c).alias(f"hi_{c}") for c in feats]).first()
    scale = {}
    for i, c in enumerate(feats):
        los = [v for v in (bounds[f"lo_{c}"], float(A[:, i].min())) if v is not None]
        his = [v for v in (bounds[f"hi_{c}"], float(A[:, i].max())) if v is not None]
        scale[c] = (min(los), max(his))

    def scaled(value, c):
        lo, hi = scale[c]
        return F.lit(0.0) if hi == lo else (value - F.lit(lo)) / F.lit(hi - lo)

    rows = z.select(
        *SEGMENT_KEY,
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), scaled(F.col(c), c).alias("value")) for c in feats])),
    ).select(
        F.lit("row").alias("kind"), *SEGMENT_KEY, F.lit(None).cast("int").alias("archetype"), "feature", "value"
    )
    spark = z.sparkSession
    arche = spark.createDataFrame(
        [("archetype", None, None, None, j + 1, c, float(A[j, i])) for j in range(A.shape[0]) for i, c in enumerate(feats)],
        "kind string, matchid long, segment string, anchor_eventid long, archetype int, feature string, value double",
    )
    lo = F.element_at(F.create_map(*[x for c in feats for x in (F.lit(c), F.lit(scale[c][0]))]), F.col("feature"))
    hi = F.element_at(F.create_map(*[x for c in feats for x in (F.lit(c), F.lit(scale[c][1]))]), F.col("feature"))
    arche = arche.withColumn("value", F.when(hi == lo, F.lit(0.0)).otherwise((F.col("value") - lo) / (hi - lo)))
    return rows.unionByName(arche)


def ternary_coordinates(scored: DataFrame, k: int) -> DataFrame:
    """Weights projected onto a regular k-gon: corner j at angle pi/2 + 2 pi (j-1)/k."""
    angles = [math.pi / 2 + 2 * math.pi * j / k for j in range(k)]
    w = F.col("weights")
    px = sum((w[j] * F.lit(math.cos(a)) for j, a in enumerate(angles)), F.lit(0.0))
    py = sum((w[j] * F.lit(math.sin(a)) for j, a in enumerate(angles)), F.lit(0.0))
    return scored.select(*SEGMENT_KEY, px.alias("px"), py.alias("py"))


def dominant_archetype(scored: DataFrame) -> DataFrame:
    """Each segment's weights and its dominant archetype (smallest index on ties)."""
    w = F.col("weights")
    best = F.array_position(w, F.array_max(w)).cast("int")
    return scored.select(*SEGMENT_KEY, "weights", best.alias("archetype"), F.array_max(w).alias("weight"))


def seed_rows(matrix: DataFrame, k: int, restart: int, seed: int = 1986) -> DataFrame:
    """``k`` distinct segments chosen reproducibly for one restart.

    Rows are ordered by a hash of ``(seed, restart, identifiers)`` with the
    identifiers breaking ties, so the pick does not depend on partitioning.
    The top-k is distributed (each task keeps its best k).
    """
    h = F.xxhash64(F.lit(seed), F.lit(restart), *[F.col(c) for c in SEGMENT_KEY])
    picked = matrix.select(*SEGMENT_KEY, h.alias("_h")).orderBy("_h", *SEGMENT_KEY).limit(k)
    w = Window.orderBy("_h", *SEGMENT_KEY)
    return picked.select(
        F.lit(restart).cast("int").alias("restart"), F.row_number().over(w).cast("int").alias("pick"), *SEGMENT_KEY
    )


def feature_quantiles(features: DataFrame, probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                      columns: Sequence[str] = FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each feature from mergeable sketches (rank error 1/accuracy)."""
    probs = [float(p) for p in probabilities]
    wide = features.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns])
    rows = [
        F.struct(F.lit(c).alias("feature"), F.lit(p).alias("probability"), F.col(c)[i].alias("value"))
        for c in columns for i, p in enumerate(probs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def anomaly_threshold(scored: DataFrame, p: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``p`` quantile of the error and the exact number of segments above it."""
    threshold = scored.agg(F.percentile_approx("sse", p, accuracy)).first()[0]
    flagged = F.count_if(F.col("sse") > F.lit(threshold)) if threshold is not None else F.lit(0)
    return scored.agg(F.lit(threshold).cast("double").alias("threshold"), flagged.cast("long").alias("flagged"))


def convex_hull(features: DataFrame, x: str = "totalgold", y: str = "champion_kills") -> DataFrame:
    """Vertices of the convex hull of the distinct ``(x, y)`` pairs.

    Each task reduces its partition to that partition's hull; only those
    vertices meet in a final merge, so no task sees the whole table.
    """
    schema = "x double, y double"

    def local(batches):
        hull = np.empty((0, 2))
        for pdf in batches:
            if len(pdf):
                hull = convex_hull_vertices(np.vstack([hull, pdf[["x", "y"]].to_numpy(dtype=float)]))
        yield pd.DataFrame({"x": hull[:, 0], "y": hull[:, 1]})

    pairs = features.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).distinct()
    candidates = pairs.mapInPandas(local, schema)
    # The candidates are partition hull vertices: their number is bounded by the
    # partition count times the hull size, not by the table.
    return candidates.repartition(1).mapInPandas(local, schema)
