"""Model jobs: moments, z-scores, archetype fits and their diagnostics.

Jobs read the segments, features and standardized matrix that earlier jobs left
in ``tables``, a database of the catalog, and store those that are missing; without it
each call builds its own.  ``standardize_features`` replaces the stored matrix.
A lost executor only re-reads files.  Jobs that score against *given*
archetypes use three extreme segments of the data as the archetype matrix
(:func:`reference_archetypes`), so they always run on real rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.operators import archetypes as arch
from matchscope.operators import fitting, matches
from matchscope.operators.scoring import ScoringModel
from matchscope.plans.segmentation import stored_features
from matchscope.schemas import FEATURES, SEGMENT_KEY
from matchscope.session import materialize, run_dir
from matchscope.sources import read_table, write_table
from matchscope.sources.store import kept_table

CHOSEN_K = 5


def stored_matrix(spark: SparkSession, root: str, tables: str | None = None, refresh: bool = False) -> DataFrame:
    """The stored standardized model matrix, built from the stored features."""

    def build() -> DataFrame:
        matrix = arch.model_matrix(stored_features(spark, root, tables))
        return arch.standardize(matrix, arch.collect_moments(arch.feature_moments(matrix)))

    return kept_table(spark, tables, "standardized", build, refresh)


def _z(spark: SparkSession, root: str, tables: str | None) -> DataFrame:
    return fitting.spread_rows(stored_matrix(spark, root, tables))


def reference_archetypes(z: DataFrame) -> np.ndarray:
    """Three extreme segments as archetypes: most kills, most gold gained, earliest window.

    Ties go to the smallest identifiers.  Standardizing keeps the order of
    each feature, so the picks are the same on raw or standardized values.
    """
    row = F.array(*FEATURES)
    key = [F.col(c) for c in SEGMENT_KEY]
    got = z.agg(
        F.min_by(row, F.struct(-F.col("champion_kills"), *key)).alias("a1"),
        F.min_by(row, F.struct(-F.col("totalgold"), *key)).alias("a2"),
        F.min_by(row, F.struct(F.col("timestamp"), *key)).alias("a3"),
    ).first()
    return np.array([got["a1"], got["a2"], got["a3"]], dtype=float)


def feature_moments(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.feature_moments(arch.model_matrix(stored_features(spark, root, tables)))


def standardize_features(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return stored_matrix(spark, root, tables, refresh=True)


def seed_rows(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.seed_rows(_z(spark, root, tables), CHOSEN_K, 1)


def _scored(spark: SparkSession, root: str, tables: str | None = None):
    z = _z(spark, root, tables)
    A = reference_archetypes(z)
    return arch.score_rows(z, A), z, A


def archetype_weights(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _scored(spark, root, tables)[0].select(*SEGMENT_KEY, "weights")


def reconstruct_segments(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _scored(spark, root, tables)[0].select(*SEGMENT_KEY, "reconstruction", "sse")


def reconstruction_error_ranking(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.reconstruction_error_ranking(_scored(spark, root, tables)[0], 100)


def archetype_percentiles(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    z = _z(spark, root, tables)
    return arch.archetype_percentiles(z, reference_archetypes(z))


def parallel_coordinates(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    z = _z(spark, root, tables)
    return arch.parallel_coordinates(z, reference_archetypes(z))


def ternary_coordinates(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    scored, _, A = _scored(spark, root, tables)
    return arch.ternary_coordinates(scored, len(A))


def approx_anomaly_threshold(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    scored, _, _ = _scored(spark, root, tables)
    path = run_dir(spark, "scored")
    write_table(scored.select(*SEGMENT_KEY, "sse"), path)
    return arch.anomaly_threshold(spark.read.parquet(path), 0.99)


def approx_feature_quantiles(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.feature_quantiles(stored_features(spark, root, tables))


def convex_hull(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.convex_hull(stored_features(spark, root, tables), "totalgold", "champion_kills")


# --- fitted models -------------------------------------------------------

SWEEP_KS = tuple(range(2, 11))
SWEEP_RESTARTS = (1, 2, 3)


MODELS = "k int, restart int, archetypes array<array<double>>, sse double, iterations int, converged boolean"


def _model_table(spark: SparkSession, models) -> DataFrame:
    rows = [(m.k, m.restart, m.archetypes.tolist(), float(m.sse), int(m.iterations), bool(m.converged)) for m in models]
    return spark.createDataFrame(rows, MODELS)


def _long(models: DataFrame) -> DataFrame:
    """One row per model, archetype and feature."""
    each = models.select("*", F.posexplode("archetypes").alias("_j", "_values"))
    named = F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col("_values")[i].alias("value")) for i, f in enumerate(FEATURES))))
    return each.select("k", "restart", (F.col("_j") + 1).alias("archetype"), named, "sse", "iterations", "converged")


def _fit(z: DataFrame, ks, restarts) -> dict:
    """Fit all models with the matrix cached for as long as that takes."""
    z.persist()
    try:
        return fitting.archetype_sweep(z, ks, restarts)
    finally:
        z.unpersist()


def fit_archetypes(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """One fit of k = 5 archetypes from the first seeded restart."""
    return _long(_model_table(spark, _fit(_z(spark, root, tables), [CHOSEN_K], [1]).values()))


def fit_history(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    z = _z(spark, root, tables)
    model = _fit(z, [CHOSEN_K], [1])[(CHOSEN_K, 1)]
    rows = [
        (it, j + 1, f, float(A[j, i]), float(sse))
        for it, sse, A in model.history for j in range(A.shape[0]) for i, f in enumerate(FEATURES)
    ]
    return spark.createDataFrame(rows, "iteration int, archetype int, feature string, value double, sse double")


def stored_sweep(spark: SparkSession, root: str, tables: str | None = None, refresh: bool = False) -> DataFrame:
    """Every model of the sweep, one row each."""
    return kept_table(
        spark, tables, "archetype_sweep", lambda: _model_table(spark, _fit(_z(spark, root, tables), SWEEP_KS, SWEEP_RESTARTS).values()), refresh
    )


def archetype_sweep(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Fit all models of the sweep anew and replace the stored ones."""
    return _long(stored_sweep(spark, root, tables, refresh=True))


def scree_table(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return stored_sweep(spark, root, tables).select("k", "restart", "sse", "iterations", "converged")


def archetype_stability(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """How far each restart's archetypes lie from those of the best restart of the same k.

    Small distances tell of one stable optimum, large ones of several.
    """
    models = stored_sweep(spark, root, tables).collect()  # 27 rows
    rows = []
    for k in SWEEP_KS:
        restarts = sorted((m for m in models if m["k"] == k), key=lambda m: (m["sse"], m["restart"]))
        best = np.array(restarts[0]["archetypes"])
        for m in restarts:
            first = m is restarts[0]
            distance = 0.0 if first else fitting.matched_distance(np.array(m["archetypes"]), best)
            rows.append((k, m["restart"], m["archetypes"], m["sse"], m["converged"], first, distance))
    schema = "k int, restart int, archetypes array<array<double>>, sse double, converged boolean, best boolean, distance double"
    return spark.createDataFrame(rows, schema)


def archetype_cross_validation(spark: SparkSession, root: str, folds: int = 3, tables: str | None = None) -> DataFrame:
    """For each k the best restart's mean squared error on the matches it was fitted to and on a fold left out.

    Where the left-out error stops falling, further archetypes only describe
    their own data.  A match's fold is its id's remainder.
    """
    matrix = materialize(arch.model_matrix(stored_features(spark, root, tables)), "model_matrix")
    rows = []
    for fold in range(folds):
        out = F.pmod("matchid", F.lit(folds)) == fold
        train, test = matrix.filter(~out), matrix.filter(out)
        moments = arch.collect_moments(arch.feature_moments(train))
        models = _fit(fitting.spread_rows(arch.standardize(train, moments)), SWEEP_KS, SWEEP_RESTARTS)
        best = {k: fitting.best_of(models, k) for k in SWEEP_KS}
        errors = fitting.total_errors(fitting.spread_rows(arch.standardize(test, moments)), {k: m.archetypes for k, m in best.items()})
        n_train, n_test = train.count(), test.count()
        rows += [(k, fold, m.archetypes.tolist(), float(m.sse) / n_train, errors[k] / n_test if n_test else None, bool(m.converged)) for k, m in best.items()]
    return spark.createDataFrame(rows, "k int, fold int, archetypes array<array<double>>, train_error double, test_error double, converged boolean")


def stored_model(spark: SparkSession, root: str, tables: str | None = None, refresh: bool = False) -> DataFrame:
    """The best restart for the chosen k, one row; fits are independent, so no other k is fitted."""

    def build() -> DataFrame:
        models = _fit(_z(spark, root, tables), [CHOSEN_K], SWEEP_RESTARTS)
        return _model_table(spark, [fitting.best_of(models, CHOSEN_K)])

    return kept_table(spark, tables, "chosen_model", build, refresh)


def best_model(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Fit and choose anew, and replace the stored model that the reports below read."""
    return stored_model(spark, root, tables, refresh=True).select("k", "restart", "sse", "converged")


def _chosen(spark: SparkSession, root: str, tables: str | None) -> np.ndarray:
    return np.array(stored_model(spark, root, tables).first()["archetypes"])


def archetype_profiles(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return _long(stored_model(spark, root, tables)).select("feature", "archetype", "value")


def archetype_report(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.archetype_percentiles(stored_matrix(spark, root, tables), _chosen(spark, root, tables))


def archetype_assignment(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return arch.dominant_archetype(arch.score_rows(_z(spark, root, tables), _chosen(spark, root, tables)))


def score_new_matches(spark: SparkSession, root: str, cutoff: str = "2018-03-01 00:00:00", tables: str | None = None) -> DataFrame:
    """Score the segments of matches created from ``cutoff`` (UTC) on with a model of those before.

    The model, its scaling included, is stored in ``tables`` under the cutoff's
    date and reused from then on, so new matches change no other match's scores.
    """
    created = matches.latest_matches(read_table(spark, root, "matches")).select("matchid", F.unix_micros("matchcreation").alias("_created"))
    instant = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    matrix = arch.model_matrix(stored_features(spark, root, tables)).join(created, "matchid")
    is_new = F.col("_created") >= int(instant.timestamp()) * 1_000_000

    def build() -> DataFrame:
        old = materialize(matrix.filter(~is_new), "old_segments")
        moments = arch.collect_moments(arch.feature_moments(old))
        models = _fit(fitting.spread_rows(arch.standardize(old, moments)), [CHOSEN_K], SWEEP_RESTARTS)
        return ScoringModel(moments, fitting.best_of(models, CHOSEN_K).archetypes).table(spark)

    model = ScoringModel.load(kept_table(spark, tables, f"scoring_model_{instant:%Y%m%d_%H%M%S}", build))
    return model.score(matrix.filter(is_new))


def anomaly_scores(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Every segment's reconstruction error under the chosen model, worst first.

    ``anomaly`` marks errors above the approximate 99th percentile.
    """
    path = run_dir(spark, "anomaly_scores")
    write_table(arch.score_rows(_z(spark, root, tables), _chosen(spark, root, tables)).select(*SEGMENT_KEY, "sse"), path)
    scored = spark.read.parquet(path)
    threshold = scored.agg(F.percentile_approx("sse", 0.99, 10_000)).first()[0]
    return scored.select(*SEGMENT_KEY, "sse", (F.col("sse") > F.lit(threshold)).alias("anomaly")).orderBy(
        F.desc("sse"), *SEGMENT_KEY
    )

