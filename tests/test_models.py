"""Fitted models: stored, reused, compared, and every report on them by hand-worked or brute-force answers."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchscope.operators import archetypes as arch
from matchscope.operators import explore, fitting
from matchscope.operators.scoring import ScoringModel
from matchscope.plans import modelling
from matchscope.schemas import FEATURES, SEGMENT_KEY

FEATS = ["f1", "f2"]


def _z(spark, points):
    return spark.createDataFrame([(i, "S", i, *map(float, p)) for i, p in enumerate(points)], "matchid long, segment string, anchor_eventid long, f1 double, f2 double")


def test_matching_equals_all_permutations():
    rng = np.random.default_rng(1)
    for k in range(1, 7):
        a, b = rng.normal(size=(2, k, 14))
        want = min(((a[list(p)] - b) ** 2).sum() for p in itertools.permutations(range(k)))
        assert fitting.matched_distance(a, b) == pytest.approx(math.sqrt(want / k))
        assert fitting.matched_distance(a, a[::-1]) == 0


def test_stopped_fits_are_not_converged(spark):
    z = _z(spark, [(a, b) for a in range(11) for b in range(11) if a + b <= 10]).cache()
    start = {(3, 1): np.array([[3.0, 3.0], [5.0, 1.0], [1.0, 5.0]])}
    assert not fitting.fit_models(z, start, max_iter=1, features=FEATS)[3, 1].converged
    assert fitting.fit_models(z, start, features=FEATS)[3, 1].converged


def test_seed_rows_are_distinct_and_repeatable(spark):
    z = _z(spark, [(i, i) for i in range(30)])
    picks = [sorted(map(tuple, arch.seed_rows(df, 5, restart).collect())) for df, restart in ((z, 1), (z.repartition(7), 1), (z, 2))]
    assert picks[0] == picks[1] != picks[2]
    assert [p[1] for p in picks[0]] == [1, 2, 3, 4, 5] and len({p[2:] for p in picks[0]}) == 5
    assert arch.seed_rows(z, 99, 1).count() == 30


def test_parallel_coordinates_are_scaled_together(spark):
    found = arch.parallel_coordinates(_z(spark, [(0, 5), (4, 5)]), [[8.0, 5.0]], FEATS).collect()
    values = sorted((r["kind"], r["matchid"] or 0, r["archetype"] or 0, r["feature"], r["value"]) for r in found)
    assert values == [("archetype", 0, 1, "f1", 1.0), ("archetype", 0, 1, "f2", 0.0), ("row", 0, 0, "f1", 0.0), ("row", 0, 0, "f2", 0.0), ("row", 1, 0, "f1", 0.5), ("row", 1, 0, "f2", 0.0)]


def test_ternary_corners_and_dominant_archetypes(spark):
    weights = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.5, 0.5, 0.0], [1 / 3] * 3]
    scored = spark.createDataFrame([(i, "S", i, w) for i, w in enumerate(weights)], "matchid long, segment string, anchor_eventid long, weights array<double>")
    at = {r["matchid"]: (r["px"], r["py"]) for r in arch.ternary_coordinates(scored, 3).collect()}
    half = math.sqrt(3) / 2
    for i, want in enumerate([(0, 1), (-half, -0.5), (-half / 2, 0.25), (0, 0)]):
        assert at[i] == pytest.approx(want, abs=1e-12)
    assert {r["matchid"]: (r["archetype"], r["weight"]) for r in arch.dominant_archetype(scored).collect()} == {0: (1, 1.0), 1: (2, 1.0), 2: (1, 0.5), 3: (1, 1 / 3)}


def test_error_ranking_threshold_and_quantiles(spark):
    scored = spark.createDataFrame([(i, "S", i, float(i // 2)) for i in range(2000)], "matchid long, segment string, anchor_eventid long, sse double").repartition(5)
    ranking = arch.reconstruction_error_ranking(scored, 4).orderBy("rank").collect()
    assert [(r["rank"], r["matchid"], r["sse"]) for r in ranking] == [(1, 1998, 999.0), (2, 1999, 999.0), (3, 1996, 998.0), (4, 1997, 998.0)]
    found = arch.anomaly_threshold(scored, 0.99).first()
    assert abs(found["threshold"] - 989) <= 1 and found["flagged"] == scored.where(F.col("sse") > found["threshold"]).count()
    quantiles = {r["probability"]: r["value"] for r in arch.feature_quantiles(scored, (0.25, 0.5), ["sse"]).collect()}
    assert abs(quantiles[0.25] - 250) <= 1 and abs(quantiles[0.5] - 500) <= 1


def test_preview_returns_stored_rows(spark):
    table = spark.range(50)
    assert {r["id"] for r in explore.table_preview(table, 7).collect()} <= set(range(50))
    assert explore.table_preview(table, 7).count() == 7 and explore.table_preview(table, 70).count() == 50


@pytest.fixture(scope="module")
def modelled(spark, data_dir) -> tuple[str, str]:
    """A root folder, and the database that holds its features, matrix and model."""
    root, tables = f"{data_dir}/sf0.001", "modelled"
    assert modelling.best_model(spark, root, tables).first()["converged"]
    return root, tables


def test_reports_read_the_stored_model(spark, modelled, monkeypatch):
    root, tables = modelled
    monkeypatch.setattr(modelling, "_fit", None)  # nothing is fitted again
    model = np.array(spark.table(f"{tables}.chosen_model").first()["archetypes"])
    profiles = {(r["archetype"], r["feature"]): r["value"] for r in modelling.archetype_profiles(spark, root, tables).collect()}
    assert profiles == {(j + 1, f): model[j, i] for j in range(5) for i, f in enumerate(FEATURES)}
    z = {tuple(r)[:3]: np.array(tuple(r)[3:]) for r in spark.table(f"{tables}.standardized").collect()}
    errors = {}
    for row in modelling.archetype_assignment(spark, root, tables).collect():
        weights = np.array(row["weights"])
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1) and row["archetype"] == weights.argmax() + 1
        errors[tuple(row[c] for c in SEGMENT_KEY)] = ((z[tuple(row[c] for c in SEGMENT_KEY)] - weights @ model) ** 2).sum()
    scores = modelling.anomaly_scores(spark, root, tables).collect()
    assert [r["sse"] for r in scores] == sorted((r["sse"] for r in scores), reverse=True)
    assert {tuple(r)[:3]: pytest.approx(r["sse"], abs=1e-9) for r in scores} == errors
    assert sum(errors.values()) == pytest.approx(spark.table(f"{tables}.chosen_model").first()["sse"])


def test_stability_of_a_sweep(spark, modelled, monkeypatch):
    root, tables = modelled
    monkeypatch.setattr(modelling, "SWEEP_KS", (2, 3))
    found = modelling.archetype_stability(spark, root, tables).collect()
    monkeypatch.setattr(modelling, "_fit", None)
    scree = {(r["k"], r["restart"]): r["sse"] for r in modelling.scree_table(spark, root, tables).collect()}
    assert len(found) == 6 and all(r["converged"] for r in found)
    for k in (2, 3):
        of_k = {r["restart"]: r for r in found if r["k"] == k}
        best = min(of_k, key=lambda r: (scree[k, r], r))
        assert [r for r in of_k if of_k[r]["best"]] == [best] and of_k[best]["distance"] == 0
        assert all(r["sse"] >= of_k[best]["sse"] and len(r["archetypes"]) == k for r in of_k.values())


def test_new_matches_are_scored_by_the_stored_model(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    versions = spark.read.parquet(f"{source}/matches.parquet")
    cutoff = "2018-02-10 00:00:00"
    new = versions.where(F.col("matchcreation") >= F.lit(cutoff).cast("timestamp")).select("matchid").distinct()
    late = new.where("matchid % 2 = 0")
    found = []
    for name, left_out in (("few", late), ("all", late.limit(0))):
        for table in ("game_events", "participant_frames", "matches"):
            spark.read.parquet(f"{source}/{table}.parquet").join(left_out, "matchid", "left_anti").write.parquet(f"{scratch}/{name}/{table}.parquet")
        scored = modelling.score_new_matches(spark, f"{scratch}/{name}", cutoff).collect()
        found.append({tuple(r)[:3]: r for r in scored})
    few, every = found
    assert 0 < len(few) < len(every) and {k[0] for k in every} <= {r[0] for r in new.collect()}
    for key, row in few.items():
        for column in ("standardized", "weights", "reconstruction", "sse"):
            np.testing.assert_allclose(row[column], every[key][column], atol=1e-6)
        np.testing.assert_allclose(row["sse"], ((np.array(row["standardized"]) - row["reconstruction"]) ** 2).sum(), atol=1e-9)


def test_model_survives_storage(spark):
    rng = np.random.default_rng(2)
    model = ScoringModel({c: (rng.normal(), None if c == "xp" else 2.0) for c in FEATURES}, rng.normal(size=(5, 14)))
    again = ScoringModel.load(model.table(spark).repartition(3))
    assert again.moments == model.moments and (again.archetypes == model.archetypes).all()
