"""Anomalies merged into incidents, and archetypes over game time, against brute force on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from matchscope.operators import incidents
from matchscope.plans import modelling
from matchscope.schemas import FEATURES, SEGMENT_KEY

KEY = "matchid long, segment string, anchor_eventid long"


def test_kth_largest_of_many_and_tied_values(spark):
    rng = random.Random(3)
    for values in ([rng.gauss(0, 1) for _ in range(3000)], [float(rng.random() < 0.5) for _ in range(3000)], [2.0] * 500 + [rng.random() for _ in range(2500)]):
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4).cache()
        ordered = sorted(values, reverse=True)
        for k in (1, 30, 500, 501, 1499, 3000):
            assert incidents.kth_largest(df, "v", k, few=40) == ordered[k - 1]


def _merged(rows: list[tuple], share: float) -> list[tuple]:
    bad = [r for r in rows if sum(o[3] > r[3] + 1e-6 for o in rows) < share * len(rows)]
    groups: list[list[tuple]] = []
    for row in sorted(bad, key=lambda r: (r[0], r[4])):
        if groups and groups[-1][0][0] == row[0] and row[4] <= max(r[5] for r in groups[-1]):
            groups[-1].append(row)
        else:
            groups.append([row])
    found = []
    for group in groups:
        top = max(r[3] for r in group)
        anchor, label = min((r[2], r[1]) for r in group if r[3] >= top - 1e-6)
        found.append((group[0][0], group[0][4], max(r[5] for r in group), len(group), label, anchor, top))
    return found


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 2.0])
def test_incidents_against_brute_force(spark, share):
    """Windows of many lengths, also far longer than a chunk, with tied errors; one match holds most of them."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        start = rng.randrange(0, 60) * 50_000
        rows.append((rng.choice([1, 1, 1, 2, 3]), rng.choice("AB"), i // 2 * 2 + 1 if i % 7 else i + 1000, rng.choice([1.0, 5.0, 5.0 + 5e-7, rng.random() * 9]), start, start + rng.choice([0, 10_000, 50_000, 400_000])))
    rows = list({r[:3]: r for r in rows}.values())
    scored = spark.createDataFrame([r[:4] for r in rows], f"{KEY}, sse double")
    windows = spark.createDataFrame([(*r[:3], *r[4:]) for r in rows], f"{KEY}, start_time long, end_time long")
    assert sorted(map(tuple, incidents.anomaly_incidents(scored, windows, share).collect())) == sorted(_merged(rows, share))


def test_phases_average_weights(spark):
    rows = [(1, "Z_TEAM_FIGHT_1", 1, 61_000.0, [0.2, 0.8]), (1, "Z_TEAM_FIGHT_2", 2, 119_999.0, [0.6, 0.4]), (2, "DRAGON", 1, 60_000.0, [1.0, 0.0])]
    scored = spark.createDataFrame([(*r[:3], r[4]) for r in rows], f"{KEY}, weights array<double>")
    features = spark.createDataFrame([r[:4] for r in rows], f"{KEY}, timestamp double")
    found = {tuple(r)[:3]: (r["segments"], pytest.approx(r["mean_weight"])) for r in incidents.archetype_phases(scored, features).collect()}
    assert found == {("Z_TEAM_FIGHT", 1, 1): (2, 0.4), ("Z_TEAM_FIGHT", 1, 2): (2, 0.6), ("DRAGON", 1, 1): (1, 1.0), ("DRAGON", 1, 2): (1, 0.0)}


def test_cross_validation_scores_left_out_matches(spark, data_dir, monkeypatch):
    monkeypatch.setattr(modelling, "SWEEP_KS", (2, 3))
    monkeypatch.setattr(modelling, "SWEEP_RESTARTS", (1,))
    root, tables = f"{data_dir}/sf0.001", "cross_validated"
    found = modelling.archetype_cross_validation(spark, root, 2, tables).collect()
    assert {(r["k"], r["fold"]) for r in found} == {(k, f) for k in (2, 3) for f in (0, 1)}
    rows = [tuple(r) for r in modelling.arch.model_matrix(spark.table(f"{tables}.features")).select(*SEGMENT_KEY, *FEATURES).collect()]
    for row in found:
        train, test = (np.array([r[3:] for r in rows if (r[0] % 2 == row["fold"]) == out]) for out in (False, True))
        spread = train.std(axis=0, ddof=1)
        for part, error in ((train, row["train_error"]), (test, row["test_error"])):
            z = np.where(spread > 0, (part - train.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
            archetypes = np.array(row["archetypes"])
            residual = z - modelling.arch.simplex_weights(z, archetypes) @ archetypes
            assert error == pytest.approx((residual**2).sum() / len(z)) and math.isfinite(error)
