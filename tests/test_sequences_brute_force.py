"""Chunked sequences and bucketed interval joins against plain Python.

The Spark operators split each match into game-time chunks so that a hot
match never lands in one task.  These tests generate random matches (one of
them much larger than the rest, with many simultaneous kills and missing
positions) and check that any chunk or bucket width gives exactly the
brute-force answer.
"""

from __future__ import annotations

import math
import random

import pytest

from matchscope.operators import intervals, sequences
from tests.fixtures import events_df


def _random_kills(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows, eventid = [], 1
    for matchid, n in ((1, 400), (2, 25), (3, 3), (4, 1)):
        for _ in range(n):
            t = rng.choice([0, rng.randrange(0, 2_000_000), rng.randrange(0, 20) * 30_000])
            pos = rng.choice([None, "bad", f"({rng.randrange(0, 15000)},{rng.randrange(0, 15000)})",
                              f"({rng.randrange(0, 3000)},{rng.randrange(0, 3000)})"])
            rows.append(dict(eventid=eventid, matchid=matchid, timestamp=t, eventtype="CHAMPION_KILL", position=pos))
            eventid += 1
    # Exact copies of some rows, delivered later.
    rows += [dict(r) for r in rng.sample(rows, 20)]
    rng.shuffle(rows)
    return rows


def _xy(pos):
    if pos is None or not pos.startswith("("):
        return None
    x, y = pos[1:-1].split(",")
    return int(x), int(y)


def brute_force_fights(rows, max_gap=60_000, max_dist=5_000, keep_first=False):
    """Fight anchors per match by walking each match's kills in order."""
    unique = {r["eventid"]: r for r in rows}.values()
    out = []
    by_match: dict[int, list] = {}
    for r in unique:
        by_match.setdefault(r["matchid"], []).append(r)
    for matchid, kills in by_match.items():
        kills.sort(key=lambda r: (r["timestamp"], r["eventid"]))
        linked = [False]
        for prev, cur in zip(kills, kills[1:]):
            a, b = _xy(prev["position"]), _xy(cur["position"])
            ok = cur["timestamp"] - prev["timestamp"] <= max_gap and a is not None and b is not None \
                and math.dist(a, b) < max_dist
            linked.append(ok)
        starts = [kills[i]["eventid"] for i in range(len(kills)) if linked[i] and not (i > 0 and linked[i - 1])]
        if not keep_first:
            starts = starts[1:]
        out += [(matchid, f"Z_TEAM_FIGHT_{n}", e) for n, e in enumerate(starts, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("chunk_ms", [1_000, 60_000, 10**12])
def test_fights_match_brute_force_for_any_chunk(spark, seed, chunk_ms):
    rows = _random_kills(seed)
    events = events_df(spark, rows).repartition(5)
    got = sequences.fight_segments(events, chunk_ms=chunk_ms).select("matchid", "segment", "anchor_eventid")
    assert sorted(tuple(r) for r in got.collect()) == brute_force_fights(rows)
    got_all = sequences.fight_segments(events, keep_first=True, chunk_ms=chunk_ms).select("matchid", "segment", "anchor_eventid")
    assert sorted(tuple(r) for r in got_all.collect()) == brute_force_fights(rows, keep_first=True)


def test_grid_sweep_matches_brute_force(spark):
    rows = _random_kills(3)
    events = events_df(spark, rows)
    got = {(r["max_gap_ms"], r["max_distance"]): r["fights"]
           for r in sequences.fight_grid_sweep(events, chunk_ms=7_000).collect()}
    for g in (15_000, 30_000, 60_000):
        for d in (2_500, 5_000, 7_500):
            assert got[(g, d)] == len(brute_force_fights(rows, g, d)), (g, d)


def test_kill_numbers_are_dense_per_match(spark):
    rows = _random_kills(4)
    steps = sequences.kill_steps(events_df(spark, rows), chunk_ms=3_000).collect()
    per_match: dict[int, list] = {}
    for r in steps:
        per_match.setdefault(r["matchid"], []).append(r["kill_number"])
    for numbers in per_match.values():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))


@pytest.mark.parametrize("bucket_ms", [1, 1_000, 60_000, 10**12])
def test_interval_join_matches_brute_force(spark, bucket_ms):
    rng = random.Random(7)
    points = [(i, rng.randrange(1, 4), rng.randrange(0, 500_000)) for i in range(600)]
    spans = []
    for j in range(60):
        s = rng.randrange(0, 450_000)
        spans.append((j, rng.randrange(1, 4), s, s + rng.choice([0, 1, 5_000, 180_000])))
    # Boundaries: a point on a start is outside, a point on an end is inside.
    points += [(1000, 1, spans[0][2]), (1001, spans[0][1], spans[0][3]), (1002, spans[0][1], spans[0][2])]
    p = spark.createDataFrame(points, "pid long, matchid long, timestamp long")
    w = spark.createDataFrame(spans, "wid long, matchid long, start_time long, end_time long")
    got = sorted((r["pid"], r["wid"]) for r in intervals.interval_join(p, w, bucket_ms=bucket_ms).collect())
    want = sorted((pid, wid) for pid, pm, t in points for wid, wm, s, e in spans if pm == wm and s < t <= e)
    assert got == want


def test_window_totals_match_brute_force(spark):
    rng = random.Random(11)
    changes = [(rng.randint(1, 2), rng.randint(0, 400) * 1_000, rng.randint(0, 3)) for _ in range(400)] + [(1, None, 5), (None, 5_000, 5)]
    windows = [(rng.randint(1, 3), i, start, start + rng.randint(1, 180) * 1_000) for i, start in enumerate(rng.choices(range(0, 400_000, 500), k=60))]
    want = sorted((i, sum(n for m, t, n in changes if m == match and t is not None and start < t <= end)) for match, i, start, end in windows)
    c = spark.createDataFrame(changes, "matchid long, timestamp long, n int")
    w = spark.createDataFrame(windows, "matchid long, wid int, start_time long, end_time long")
    assert sorted((r["wid"], r["n"]) for r in intervals.window_totals(c, w, ["n"]).collect()) == want


def test_windows_without_any_rows_to_sum_get_zero(spark):
    c = spark.createDataFrame([], "matchid long, timestamp long, n int")
    w = spark.createDataFrame([(1, 0, 10)], "matchid long, start_time long, end_time long")
    assert [tuple(r) for r in intervals.window_totals(c, w, ["n"]).collect()] == [(1, 0, 10, 0)]
