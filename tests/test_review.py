"""Review jobs against hand-worked cases and brute force; all rows are made up."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from matchscope.operators import changes, quality, sequences, teams
from matchscope.plans import review
from matchscope.schemas import SEGMENT_FEATURES
from tests.fixtures import events_df, frames_df


def _fights(kills: list[tuple[int, int, int, int]], gap: int, reach: float) -> list[tuple[int, str, int, int, int]]:
    """Runs of linked kills of one match, the first left out."""
    kills = sorted(kills, key=lambda k: (k[1], k[0]))
    runs, open_run = [], False
    for before, kill in zip([None, *kills], kills, strict=False):
        linked = before is not None and kill[1] - before[1] <= gap and ((kill[2] - before[2]) ** 2 + (kill[3] - before[3]) ** 2) ** 0.5 < reach
        if linked and open_run:
            runs[-1].append(kill)
        elif linked:
            runs.append([kill])
        open_run = linked
    return [(1, f"Z_TEAM_FIGHT_{i}", run[0][0], run[-1][1] - run[0][1], len(run)) for i, run in enumerate(runs) if i]


@pytest.mark.parametrize("chunk_ms", [1_000, 7_000, 60_000, 10_000_000])
def test_fight_durations_against_brute_force(spark, chunk_ms):
    rng = random.Random(chunk_ms)
    kills = [(i, rng.randrange(0, 400) * 500, rng.choice([0, 3000, 9000]), 0) for i in range(120)]
    rows = [dict(eventid=i, matchid=1, timestamp=t, eventtype="CHAMPION_KILL", position=f"({x},{y})") for i, t, x, y in kills]
    found = sequences.fight_duration_profile(events_df(spark, [*rows, *rows[:9]]), 2_000, 5_000, chunk_ms).collect()
    want = _fights(kills, 2_000, 5_000)
    assert len(want) > 5 and sorted(map(tuple, found)) == sorted(want)


def test_chunks_narrow_for_dense_matches(spark, monkeypatch):
    rows = [dict(eventid=i, matchid=1 + i % 2, timestamp=i * 10, eventtype="CHAMPION_KILL", position=f"({i % 3 * 4000},0)") for i in range(900)]
    events = events_df(spark, rows)
    assert sequences.chunk_width(events, 60_000, 1_000) == 60_000
    assert sequences.chunk_width(events, 60_000, 45) == 60_000 * 45 // 450
    want = sorted(map(tuple, sequences.fight_segments(events, 20, 5_000).collect()))
    monkeypatch.setattr(sequences.chunk_width, "__defaults__", (60_000, 45))
    assert sorted(map(tuple, sequences.fight_segments(events, 20, 5_000).collect())) == want != []


def test_missing_snapshots_at_either_end(spark):
    def frame(time, participant, xp=1):
        return dict(matchid=1, participantid=participant, timestamp=time, xp=xp, level=1, totalgold=1, minionskilled=0, jungleminionskilled=0)

    frames = [frame(t, p) for t in (100, 200, 300, 400) for p in (1, 2, 3) if (t, p) not in {(100, 2), (300, 1), (200, 3)}]
    frames += [frame(400, 4, xp=None), frames[0]]
    windows = [("whole", 1, 0, 400), ("middle", 2, 100, 300), ("inner gap", 3, 199, 401), ("one time", 4, 100, 200), ("none", 5, 400, 900)]
    segments = spark.createDataFrame([(1, *w) for w in windows], "matchid long, segment string, anchor_eventid long, start_time long, end_time long")
    found = {r["segment"]: tuple(r)[3:] for r in quality.snapshot_coverage_audit(frames_df(spark, frames), segments).collect()}
    # At 100 player 2 is missing, at 200 player 3, at 300 player 1; player 4 never has experience.
    assert found == {"whole": (4, 1, False), "middle": (2, 2, False), "inner gap": (3, 1, False), "one time": (1, 0, False), "none": (0, 0, False)}
    even = frames_df(spark, [frame(t, 1) for t in (10, 20)])
    assert quality.snapshot_coverage_audit(even, segments.where("segment = 'whole'")).first()["reliable"]


def test_objectives_are_credited_to_teams(spark):
    def event(eventid, timestamp, eventtype, killer, team, **more):
        return dict(eventid=eventid, matchid=1, timestamp=timestamp, eventtype=eventtype, killerid=killer, teamid=team, **more)

    tower, dragon = {"buildingtype": "TOWER_BUILDING"}, {"monstertype": "DRAGON"}
    rows = [
        event(1, 5, "CHAMPION_KILL", 0, 0), event(2, 9, "CHAMPION_KILL", 6, 0), event(3, 9, "CHAMPION_KILL", 1, 0), event(4, 20, "CHAMPION_KILL", 1, 0),
        event(5, 30, "CHAMPION_KILL", 99, 0), event(6, 31, "CHAMPION_KILL", None, 0),
        event(7, 50, "BUILDING_KILL", 6, 100, **tower), event(8, 40, "BUILDING_KILL", 0, 300, **tower), event(9, 60, "BUILDING_KILL", 1, 200, **tower),
        event(10, 70, "ELITE_MONSTER_KILL", 6, 200, **dragon), event(11, 70, "ELITE_MONSTER_KILL", 6, None, **dragon),
    ]
    players = spark.createDataFrame([(1, 0, 100), (1, 1, 100), (1, 6, 200)], "matchid long, participantid long, teamid long")
    sides = spark.createDataFrame([(1, 100, "Win"), (1, 200, "Fail"), (2, 100, None)], "matchid long, teamid long, win string")
    found = {(r["matchid"], r["teamid"]): r for r in teams.team_objective_summary(events_df(spark, [*rows, rows[1]]), players, sides).collect()}
    red, blue, idle = found[1, 100], found[1, 200], found[2, 100]
    # Events 2 and 3 tie in time; the smaller id is first.  Tower 8 has no known owner.
    assert (red["champion_kills"], red["tower_kills"], red["dragon_kills"]) == (2, 1, 0)
    assert (blue["champion_kills"], blue["tower_kills"], blue["dragon_kills"]) == (1, 1, 1)
    assert (red["first_champion"], red["first_tower"], red["first_dragon"]) == (False, False, False)
    assert (blue["first_champion"], blue["first_tower"], blue["first_dragon"], blue["first_baron"]) == (True, True, True, False)
    assert set(tuple(idle)[3:]) == {0, False}


def test_outliers_within_ranks(spark):
    """Ranks with many players, one player, equal rates and none named."""
    rng = random.Random(6)
    players = {i: (rng.choice(["GOLD", None]), rng.randrange(1000, 9000), rng.choice([None, 50, 70, 90])) for i in range(40)}
    players |= {40: ("IRON", 500, 10), 41: ("SILVER", 700, 30), 42: ("SILVER", 700, 30)}
    frames = frames_df(spark, [
        dict(matchid=i, participantid=1, timestamp=t, totalgold=gold if t else 0, xp=xp, level=1, minionskilled=i, jungleminionskilled=1)
        for i, (_, gold, xp) in players.items() for t in (0, 120_000)
    ] + [dict(matchid=50, participantid=1, timestamp=0, totalgold=5, xp=5, level=1, minionskilled=0, jungleminionskilled=0)])
    people = spark.createDataFrame([(i, 1, tier) for i, (tier, *_) in [*players.items(), (50, ("GOLD",))]], "matchid long, participantid long, highestachievedseasontier string")
    found = {r["matchid"]: r for r in teams.player_growth_outliers(frames, people, people.select("matchid")).collect()}
    assert set(found) == set(players)
    for i, (tier, gold, xp) in players.items():
        for value, column, name in ((gold, 1, "gold"), (xp, 2, "xp")):
            rates = [p[column] / 2 for p in players.values() if p[0] == tier and p[column] is not None]
            if value is None:
                assert found[i][f"{name}_rate"] is None and found[i][f"{name}_z"] is None
            else:
                spread = statistics.stdev(rates) if len(rates) > 1 else 0
                assert found[i][f"{name}_z"] == pytest.approx((value / 2 - statistics.mean(rates)) / spread if spread else 0)


def test_drift_counts_every_row_once_a_period(spark, data_dir):
    found = review.segment_feature_drift(spark, f"{data_dir}/sf0.001").groupBy("feature", "period_type").agg(F.sum("n").alias("n")).collect()
    assert len(found) == 28 and len({r["n"] for r in found}) == 1 and found[0]["n"] > 0


def test_changed_rows(spark):
    def table(rows):
        return spark.createDataFrame([(*key, float(t), *[0] * 12, items) for key, t, items in rows], SEGMENT_FEATURES)

    old = table([((1, "A", 1), 5, 0), ((1, "B", None), 5, 0), ((1, "C", 3), 5, None), ((1, "D", 4), 1, 1)])
    new = table([((1, "A", 1), 5, 0), ((1, "B", None), 6, 7), ((1, "C", 3), 5, None), ((1, "E", 5), 1, 1)])
    found = {r["segment"]: (r["change"], r["changed_features"]) for r in changes.changed_rows(old, new).collect()}
    assert found == {"B": ("changed", ["timestamp", "items_purchased"]), "D": ("removed", []), "E": ("added", [])}
