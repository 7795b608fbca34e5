"""Segments and features of a hand-worked case, and edge cases around them."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchscope.operators import features as feat
from matchscope.operators import intervals, sequences
from matchscope.schemas import SEGMENT_KEY
from tests.fixtures import (
    GOLDEN_EVENTS, GOLDEN_FEATURES, GOLDEN_SEGMENTS, events_df, frames_df, golden_frames,
)


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_golden_segments(spark):
    segs = intervals.segment_windows(events_df(spark, GOLDEN_EVENTS))
    assert _rows(segs, [*SEGMENT_KEY, "start_time", "end_time"]) == sorted(GOLDEN_SEGMENTS)


def test_golden_features(spark):
    events = events_df(spark, GOLDEN_EVENTS)
    frames = frames_df(spark, golden_frames())
    table = feat.segment_features(events, frames, intervals.segment_windows(events))
    assert _rows(table) == sorted(GOLDEN_FEATURES)
    assert table.filter(F.greatest(*[F.isnull(c).cast("int") for c in table.columns]) > 0).count() == 0


def test_keep_first_fight_adds_the_first_run(spark):
    fights = sequences.fight_segments(events_df(spark, GOLDEN_EVENTS), keep_first=True)
    assert _rows(fights, ["segment", "anchor_eventid"]) == [
        ("Z_TEAM_FIGHT_1", 3), ("Z_TEAM_FIGHT_2", 6), ("Z_TEAM_FIGHT_3", 9),
    ]


def _kills(rows):
    return [dict(eventid=e, matchid=1, timestamp=t, eventtype="CHAMPION_KILL", position=p) for e, t, p in rows]


def test_simultaneous_kills_are_ordered_by_eventid(spark):
    rows = [(10, 1000, "(0,0)"), (11, 2000, "(0,10)"), (20, 300000, "(0,0)"), (21, 300000, "(0,1)"), (22, 300500, "(0,2)")]
    forward = sequences.kill_steps(events_df(spark, _kills(rows)))
    backward = sequences.kill_steps(events_df(spark, _kills(list(reversed(rows)))))
    assert _rows(forward) == _rows(backward)
    numbers = {r["eventid"]: r["kill_number"] for r in forward.collect()}
    assert numbers[20] < numbers[21] < numbers[22]
    fights = sequences.fight_segments(events_df(spark, _kills(rows)))
    assert _rows(fights, ["anchor_eventid"]) == [(21,)]


def test_missing_position_breaks_a_run(spark):
    # Kill 3 has no position: it and kill 4 are unlinked; kill 5 starts a new run.
    rows = [(1, 1000, "(0,0)"), (2, 2000, "(0,10)"), (3, 3000, None), (4, 4000, "(0,20)"), (5, 5000, "(0,30)")]
    steps = {r["eventid"]: r for r in sequences.kill_steps(events_df(spark, _kills(rows))).collect()}
    assert steps[3]["distance"] is None and steps[4]["distance"] is None
    fights = sequences.fight_segments(events_df(spark, _kills(rows)))
    assert _rows(fights, ["anchor_eventid"]) == [(5,)]


def test_malformed_positions_are_null(spark):
    rows = [(1, 1000, "(1.5,2)"), (2, 2000, "oops"), (3, 3000, "( 4 , -5 )"), (4, 4000, "(1,2,3)"),
            (5, 5000, "(99999999999,1)"), (6, 6000, "(7,8)\n")]
    steps = {r["eventid"]: (r["x"], r["y"]) for r in sequences.kill_steps(events_df(spark, _kills(rows))).collect()}
    assert steps == {1: (None, None), 2: (None, None), 3: (4, -5), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_window_of_an_odd_anchor_time(spark):
    events = events_df(spark, _kills([(1, 30001, "(0,0)")]))
    table = feat.segment_features(events, frames_df(spark, []), intervals.segment_windows(events))
    row = table.collect()[0]
    assert row["timestamp"] == 60000.5
    segs = intervals.objective_segments(events).collect()[0]
    assert (segs["start_time"], segs["end_time"]) == (0, 120001)


def test_two_relabelled_inhibitors_keep_their_own_rows(spark):
    rows = [
        dict(eventid=1, matchid=1, timestamp=600000, eventtype="BUILDING_KILL", buildingtype="INHIBITOR_BUILDING", towertype="UNDEFINED_TURRET"),
        dict(eventid=2, matchid=1, timestamp=900000, eventtype="BUILDING_KILL", buildingtype="TOWER_BUILDING", towertype="UNDEFINED_TURRET"),
    ]
    events = events_df(spark, rows)
    table = feat.segment_features(events, frames_df(spark, []), intervals.segment_windows(events))
    got = _rows(table, ["segment", "anchor_eventid", "building_kills", "inhibitor_kills"])
    assert got == [("INHIBITOR", 1, 0, 1), ("INHIBITOR", 2, 1, 0)]


def test_copies_of_events_and_frames_count_once(spark):
    events = events_df(spark, GOLDEN_EVENTS + GOLDEN_EVENTS[3:12])
    frames = frames_df(spark, golden_frames() + golden_frames()[:10])
    table = feat.segment_features(events, frames, intervals.segment_windows(events))
    assert _rows(table) == sorted(GOLDEN_FEATURES)


def test_no_events_gives_an_empty_table_with_its_schema(spark):
    events = events_df(spark, [])
    table = feat.segment_features(events, frames_df(spark, []), intervals.segment_windows(events))
    assert table.count() == 0
    assert table.columns[:4] == ["matchid", "segment", "anchor_eventid", "timestamp"]
    assert len(table.columns) == 17
