"""Small hand-built event and frame tables for golden and edge-case tests.

All rows are invented for the tests.  Columns not given are null.
"""

from __future__ import annotations

from matchscope.schemas import GAME_EVENTS, PARTICIPANT_FRAMES


def event_rows(rows: list[dict]) -> list[tuple]:
    names = [f.name for f in GAME_EVENTS.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def events_df(spark, rows: list[dict]):
    return spark.createDataFrame(event_rows(rows), GAME_EVENTS)


def frames_df(spark, rows: list[dict]):
    names = [f.name for f in PARTICIPANT_FRAMES.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PARTICIPANT_FRAMES)


def _ev(eventid, matchid, timestamp, eventtype, buildingtype=None, towertype=None, monstertype=None, position=None):
    return dict(eventid=eventid, matchid=matchid, timestamp=timestamp, eventtype=eventtype,
                buildingtype=buildingtype, towertype=towertype, monstertype=monstertype, position=position)


# Two matches: a first kill whose window is clamped at 0, a first run of linked
# kills that is not a fight, two fights (a gap of exactly 60 s links, a distance
# of exactly 5000 does not), objectives of every kind, a relabelled inhibitor,
# a building with an unknown tower type and a match with a single frame time.
GOLDEN_EVENTS = [
    _ev(1, 1, 0, "ITEM_PURCHASED"),
    _ev(2, 1, 30000, "CHAMPION_KILL", position="(1000,1000)"),
    _ev(3, 1, 40000, "CHAMPION_KILL", position="(1100,1000)"),
    _ev(4, 1, 120000, "ITEM_PURCHASED"),
    _ev(5, 1, 300000, "CHAMPION_KILL", position="(8000,8000)"),
    _ev(6, 1, 360000, "CHAMPION_KILL", position="(8000,9000)"),
    _ev(7, 1, 370000, "CHAMPION_KILL", position="(8500,9000)"),
    _ev(8, 1, 380000, "CHAMPION_KILL", position="(11500,13000)"),
    _ev(9, 1, 390000, "CHAMPION_KILL", position="(11500,13100)"),
    _ev(10, 1, 420000, "ELITE_MONSTER_KILL", monstertype="DRAGON"),
    _ev(11, 1, 600000, "BUILDING_KILL", "TOWER_BUILDING", "OUTER_TURRET"),
    _ev(12, 1, 660000, "BUILDING_KILL", "INHIBITOR_BUILDING", "UNDEFINED_TURRET"),
    _ev(13, 1, 720000, "BUILDING_KILL", "TOWER_BUILDING", "NEXUS_TURRET"),
    _ev(14, 1, 740000, "ELITE_MONSTER_KILL", monstertype="DRAGON"),
    _ev(15, 2, 100000, "ELITE_MONSTER_KILL", monstertype="RIFTHERALD"),
    _ev(16, 2, 500000, "ELITE_MONSTER_KILL", monstertype="BARON_NASHOR"),
    _ev(17, 2, 520000, "BUILDING_KILL", "TOWER_BUILDING", None),
]


def golden_frames() -> list[dict]:
    """Participants 1 and 2; match 1 at minutes 0..12, match 2 only at minute 2."""
    rows = []
    for matchid, minutes in ((1, range(13)), (2, [2])):
        for m in minutes:
            for p in (1, 2):
                rows.append(dict(
                    matchid=matchid, participantid=p, timestamp=60000 * m,
                    jungleminionskilled=m * (p - 1), minionskilled=5 * m * p, level=1 + m,
                    totalgold=500 + 100 * m * p, xp=10 * m * m,
                ))
    return rows


# matchid, segment, anchor_eventid, start_time, end_time
GOLDEN_SEGMENTS = [
    (1, "CHAMPION_KILL", 2, 0, 120000),
    (1, "Z_TEAM_FIGHT_1", 6, 270000, 450000),
    (1, "Z_TEAM_FIGHT_2", 9, 300000, 480000),
    (1, "DRAGON", 10, 330000, 510000),
    (1, "OUTER_TURRET", 11, 510000, 690000),
    (1, "INHIBITOR", 12, 570000, 750000),
    (1, "NEXUS_TURRET", 13, 630000, 810000),
    (2, "RIFTHERALD", 15, 10000, 190000),
    (2, "BARON_NASHOR", 16, 410000, 590000),
    (2, "BUILDING_KILL", 17, 430000, 610000),
]

# matchid, segment, anchor_eventid, timestamp, five frame deltas
# (jungleminionskilled, minionskilled, level, totalgold, xp), then the counts
# building, inhibitor, nexus, champion, baron, dragon, rift, items.
GOLDEN_FEATURES = [
    (1, "CHAMPION_KILL", 2, 60000.0, 1, 15, 2, 300, 60, 0, 0, 0, 2, 0, 0, 0, 1),
    (1, "Z_TEAM_FIGHT_1", 6, 360000.0, 2, 30, 4, 600, 480, 0, 0, 0, 5, 0, 1, 0, 0),
    (1, "Z_TEAM_FIGHT_2", 9, 390000.0, 2, 30, 4, 600, 560, 0, 0, 0, 4, 0, 1, 0, 0),
    (1, "DRAGON", 10, 420000.0, 2, 30, 4, 600, 560, 0, 0, 0, 4, 0, 1, 0, 0),
    (1, "OUTER_TURRET", 11, 600000.0, 2, 30, 4, 600, 800, 1, 1, 0, 0, 0, 0, 0, 0),
    (1, "INHIBITOR", 12, 660000.0, 2, 30, 4, 600, 880, 1, 1, 1, 0, 0, 1, 0, 0),
    (1, "NEXUS_TURRET", 13, 720000.0, 1, 15, 2, 300, 460, 0, 1, 1, 0, 0, 1, 0, 0),
    (2, "RIFTHERALD", 15, 100000.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    (2, "BARON_NASHOR", 16, 500000.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0),
    (2, "BUILDING_KILL", 17, 520000.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0),
]
