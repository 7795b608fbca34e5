"""Declared schemas of the raw telemetry tables and of the derived tables."""

from pyspark.sql import types as T

L, S, TS, I, D, B = T.LongType(), T.StringType(), T.TimestampType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GAME_EVENTS = _struct(
    ("eventid", L), ("matchid", L), ("timestamp", L), ("eventtype", S),
    ("participantid", L), ("killerid", L), ("victimid", L), ("teamid", L),
    ("ascendedtype", S), ("buildingtype", S), ("lanetype", S), ("leveluptype", S),
    ("monstertype", S), ("towertype", S), ("wardtype", S),
    ("skillslot", L), ("itemid", L), ("position", S), ("ingest_time", TS),
)

PARTICIPANT_FRAMES = _struct(
    ("matchid", L), ("participantid", L), ("timestamp", L), ("level", L), ("xp", L),
    ("totalgold", L), ("currentgold", L), ("minionskilled", L),
    ("jungleminionskilled", L), ("position", S),
)

MATCHES = _struct(
    ("matchid", L), ("platformid", S), ("matchcreation", TS), ("matchduration", L),
    ("queueid", L), ("matchmode", S), ("matchtype", S), ("season", S),
    ("matchversion", S), ("frameinterval", L), ("updated_at", TS),
)

PARTICIPANTS = _struct(
    ("matchid", L), ("participantid", L), ("teamid", L), ("championid", L),
    ("spell1id", L), ("spell2id", L), ("highestachievedseasontier", S),
    ("participantstats", S),
)

TEAMS = _struct(("matchid", L), ("teamid", L), ("win", S), ("bans", T.ArrayType(L)))

EVENT_ASSISTS = _struct(("eventid", L), ("assistingparticipantid", L))

TABLES = {
    "game_events": GAME_EVENTS,
    "participant_frames": PARTICIPANT_FRAMES,
    "matches": MATCHES,
    "participants": PARTICIPANTS,
    "teams": TEAMS,
    "event_assists": EVENT_ASSISTS,
}

# Identifiers of a segment window: a label is not unique within a match, the
# anchor event makes the key unique.
SEGMENT_KEY = ["matchid", "segment", "anchor_eventid"]

SEGMENTS = _struct(("matchid", L), ("segment", S), ("anchor_eventid", L), ("start_time", L), ("end_time", L))

# Snapshot counters, in feature-table order.
COUNTERS = ["jungleminionskilled", "minionskilled", "level", "totalgold", "xp"]

# Event counts, in feature-table order.
EVENT_COUNTS = [
    "building_kills", "inhibitor_kills", "nexus_kills", "champion_kills",
    "baron_kills", "dragon_kills", "rift_kills", "items_purchased",
]

# The model features: window midpoint, then the counters and counts.
FEATURES = ["timestamp", *COUNTERS, *EVENT_COUNTS]

SEGMENT_FEATURES = _struct(
    ("matchid", L), ("segment", S), ("anchor_eventid", L), ("timestamp", D),
    *[(c, L) for c in COUNTERS + EVENT_COUNTS],
)
