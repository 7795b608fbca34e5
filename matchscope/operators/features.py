"""Window features: event counts, snapshot deltas and the feature table.

A plain layout runs one join per count and two per snapshot.  Here all
eight counts come from running totals of the flagged events, both snapshots
from one interval join of the per-time frame totals, and the feature table is
the counted segment list left-joined to the snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.operators.events import distinct_events, events_of_type
from matchscope.operators.intervals import DEFAULT_BUCKET_MS, frame_totals, interval_join, window_snapshots, window_totals
from matchscope.schemas import COUNTERS, EVENT_COUNTS, SEGMENT_KEY
from matchscope.session import materialize

# The counts that each event type feeds.
COUNTS_OF_TYPE = {
    "BUILDING_KILL": ["building_kills", "inhibitor_kills", "nexus_kills"],
    "CHAMPION_KILL": ["champion_kills"],
    "ELITE_MONSTER_KILL": ["baron_kills", "dragon_kills", "rift_kills"],
    "ITEM_PURCHASED": ["items_purchased"],
}


def event_flags(events: DataFrame, types: Sequence[str] = tuple(COUNTS_OF_TYPE)) -> DataFrame:
    """Distinct events of the given types with one 0/1 column per event count that these types feed.

    A tower is a building kill that is neither an inhibitor nor a nexus turret,
    with both category columns set; a building with an unknown tower type
    counts nowhere.
    """
    et, bt, tt, mt = F.col("eventtype"), F.col("buildingtype"), F.col("towertype"), F.col("monstertype")
    building = et == "BUILDING_KILL"
    monster = et == "ELITE_MONSTER_KILL"
    flags = {
        "building_kills": building & (bt != "INHIBITOR_BUILDING") & (tt != "NEXUS_TURRET"),
        "inhibitor_kills": building & (bt == "INHIBITOR_BUILDING"),
        "nexus_kills": building & (tt == "NEXUS_TURRET"),
        "champion_kills": et == "CHAMPION_KILL",
        "baron_kills": monster & (mt == "BARON_NASHOR"),
        "dragon_kills": monster & (mt == "DRAGON"),
        "rift_kills": monster & (mt == "RIFTHERALD"),
        "items_purchased": et == "ITEM_PURCHASED",
    }
    wanted = [c for t in types for c in COUNTS_OF_TYPE[t]]
    # One number holds all flags, so removing copies moves no text and hashes rows instead of sorting them.
    bits = sum((F.coalesce(flags[c], F.lit(False)).cast("int") * F.lit(1 << i) for i, c in enumerate(wanted)), F.lit(0))
    ev = distinct_events(events.filter(et.isin(list(types))).withColumn("_flags", bits), "matchid", "timestamp", "_flags")
    return ev.select("matchid", "timestamp", *[F.getbit("_flags", F.lit(i)).cast("int").alias(c) for i, c in enumerate(wanted)])


def window_event_counts(events: DataFrame, segments: DataFrame, types: Sequence[str] = tuple(COUNTS_OF_TYPE)) -> DataFrame:
    """Every segment's key and bounds with its counts of the given event types.

    ``members`` counts all events of these types inside the window, also those
    of a category that no other count includes.  ``segments`` should be a
    stored table: it is read twice.
    """
    flags = event_flags(events, types).withColumn("members", F.lit(1))
    counts = [c for t in types for c in COUNTS_OF_TYPE[t]]
    return window_totals(flags, segments.select(*SEGMENT_KEY, "start_time", "end_time"), ["members", *counts])


def type_counts(events: DataFrame, segments: DataFrame, eventtype: str) -> DataFrame:
    """Segments with at least one member of one event type, with that type's counts."""
    counts = window_event_counts(events, segments, [eventtype])
    return counts.filter("members > 0").select(*SEGMENT_KEY, *COUNTS_OF_TYPE[eventtype])


def snapshot(frames: DataFrame, segments: DataFrame, which: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Counters summed over all participants at the earliest or latest member frame time.

    ``which`` is ``"opening"`` or ``"closing"``.  Segments without member
    frames have no row.
    """
    snaps = window_snapshots(frame_totals(frames, COUNTERS), segments, COUNTERS, bucket_ms)
    return snaps.select(*SEGMENT_KEY, F.col(f"{which}_time").alias("frame_time"), *[F.col(f"{which}.{c}").alias(c) for c in COUNTERS])


def snapshot_deltas(frames: DataFrame, segments: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Closing minus opening value of each summed counter (null when either is null)."""
    snaps = window_snapshots(frame_totals(frames, COUNTERS), segments, COUNTERS, bucket_ms)
    return snaps.select(*SEGMENT_KEY, *[(F.col(f"closing.{c}") - F.col(f"opening.{c}")).alias(c) for c in COUNTERS])


def segment_features(events: DataFrame, frames: DataFrame, segments: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One feature row per segment: window midpoint, five deltas and eight counts.

    Missing counts and deltas (no member events, no frames, a null sum) are 0.
    ``segments`` should be a stored or cached table: it is read three times.
    """
    deltas = snapshot_deltas(frames, segments, bucket_ms)
    joined = window_event_counts(events, segments).join(deltas, SEGMENT_KEY, "left")
    return joined.select(
        *SEGMENT_KEY, ((F.col("start_time") + F.col("end_time")) / F.lit(2.0)).alias("timestamp"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS + EVENT_COUNTS],
    )


def team_snapshot_deltas(frames: DataFrame, participants: DataFrame, segments: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Counter changes inside each window split by team.

    Opening and closing times come from all of the match's frame rows; each
    team's sums at those two times are then compared.  Frame rows whose
    participant has no team are ignored; a team with no rows at a time sums to 0.
    """
    from matchscope.operators.events import distinct_frames

    teams = participants.select("matchid", "participantid", "teamid").dropDuplicates(["matchid", "participantid"])
    clean = distinct_frames(frames, *COUNTERS).join(teams, ["matchid", "participantid"])
    per_team = clean.groupBy("matchid", "timestamp", "teamid").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    # Opening and closing times come from every frame row, with or without a team.
    times = frames.select("matchid", "timestamp").distinct()
    pairs = interval_join(times.withColumnRenamed("timestamp", "frame_time"),
                          segments.select(*SEGMENT_KEY, "start_time", "end_time"), time_col="frame_time", bucket_ms=bucket_ms)
    bounds = pairs.groupBy(*SEGMENT_KEY).agg(F.min("frame_time").alias("opening_time"), F.max("frame_time").alias("closing_time"))
    match_teams = teams.select("matchid", "teamid").distinct()
    grid = bounds.join(match_teams, "matchid")
    opening = per_team.select("matchid", "teamid", F.col("timestamp").alias("opening_time"), *[F.col(c).alias(f"o_{c}") for c in COUNTERS])
    closing = per_team.select("matchid", "teamid", F.col("timestamp").alias("closing_time"), *[F.col(c).alias(f"c_{c}") for c in COUNTERS])
    out = grid.join(opening, ["matchid", "teamid", "opening_time"], "left").join(closing, ["matchid", "teamid", "closing_time"], "left")
    return out.select(
        *SEGMENT_KEY, "teamid",
        *[(F.coalesce(F.col(f"c_{c}"), F.lit(0)) - F.coalesce(F.col(f"o_{c}"), F.lit(0))).cast("long").alias(c) for c in COUNTERS],
    )


def fight_participation(events: DataFrame, assists: DataFrame, fights: DataFrame) -> DataFrame:
    """Kills, assist credits and distinct players involved in each fight window.

    Players are the non-zero killers and victims of the member kills and their
    credited assistants.  Fights without member kills get zeros.  A player is
    involved if their own running total rises inside the window, so a fight
    costs one row per player of its match, not one per kill.  ``fights`` should
    be a stored table: it is read several times.
    """
    kills = events_of_type(events, ["CHAMPION_KILL"], "matchid", "timestamp", "killerid", "victimid")
    credits = assists.select("eventid", "assistingparticipantid").distinct()

    def involved(rows: DataFrame, player: str, kill: int, credit: int) -> DataFrame:
        return rows.select("matchid", "timestamp", F.col(player).alias("player"), F.lit(kill).alias("champion_kills"), F.lit(credit).alias("assist_credits"))

    roles = materialize(
        involved(kills, "killerid", 1, 0)
        .unionByName(involved(kills, "victimid", 0, 0))
        .unionByName(involved(kills.join(credits, "eventid"), "assistingparticipantid", 0, 1)),
        "fight_roles",
    )
    windows = fights.select(*SEGMENT_KEY, "start_time", "end_time")
    counts = window_totals(roles, windows, ["champion_kills", "assist_credits"])
    players = roles.filter("player != 0").withColumn("times", F.lit(1))
    candidates = windows.join(players.select("matchid", "player").distinct(), "matchid")
    present = window_totals(players, candidates, ["times"], keys=["matchid", "player"])
    participants = present.groupBy(*SEGMENT_KEY).agg(F.count_if(F.col("times") > 0).alias("participants"))
    return counts.join(participants, SEGMENT_KEY, "left").select(
        *SEGMENT_KEY, "champion_kills", "assist_credits", F.coalesce("participants", F.lit(0)).cast("long").alias("participants")
    )
