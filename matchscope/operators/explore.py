"""Exploration: profiles, timelines, volumes and lookups over events and frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.operators.events import distinct_events, distinct_frames, spread_events
from matchscope.session import materialize

CATEGORIES = ["eventtype", "ascendedtype", "buildingtype", "lanetype", "leveluptype", "monstertype", "towertype", "wardtype"]


def event_profile(events: DataFrame, matchid: int | None = None) -> DataFrame:
    """Count, first and last time for each combination of the eight category columns.

    Nulls are a category value of their own; rows are ordered by the eight
    columns in code-point order with nulls last.
    """
    if matchid is not None:
        events = events.filter(F.col("matchid") == F.lit(matchid))
    ev = distinct_events(events, "timestamp", *CATEGORIES)
    prof = ev.groupBy(*CATEGORIES).agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    return prof.orderBy(*[F.asc_nulls_last(c) for c in CATEGORIES])


def match_timeline(events: DataFrame, matchid: int) -> DataFrame:
    """All distinct events of one match ordered by time, then id.

    The sort is a distributed range sort, so even a match holding a large
    share of the table is spread over many tasks.
    """
    one = distinct_events(events.filter(F.col("matchid") == F.lit(matchid)))
    return one.select(*events.columns).orderBy("timestamp", "eventid")


def participant_timeline(frames: DataFrame, matchid: int, participantid: int, n: int = 1000) -> DataFrame:
    """One participant's distinct snapshots in a match, newest first, first ``n``."""
    rows = frames.filter((F.col("matchid") == F.lit(matchid)) & (F.col("participantid") == F.lit(participantid)))
    return distinct_frames(rows).select(*frames.columns).orderBy(F.desc("timestamp")).limit(n)


def objective_timing(events: DataFrame) -> DataFrame:
    """Mean game time at which each tower type is destroyed, earliest first."""
    towers = distinct_events(
        events.filter((F.col("eventtype") == "BUILDING_KILL") & (F.col("buildingtype") == "TOWER_BUILDING")),
        "eventtype", "towertype", "timestamp",
    )
    return (
        towers.groupBy("eventtype", "towertype")
        .agg(F.avg("timestamp").alias("avg_time"), F.count(F.lit(1)).alias("kills"))
        .orderBy("avg_time")
    )


def events_per_match(events: DataFrame) -> DataFrame:
    """Distinct events per match (partially aggregated, so a hot match costs nothing extra)."""
    return events.select("matchid", "eventid").distinct().groupBy("matchid").agg(F.count(F.lit(1)).alias("events"))


def match_event_volume(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` matches with the most distinct events, with their share of all events."""
    per_match = materialize(events_per_match(events), "match_volumes")
    # One number: the total is aggregated on the executors and only the scalar
    # reaches the driver.
    total = per_match.agg(F.sum("events")).first()[0] or 0
    top = per_match.orderBy(F.desc("events"), F.asc("matchid")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("matchid"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "matchid", "events",
        (F.col("events") / F.lit(float(total) if total else None).cast("double")).alias("share"),
    )


def event_minute_histogram(events: DataFrame) -> DataFrame:
    """Distinct events and matches of each type per game minute."""
    ev = distinct_events(spread_events(events, "matchid", "eventtype", "timestamp"))
    ev = ev.withColumn("minute", F.floor(F.col("timestamp") / F.lit(60000)).cast("long"))
    return ev.groupBy("eventtype", "minute").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("matchid").alias("matches")
    )


def match_objective_timeline(events: DataFrame) -> DataFrame:
    """Per match, the game time of the first kill, tower, inhibitor, dragon, baron and herald."""
    et, bt, mt = F.col("eventtype"), F.col("buildingtype"), F.col("monstertype")
    firsts = {
        "first_kill_ms": et == "CHAMPION_KILL",
        "first_tower_ms": (et == "BUILDING_KILL") & (bt == "TOWER_BUILDING"),
        "first_inhibitor_ms": (et == "BUILDING_KILL") & (bt == "INHIBITOR_BUILDING"),
        "first_dragon_ms": (et == "ELITE_MONSTER_KILL") & (mt == "DRAGON"),
        "first_baron_ms": (et == "ELITE_MONSTER_KILL") & (mt == "BARON_NASHOR"),
        "first_herald_ms": (et == "ELITE_MONSTER_KILL") & (mt == "RIFTHERALD"),
    }
    return events.groupBy("matchid").agg(
        *[F.min(F.when(cond, F.col("timestamp"))).alias(name) for name, cond in firsts.items()]
    )


def event_lookup(events: DataFrame, assists: DataFrame, eventid: int) -> DataFrame:
    """One event with the ids of the players credited with assisting it (ascending)."""
    one = distinct_events(events.filter(F.col("eventid") == F.lit(eventid)))
    helpers = (
        assists.filter(F.col("eventid") == F.lit(eventid))
        .groupBy("eventid")
        .agg(F.array_sort(F.collect_set("assistingparticipantid")).alias("assistants"))
    )
    out = one.join(helpers, "eventid", "left")
    return out.select(*events.columns, F.coalesce(F.col("assistants"), F.array().cast("array<bigint>")).alias("assistants"))


def team_gold_timeline(frames: DataFrame, participants: DataFrame) -> DataFrame:
    """Per match and frame time: each team's gold and experience and team 100's gold lead."""
    teams = participants.select("matchid", "participantid", "teamid").dropDuplicates(["matchid", "participantid"])
    rows = distinct_frames(frames, "totalgold", "xp").join(teams, ["matchid", "participantid"])

    def team_sum(col: str, team: int):
        return F.coalesce(F.sum(F.when(F.col("teamid") == team, F.col(col))), F.lit(0)).cast("long")

    out = rows.groupBy("matchid", "timestamp").agg(
        team_sum("totalgold", 100).alias("gold_100"), team_sum("totalgold", 200).alias("gold_200"),
        team_sum("xp", 100).alias("xp_100"), team_sum("xp", 200).alias("xp_200"),
    )
    return out.withColumn("gold_lead", F.col("gold_100") - F.col("gold_200"))


def table_preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` rows of a table (all rows when it has fewer)."""
    return df.limit(n)

