"""Exploration and data-quality jobs.

Jobs that inspect one match or one event pick it from the data with a fixed
rule (for example the match with the most events), so they always run on
real keys and exercise the largest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchscope.operators import explore, matches, quality
from matchscope.plans.segmentation import largest_match
from matchscope.session import run_dir
from matchscope.sources import read_table, write_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def event_profile(spark: SparkSession, root: str) -> DataFrame:
    return explore.event_profile(_t(spark, root, "game_events"))


def match_timeline(spark: SparkSession, root: str, matchid: int | None = None) -> DataFrame:
    """Timeline of the given match, or of the largest one."""
    events = _t(spark, root, "game_events")
    return explore.match_timeline(events, largest_match(events) if matchid is None else matchid)


def participant_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of the participant with the most of them (smallest match and participant on ties)."""
    frames = _t(spark, root, "participant_frames")
    sizes = frames.groupBy("matchid", "participantid").count()
    most = sizes.orderBy(F.desc("count"), "matchid", "participantid").first()
    return explore.participant_timeline(frames, *(most[:2] if most else (0, 0)))


def objective_timing(spark: SparkSession, root: str) -> DataFrame:
    return explore.objective_timing(_t(spark, root, "game_events"))


def match_event_volume(spark: SparkSession, root: str) -> DataFrame:
    return explore.match_event_volume(_t(spark, root, "game_events"))


def event_minute_histogram(spark: SparkSession, root: str) -> DataFrame:
    return explore.event_minute_histogram(_t(spark, root, "game_events"))


def match_objective_timeline(spark: SparkSession, root: str) -> DataFrame:
    return explore.match_objective_timeline(_t(spark, root, "game_events"))


def most_assisted_event(assists: DataFrame) -> int | None:
    """The event credited to the most distinct assistants (smallest id on ties)."""
    per_event = assists.select("eventid", "assistingparticipantid").distinct().groupBy("eventid").count()
    row = per_event.orderBy(F.desc("count"), F.asc("eventid")).select("eventid").first()
    return None if row is None else row[0]


def event_lookup(spark: SparkSession, root: str) -> DataFrame:
    events, assists = _t(spark, root, "game_events"), _t(spark, root, "event_assists")
    return explore.event_lookup(events, assists, most_assisted_event(assists))


def team_gold_timeline(spark: SparkSession, root: str) -> DataFrame:
    return explore.team_gold_timeline(_t(spark, root, "participant_frames"), _t(spark, root, "participants"))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return explore.table_preview(_t(spark, root, "game_events"), 1000)


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_report(_t(spark, root, "game_events"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    latest = matches.latest_matches(_t(spark, root, "matches"))
    return quality.late_event_report(_t(spark, root, "game_events"), latest)


def frame_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.frame_gap_report(_t(spark, root, "participant_frames"))


def position_parse(spark: SparkSession, root: str) -> DataFrame:
    return quality.position_parse(_t(spark, root, "game_events"))


def hot_match_detection(spark: SparkSession, root: str) -> DataFrame:
    return quality.hot_match_detection(_t(spark, root, "game_events"))


def approx_event_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_event_profile(_t(spark, root, "game_events"))


def valid_matches(spark: SparkSession, root: str) -> DataFrame:
    return matches.valid_matches(_t(spark, root, "matches"))


def participant_stats_expand(spark: SparkSession, root: str) -> DataFrame:
    """The expanded records; how many are invalid is stored beside them as ``report``."""
    out, counted = run_dir(spark, "participant_stats"), Observation()
    write_table(matches.participant_stats_expand(_t(spark, root, "participants"), observation=counted), f"{out}/stats")
    write_table(spark.createDataFrame([counted.get]), f"{out}/report")
    return spark.read.parquet(f"{out}/stats")
