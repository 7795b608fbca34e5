"""Segmentation and window-feature jobs.

Jobs that take ``tables``, a database of the catalog, use the segments and features that
earlier jobs left there and store those that are missing.  ``segment_windows``
and ``segment_features`` always compute theirs anew and replace them.  Without
it, each call builds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.functions import rounded_minutes
from matchscope.operators import features as feat
from matchscope.operators import intervals, sequences
from matchscope.schemas import SEGMENT_KEY
from matchscope.session import materialize
from matchscope.sources import read_table
from matchscope.sources.store import kept_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_events")


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "participant_frames")


def stored_segments(spark: SparkSession, root: str, tables: str | None = None, refresh: bool = False) -> DataFrame:
    """The stored segment windows."""
    return kept_table(spark, tables, "segments", lambda: intervals.segment_windows(_events(spark, root)), refresh)


def stored_features(spark: SparkSession, root: str, tables: str | None = None, refresh: bool = False) -> DataFrame:
    """The stored feature table, built from the stored segments."""

    def build() -> DataFrame:
        return feat.segment_features(_events(spark, root), _frames(spark, root), stored_segments(spark, root, tables))

    return kept_table(spark, tables, "features", build, refresh)


def objective_segments(spark: SparkSession, root: str) -> DataFrame:
    return intervals.objective_segments(_events(spark, root))


def fight_segments(spark: SparkSession, root: str) -> DataFrame:
    return sequences.fight_segments(_events(spark, root))


def fight_segments_all(spark: SparkSession, root: str) -> DataFrame:
    return sequences.fight_segments(_events(spark, root), keep_first=True)


def segment_windows(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return stored_segments(spark, root, tables, refresh=True)


def event_steps(spark: SparkSession, root: str) -> DataFrame:
    return sequences.kill_steps(_events(spark, root)).select(
        "matchid", "eventid", "kill_number", "timestamp", "gap_ms", "distance"
    )


def fight_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return sequences.fight_threshold_sweep(_events(spark, root))


def fight_grid_sweep(spark: SparkSession, root: str) -> DataFrame:
    return sequences.fight_grid_sweep(_events(spark, root))


def objective_champion_kills(spark: SparkSession, root: str) -> DataFrame:
    """Champion kills within the window of each first objective (0 when none)."""
    events = _events(spark, root)
    objectives = materialize(intervals.objective_segments(events), "objective_segments")
    return feat.window_event_counts(events, objectives, ["CHAMPION_KILL"]).select(*SEGMENT_KEY, "start_time", "end_time", "champion_kills")


def closing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return feat.snapshot(_frames(spark, root), intervals.segment_windows(_events(spark, root)), "closing")


def opening_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return feat.snapshot(_frames(spark, root), intervals.segment_windows(_events(spark, root)), "opening")


def snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    return feat.snapshot_deltas(_frames(spark, root), intervals.segment_windows(_events(spark, root)))


def building_kill_counts(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return feat.type_counts(_events(spark, root), stored_segments(spark, root, tables), "BUILDING_KILL")


def champion_kill_counts(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return feat.type_counts(_events(spark, root), stored_segments(spark, root, tables), "CHAMPION_KILL")


def monster_kill_counts(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return feat.type_counts(_events(spark, root), stored_segments(spark, root, tables), "ELITE_MONSTER_KILL")


def item_purchase_counts(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return feat.type_counts(_events(spark, root), stored_segments(spark, root, tables), "ITEM_PURCHASED")


def segment_features(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Flagship: the stored feature table, one row per segment of every match."""
    return stored_features(spark, root, tables, refresh=True)


def team_snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root)
    return feat.team_snapshot_deltas(_frames(spark, root), read_table(spark, root, "participants"), intervals.segment_windows(events))


def fight_participation(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root)
    return feat.fight_participation(events, read_table(spark, root, "event_assists"), materialize(sequences.fight_segments(events), "fight_segments"))


def segment_label_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest segment label (objective labels sort before fight labels)."""
    segs = intervals.segment_windows(_events(spark, root))
    return segs.agg(F.min("segment").alias("first_label"), F.max("segment").alias("last_label"))


def largest_match(events: DataFrame) -> int | None:
    """The match with the most distinct events (smallest id on ties)."""
    per_match = events.select("matchid", "eventid").distinct().groupBy("matchid").count()
    row = per_match.orderBy(F.desc("count"), F.asc("matchid")).select("matchid").first()
    return None if row is None else row[0]


def segment_timeline_of(segments: DataFrame, matchid: int, n: int = 1000) -> DataFrame:
    """One match's segments by start time, with the start rounded to the nearest minute."""
    return (
        segments.filter(F.col("matchid") == F.lit(matchid))
        .select(*SEGMENT_KEY, "start_time", "end_time", rounded_minutes(F.col("start_time")).alias("start_min"))
        .orderBy("start_time", "segment", "anchor_eventid")
        .limit(n)
    )


def segment_timeline(spark: SparkSession, root: str, matchid: int | None = None) -> DataFrame:
    """Timeline of the given match, or of the largest one."""
    events = _events(spark, root)
    matchid = largest_match(events) if matchid is None else matchid
    return segment_timeline_of(intervals.segment_windows(events.filter(F.col("matchid") == F.lit(matchid))), matchid)


def match_segment_summary(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Per match: objective and fight segment counts and champion-kill intensity."""
    table = stored_features(spark, root, tables)
    is_fight = F.startswith(F.col("segment"), F.lit(sequences.FIGHT_LABEL))
    return table.groupBy("matchid").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(~is_fight).alias("objective_segments"),
        F.count_if(is_fight).alias("fight_segments"),
        F.avg("champion_kills").alias("mean_champion_kills"),
        F.max("champion_kills").alias("max_champion_kills"),
    )
