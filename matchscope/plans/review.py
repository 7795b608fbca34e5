"""Jobs for those who review play, its data and the model's inputs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchscope.operators import activity, archetypes, changes, fights, incidents, intervals, matches, quality, sequences, teams
from matchscope.operators import features as feat
from matchscope.plans.modelling import stored_matrix
from matchscope.plans.segmentation import stored_features, stored_segments
from matchscope.schemas import FEATURES
from matchscope.session import materialize
from matchscope.sources import read_table
from matchscope.sources.store import save_named


# Even play below and far above the average in every feature, as archetypes where none are given.
LOW_AND_HIGH = [[-1.0] * len(FEATURES), [3.0] * len(FEATURES)]


def fight_duration_profile(spark: SparkSession, root: str, max_gap_ms: int = 60_000, max_distance: float = 5_000) -> DataFrame:
    return sequences.fight_duration_profile(read_table(spark, root, "game_events"), max_gap_ms, max_distance)


def fight_split_report(spark: SparkSession, root: str, max_gap_ms: int = 60_000, max_distance: float = 5_000) -> DataFrame:
    """Fights that the windows miss or cut because of kills elsewhere on the map."""
    return fights.fight_split_report(read_table(spark, root, "game_events"), max_gap_ms, max_distance)


def snapshot_coverage_audit(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    return quality.snapshot_coverage_audit(read_table(spark, root, "participant_frames"), stored_segments(spark, root, tables))


def team_objective_summary(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_objective_summary(*(read_table(spark, root, name) for name in ("game_events", "participants", "teams")))


def player_growth_outliers(spark: SparkSession, root: str) -> DataFrame:
    frames, participants, versions = (read_table(spark, root, name) for name in ("participant_frames", "participants", "matches"))
    return teams.player_growth_outliers(frames, participants, matches.valid_matches(versions))


def segment_feature_drift(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    matrix = archetypes.model_matrix(stored_features(spark, root, tables))
    return changes.segment_feature_drift(matrix, matches.latest_matches(read_table(spark, root, "matches")))


def feature_table_refresh(spark: SparkSession, root: str, table: str = "refreshed_segment_features", allowed_lag_seconds: int = 3600) -> DataFrame:
    """Store the features of all events as the catalog table ``table`` and report how late events changed it.

    The table first holds the features without the events that arrived more
    than ``allowed_lag_seconds`` late, as an earlier run would have left it.
    Only matches with late events are then computed anew.
    """
    events, frames = read_table(spark, root, "game_events"), read_table(spark, root, "participant_frames")
    marked = changes.late_events(events, matches.latest_matches(read_table(spark, root, "matches")), allowed_lag_seconds)
    marked = materialize(marked.select(*events.columns, "late"), "marked_events")

    def features(some: DataFrame, their_frames: DataFrame) -> DataFrame:
        return feat.segment_features(some, their_frames, materialize(intervals.segment_windows(some), "segments"))

    old = save_named(features(marked.filter("not late").drop("late"), frames), table)
    touched = materialize(marked.filter("late").select("matchid").distinct(), "late_matches")
    again = features(marked.drop("late").join(touched, "matchid", "left_semi"), frames.join(touched, "matchid", "left_semi"))
    again = materialize(again, "late_features")
    report = materialize(changes.changed_rows(old.join(touched, "matchid", "left_semi"), again), "feature_changes")
    save_named(materialize(old.join(touched, "matchid", "left_anti").unionByName(again), "features"), table)
    return report


def match_review(spark: SparkSession, root: str, matchid: int = 2_999_000_017, tables: str | None = None) -> DataFrame:
    """One match, by default the marathon on the practice server."""
    features = stored_features(spark, root, tables)
    matrix = archetypes.model_matrix(features)
    return incidents.match_review(features, matrix, archetypes.collect_moments(archetypes.feature_moments(matrix)), matchid)


def longest_idle_spells(spark: SparkSession, root: str) -> DataFrame:
    tables = ("game_events", "event_assists", "participant_frames", "participants")
    return activity.longest_idle_spells(*(read_table(spark, root, name) for name in tables))


def lost_gold_leads(spark: SparkSession, root: str) -> DataFrame:
    frames, participants, sides, versions = (read_table(spark, root, name) for name in ("participant_frames", "participants", "teams", "matches"))
    return activity.lost_gold_leads(frames, participants, sides, matches.valid_matches(versions))


def anomaly_incidents(spark: SparkSession, root: str, profiles: list[list[float]] = LOW_AND_HIGH, share: float = 0.01, tables: str | None = None) -> DataFrame:
    """Moments that the archetypes ``profiles`` explain worst; ``share`` bounds how many segments are anomalous."""
    scored = archetypes.score_rows(stored_matrix(spark, root, tables), profiles)
    return incidents.anomaly_incidents(scored, stored_segments(spark, root, tables), share)


def archetype_phases(spark: SparkSession, root: str, profiles: list[list[float]] = LOW_AND_HIGH, tables: str | None = None) -> DataFrame:
    scored = archetypes.score_rows(stored_matrix(spark, root, tables), profiles)
    return incidents.archetype_phases(scored, stored_features(spark, root, tables))
