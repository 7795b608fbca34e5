"""Every job with a plain-SQL statement of its result equals that SQL run by DuckDB.

The SQL restates each result with ordinary per-match window functions and
joins on the raw tables; the Spark jobs compute the same rows with chunked
sequences and bucketed interval joins.  Both run over the whole tables of the
smallest scale and of the ``odd`` copy, which carries nulls, exact copies and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from matchscope.plans import exchange as xc
from matchscope.plans import exploration as ex
from matchscope.plans import exploration_sql as ex_sql
from matchscope.plans import ingest as ing
from matchscope.plans import modelling as mdl
from matchscope.plans import review, review_sql
from matchscope.plans import segmentation as seg
from matchscope.plans import segmentation_sql as seg_sql
from matchscope.plans import streams as st
from tests.oracle import assert_same

CASES = [
    (seg.objective_segments, seg_sql.OBJECTIVE_SEGMENTS),
    (seg.fight_segments, seg_sql.FIGHT_SEGMENTS),
    (seg.fight_segments_all, seg_sql.FIGHT_SEGMENTS_ALL),
    (seg.segment_windows, seg_sql.SEGMENT_WINDOWS),
    (seg.event_steps, seg_sql.EVENT_STEPS),
    (seg.fight_threshold_sweep, seg_sql.FIGHT_THRESHOLD_SWEEP),
    (seg.fight_grid_sweep, seg_sql.FIGHT_GRID_SWEEP),
    (seg.objective_champion_kills, seg_sql.OBJECTIVE_CHAMPION_KILLS),
    (seg.closing_snapshot, seg_sql.CLOSING_SNAPSHOT),
    (seg.opening_snapshot, seg_sql.OPENING_SNAPSHOT),
    (seg.snapshot_deltas, seg_sql.SNAPSHOT_DELTAS),
    (seg.building_kill_counts, seg_sql.BUILDING_KILL_COUNTS),
    (seg.champion_kill_counts, seg_sql.CHAMPION_KILL_COUNTS),
    (seg.monster_kill_counts, seg_sql.MONSTER_KILL_COUNTS),
    (seg.item_purchase_counts, seg_sql.ITEM_PURCHASE_COUNTS),
    (seg.segment_features, seg_sql.SEGMENT_FEATURES),
    (seg.segment_label_bounds, seg_sql.SEGMENT_LABEL_BOUNDS),
    (seg.segment_timeline, seg_sql.SEGMENT_TIMELINE),
    (seg.match_segment_summary, seg_sql.MATCH_SEGMENT_SUMMARY),
    (seg.team_snapshot_deltas, seg_sql.TEAM_SNAPSHOT_DELTAS),
    (seg.fight_participation, seg_sql.FIGHT_PARTICIPATION),
    (ex.event_profile, ex_sql.EVENT_PROFILE),
    (ex.match_timeline, ex_sql.MATCH_TIMELINE),
    (ex.participant_timeline, ex_sql.PARTICIPANT_TIMELINE),
    (ex.objective_timing, ex_sql.OBJECTIVE_TIMING),
    (ex.match_event_volume, ex_sql.MATCH_EVENT_VOLUME),
    (ex.event_minute_histogram, ex_sql.EVENT_MINUTE_HISTOGRAM),
    (ex.match_objective_timeline, ex_sql.MATCH_OBJECTIVE_TIMELINE),
    (ex.event_lookup, ex_sql.EVENT_LOOKUP),
    (ex.team_gold_timeline, ex_sql.TEAM_GOLD_TIMELINE),
    (ex.duplicate_event_report, ex_sql.DUPLICATE_EVENT_REPORT),
    (ex.late_event_report, ex_sql.LATE_EVENT_REPORT),
    (ex.frame_gap_report, ex_sql.FRAME_GAP_REPORT),
    (ex.position_parse, ex_sql.POSITION_PARSE),
    (ex.valid_matches, ex_sql.VALID_MATCHES),
    (ex.participant_stats_expand, ex_sql.PARTICIPANT_STATS_EXPAND),
    (ing.event_ingest, ex_sql.EVENT_INGEST),
    (ing.frame_ingest, ex_sql.FRAME_INGEST),
    (ing.match_versions_upsert, ex_sql.MATCH_VERSIONS_UPSERT),
    (xc.feature_csv_export, seg_sql.FEATURE_CSV_EXPORT),
    (xc.feature_csv_load, seg_sql.FEATURE_CSV_LOAD),
    (xc.valid_match_segment_features, ex_sql.VALID_MATCH_SEGMENT_FEATURES),
    (mdl.feature_moments, seg_sql.FEATURE_MOMENTS),
    (mdl.standardize_features, seg_sql.STANDARDIZE_FEATURES),
    (review.fight_duration_profile, review_sql.FIGHT_DURATION_PROFILE),
    (review.fight_split_report, review_sql.FIGHT_SPLIT_REPORT),
    (review.snapshot_coverage_audit, review_sql.SNAPSHOT_COVERAGE_AUDIT),
    (review.team_objective_summary, review_sql.TEAM_OBJECTIVE_SUMMARY),
    (review.player_growth_outliers, review_sql.PLAYER_GROWTH_OUTLIERS),
    (review.segment_feature_drift, review_sql.SEGMENT_FEATURE_DRIFT),
    (review.match_review, review_sql.MATCH_REVIEW),
    (review.longest_idle_spells, review_sql.LONGEST_IDLE_SPELLS),
    (review.lost_gold_leads, review_sql.LOST_GOLD_LEADS),
    (st.stream_event_dedup, ex_sql.STREAM_EVENT_DEDUP),
    (st.stream_match_upsert, ex_sql.MATCH_VERSIONS_UPSERT),
    (st.stream_live_kill_counts, ex_sql.STREAM_LIVE_KILL_COUNTS),
    (st.stream_fight_segments, seg_sql.FIGHT_SEGMENTS),
    (st.stream_segment_features, seg_sql.SEGMENT_FEATURES),
    (st.segment_features_incremental, seg_sql.SEGMENT_FEATURES),
]

# The odd copy exercises nulls, copies and repeated keys; more folders (such as
# sf0.01) can be added with MATCHSCOPE_SQL_FOLDERS="odd,sf0.01".
FOLDERS = os.environ.get("MATCHSCOPE_SQL_FOLDERS", "odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), sql, root)
