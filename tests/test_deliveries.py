"""Streams over files in any order and layout, and reports on small hand-made tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchscope.operators import archetypes, explore, features, ingest, quality, sequences
from matchscope.operators.events import spread_events
from matchscope.plans import streams
from matchscope.schemas import GAME_EVENTS, PARTICIPANT_FRAMES
from matchscope.streaming import jobs


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return spark.read.schema(GAME_EVENTS).parquet(os.path.join(data_dir, "sf0.001", "game_events.parquet")).cache()


def test_late_first_deliveries_are_kept(spark, events, scratch):
    """The newest delivery first, as a folder of files and as files of their own."""
    want = events.select("eventid").distinct().count()
    newest_first = events.orderBy(F.desc("ingest_time"))
    newest_first.coalesce(1).write.option("maxRecordsPerFile", 1 + events.count() // 3).parquet(f"{scratch}/folder/game_events.parquet")
    os.makedirs(f"{scratch}/files")
    for i, name in enumerate(sorted(n for n in os.listdir(f"{scratch}/folder/game_events.parquet") if n.endswith(".parquet"))):
        os.link(f"{scratch}/folder/game_events.parquet/{name}", f"{scratch}/files/game_events_{i}.parquet")
    for layout in ("folder", "files"):
        stored = streams.stream_event_dedup(spark, f"{scratch}/{layout}")
        assert (stored.count(), stored.select("eventid").distinct().count()) == (want, want)


def test_stopped_stream_resumes(spark, events, scratch):
    for part in (0, 1, 1):  # the second part arrives later, the third run finds nothing new
        events.where(F.col("eventid") % 2 <= part).coalesce(1).write.mode("append" if part == 0 else "ignore").parquet(f"{scratch}/in/{part}")
        jobs.dedup_events(spark, jobs.file_stream(spark, f"{scratch}/in/*", GAME_EVENTS), f"{scratch}/out", f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == events.select("eventid").distinct().count()


@pytest.mark.parametrize("job", [streams.stream_event_dedup, streams.stream_fight_segments, streams.stream_segment_features, streams.stream_live_kill_counts, streams.stream_match_upsert])
def test_many_small_files_share_a_batch(spark, data_dir, scratch, job):
    for table in ("game_events", "participant_frames", "matches"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.repartition(5).write.parquet(f"{scratch}/in/{table}.parquet")
    assert job(spark, f"{scratch}/in", f"{scratch}/state").count() > 0
    commits = [name for folder, _, names in os.walk(f"{scratch}/state/checkpoint") if folder.endswith("/commits") for name in names if name.isdigit()]
    assert set(commits) == {"0"}


def test_fight_batches_hold_only_kills(spark, events, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(jobs, "_each_batch", lambda stream, update, checkpoint: held.append(stream))
    jobs.fight_segment_stream(spark, events, f"{scratch}/kills", f"{scratch}/fights", f"{scratch}/checkpoint")
    assert held[0].columns == jobs.EVENT_COLUMNS
    assert held[0].count() == events.where("eventtype = 'CHAMPION_KILL'").count() < events.count()


def test_kill_count_batches_hold_only_kills(spark, events, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(jobs, "_each_batch", lambda stream, update, checkpoint: held.append(stream))
    jobs.live_kills(spark, events, None, f"{scratch}/kills", f"{scratch}/counts", f"{scratch}/checkpoint")
    assert held[0].columns == jobs.KILLS.fieldNames()
    assert held[0].count() == events.where("eventtype = 'CHAMPION_KILL'").count() < events.count()


def test_feature_batches_hold_only_the_columns_in_use(spark, events, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(jobs, "_each_batch", lambda stream, update, checkpoint: held.append(stream))
    frames = spark.createDataFrame([], PARTICIPANT_FRAMES)
    jobs.feature_streams(spark, events, frames, {}, f"{scratch}/checkpoint")
    assert [stream.columns for stream in held] == [jobs.FRAME_COLUMNS, jobs.EVENT_COLUMNS]
    assert held[1].count() == events.count()


def test_arrived_events_are_stored_once(spark, events, scratch):
    for part in (0, 1):
        affected = jobs.store_arrivals(events.where(f"eventid % 2 = {part}"), f"{scratch}/events")
        assert {r[0] for r in affected.collect()} == {r[0] for r in events.where(f"eventid % 2 = {part}").select("matchid").distinct().collect()}
    assert spark.read.parquet(f"{scratch}/events").count() == events.count()
    match = affected.orderBy("matchid").limit(1)
    found = jobs.read_arrivals(spark, f"{scratch}/events", GAME_EVENTS, match)
    assert found.count() == events.join(match, "matchid").count() > 0


def test_flags_are_hashed_not_sorted(events, capsys):
    features.event_flags(events).explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_copies_meet_in_partitions_of_bounded_size(events):
    spread = spread_events(events, "matchid", most_rows=1_000).withColumn("part", F.spark_partition_id())
    assert spread.groupBy("part").count().agg(F.max("count")).first()[0] < 2_000
    assert spread.groupBy("eventid").agg(F.count_distinct("part").alias("parts")).where("parts > 1").isEmpty()


@pytest.mark.parametrize("operator", [ingest.clean_events, explore.event_minute_histogram, quality.hot_match_detection])
def test_events_are_spread_before_copies_are_removed(events, capsys, operator):
    operator(events).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_kills_are_late_by_the_latest_match_version(spark):
    kills = spark.sql("SELECT 1L eventid, 7L matchid, 61000L timestamp, TIMESTAMP'2018-01-01 00:10:00' ingest_time UNION ALL SELECT 2L, 7L, 0L, TIMESTAMP'2018-01-01 00:15:01' UNION ALL SELECT 3L, 8L, 0L, TIMESTAMP'2018-01-01'")
    latest = spark.sql("SELECT 7L matchid, TIMESTAMP'2018-01-01' matchcreation")
    assert sorted(map(tuple, jobs.kill_count_table(kills, latest).collect())) == [(7, 0, 0, 1), (7, 1, 1, 0)]


def test_sweeps_without_kills_have_all_rows(spark, events):
    none = events.where("eventtype = 'WARD_KILL'")
    assert sorted(map(tuple, sequences.fight_threshold_sweep(none).collect())) == [(15_000, 0), (30_000, 0), (60_000, 0)]
    assert sequences.fight_grid_sweep(none).where("fights = 0").count() == 9


def test_event_profile_and_hot_matches_within_bounds(events):
    exact = {r[0]: r[1:] for r in events.groupBy("eventtype").agg(F.count_distinct("eventid"), F.count_distinct("matchid")).collect()}
    found = {r[0]: r[1:] for r in quality.approx_event_profile(events, few_rows=500).collect()}
    assert found.keys() == exact.keys()
    for kind, (n_events, n_matches) in exact.items():
        assert found[kind][1] == n_matches
        assert abs(found[kind][0] - n_events) <= (0.05 * n_events if n_events >= 100 else 0)
    total = events.select("eventid").distinct().count()
    shares = {r[0]: r[1] / total for r in events.groupBy("matchid").agg(F.count_distinct("eventid")).collect()}
    hot = {r["matchid"]: r["approx_share"] for r in quality.hot_match_detection(events).collect()}
    assert {m for m, s in shares.items() if s >= 0.02} <= hot.keys() <= {m for m, s in shares.items() if s >= 0.01}
    assert all(abs(hot[m] - shares[m]) < 0.005 for m in hot)


def test_hull_of_a_grid(spark):
    points = spark.range(400).selectExpr("id % 20 AS totalgold", "id div 20 AS champion_kills").repartition(5)
    found = {tuple(r) for r in archetypes.convex_hull(points).collect()}
    assert found == {(0, 0), (0, 19), (19, 0), (19, 19)}
