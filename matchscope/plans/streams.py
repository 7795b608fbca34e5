"""Streaming and incremental jobs over the delivered files.

Each job streams the table's file(s) under ``root`` in arrival order, processes
all available input and returns the stored result.  ``state`` is a lasting
folder for its tables and checkpoint: the next call with it takes up only new
files.  Without it each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchscope.operators import matches
from matchscope.plans.ingest import published_matches
from matchscope.schemas import GAME_EVENTS, MATCHES, PARTICIPANT_FRAMES
from matchscope.session import run_dir
from matchscope.sources import read_table, write_table
from matchscope.sources.store import read_store
from matchscope.streaming import jobs


# Bytes of files that one batch takes up.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, root: str, name: str, schema, max_bytes: int | None = BATCH_BYTES) -> DataFrame:
    return jobs.file_stream(spark, f"{root.rstrip('/')}/{name}*.parquet", schema, max_bytes)


def stream_event_dedup(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out = state or run_dir(spark, "stream_event_dedup")
    jobs.dedup_events(spark, _stream(spark, root, "game_events", GAME_EVENTS), f"{out}/events", f"{out}/checkpoint")
    return spark.read.schema(GAME_EVENTS).parquet(f"{out}/events")


def stream_match_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out = state or run_dir(spark, "stream_match_upsert")
    jobs.upsert_match_stream(spark, _stream(spark, root, "matches", MATCHES), f"{out}/state", f"{out}/checkpoint")
    latest, conflicts = published_matches(spark, f"{out}/state")
    write_table(conflicts, f"{out}/conflicts")
    return latest


def stream_live_kill_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Kill counts of all matches by their latest versions; ``state/counts`` follows every batch while the stream runs."""
    out = state or run_dir(spark, "stream_live_kill_counts")
    latest = matches.latest_matches(read_table(spark, root, "matches"))
    jobs.live_kills(spark, _stream(spark, root, "game_events", GAME_EVENTS), latest, f"{out}/kills", f"{out}/counts", f"{out}/checkpoint")
    return jobs.kill_count_table(read_store(spark, f"{out}/kills", jobs.KILLS), latest)


def stream_fight_segments(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out = state or run_dir(spark, "stream_fight_segments")
    jobs.fight_segment_stream(spark, _stream(spark, root, "game_events", GAME_EVENTS),
                              f"{out}/kills", f"{out}/fights", f"{out}/checkpoint")
    return jobs.stored_fights(spark, f"{out}/fights")


def _feature_tables(out: str) -> dict:
    return {"events": f"{out}/events", "frames": f"{out}/frames", "features": f"{out}/features"}


def stream_segment_features(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    out = state or run_dir(spark, "stream_segment_features")
    tables = _feature_tables(out)
    jobs.feature_streams(spark, _stream(spark, root, "game_events", GAME_EVENTS),
                         _stream(spark, root, "participant_frames", PARTICIPANT_FRAMES), tables, f"{out}/checkpoint")
    return jobs.stored_features(spark, tables["features"])


def segment_features_incremental(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Bring the feature table up to date with all new files in one batch each of frames and events."""
    out = state or run_dir(spark, "segment_features_incremental")
    tables = _feature_tables(out)
    jobs.feature_streams(spark, _stream(spark, root, "game_events", GAME_EVENTS, None),
                         _stream(spark, root, "participant_frames", PARTICIPANT_FRAMES, None), tables, f"{out}/checkpoint")
    return jobs.stored_features(spark, tables["features"])
