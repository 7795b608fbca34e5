"""Streaming jobs over arriving files of events, frames and match versions.

Sources are Parquet folders read as file streams, in arrival order.  What has
arrived is taken up in batches of bounded bytes, however many files hold it: a
batch costs a fixed number of jobs and looks into the stores, so one batch per
file would cost more with every file.  Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off; stores are updated per
affected match (see :mod:`matchscope.sources.store`), so a replayed
micro-batch rewrites the same rows and never duplicates them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.operators import features as feat
from matchscope.operators import intervals, sequences
from matchscope.schemas import GAME_EVENTS, MATCHES, PARTICIPANT_FRAMES, SEGMENT_FEATURES, SEGMENTS
from matchscope.session import materialize, temporary_tables
from matchscope.sources.store import exists, read_store, upsert_matches


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema, max_bytes: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` with a declared schema; wildcards may match files and folders of files.

    A batch takes files until they hold ``max_bytes``, and one file at least.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def _run(query, checkpoint: str, available_now: bool = True):
    """Start a stream writer, process everything available, and wait for it."""
    q = query.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()
    return handle


def _each_batch(stream: DataFrame, update: Callable[[SparkSession, DataFrame], None], checkpoint: str) -> None:
    """Apply ``update`` to every micro-batch, which leaves no intermediates.

    ``stream`` should have only the columns that ``update`` needs, as all of them are read.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            update(batch.sparkSession, batch)

    _run(stream.writeStream.foreachBatch(run), checkpoint)


def _held(update: Callable[[SparkSession, DataFrame], None]) -> Callable[[SparkSession, DataFrame], None]:
    """``update`` with the whole batch held meanwhile, for one that uses it more than once."""

    def run(s: SparkSession, batch: DataFrame) -> None:
        batch.persist()
        try:
            update(s, batch)
        finally:
            batch.unpersist()

    return run


def dedup_events(spark: SparkSession, events: DataFrame, out: str, checkpoint: str) -> None:
    """Continuously store one row per ``eventid``, however late an event or its copies arrive.

    There is no watermark, which would discard late first deliveries: the
    state, spread over the shuffle partitions, keeps every ``eventid`` seen, on
    the executors' disks rather than in their memory.  The file sink commits
    each micro-batch exactly once.
    """
    clean = events.dropDuplicates(["eventid"])
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        _run(clean.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)


def upsert_match_stream(spark: SparkSession, versions: DataFrame, table: str, checkpoint: str) -> None:
    """Merge arriving match versions into the stored version state, batch by batch."""
    from matchscope.plans.ingest import merge_match_versions

    _each_batch(versions, _held(lambda s, batch: merge_match_versions(s, table, batch)), checkpoint)


def live_kills(spark: SparkSession, events: DataFrame, latest_matches: DataFrame, kill_table: str, count_table: str, checkpoint: str) -> None:
    """Keep per-minute kill counts current: each batch updates the counts of the matches it touches.

    ``count_table`` holds :func:`kill_count_table` by the match versions known
    at the time, and ``kill_table`` every champion kill once.
    """

    def update(s: SparkSession, batch: DataFrame) -> None:
        affected = batch.select("matchid").distinct()
        known = materialize(read_store(s, kill_table, KILLS, affected).unionByName(batch).dropDuplicates(["eventid"]), "kills")
        upsert_matches(s, kill_table, known, affected)
        upsert_matches(s, count_table, kill_count_table(known, latest_matches), affected)

    _each_batch(events.filter(F.col("eventtype") == "CHAMPION_KILL").select(*KILLS.fieldNames()), _held(update), checkpoint)


def kill_count_table(kills: DataFrame, latest_matches: DataFrame, allowed_lag_seconds: int = 900) -> DataFrame:
    """Per-minute kill counts of each match, on time versus late, from the kills stored so far.

    Matches are looked up when the table is read, so a kill may arrive before
    its match, and a corrected match version counts for all its kills.
    """
    created = latest_matches.select("matchid", F.unix_micros("matchcreation").alias("_created"))
    happened = F.col("_created") + F.col("timestamp") * F.lit(1000)
    on_time = F.unix_micros("ingest_time") <= happened + F.lit(allowed_lag_seconds * 1_000_000)
    flagged = kills.join(created, "matchid").select(
        "matchid", F.floor(F.col("timestamp") / F.lit(60000)).cast("long").alias("minute"), on_time.alias("on_time")
    )
    return flagged.groupBy("matchid", "minute").agg(
        F.count_if("on_time").alias("on_time_kills"), F.count_if(~F.col("on_time")).alias("late_kills")
    )


# What kill counts need of an event, and their own columns.
KILLS = T.StructType([GAME_EVENTS[c] for c in ("eventid", "matchid", "timestamp", "ingest_time")])
KILL_COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("matchid", "minute", "on_time_kills", "late_kills")])

# Columns the segment and feature jobs need from events.
EVENT_COLUMNS = ["eventid", "matchid", "timestamp", "eventtype", "buildingtype", "towertype", "monstertype", "position"]
FRAME_COLUMNS = ["matchid", "participantid", "timestamp", "jungleminionskilled", "minionskilled", "level", "totalgold", "xp"]


def _schema_of(schema, names):
    return T.StructType([schema[n] for n in names])


def store_arrivals(batch: DataFrame, table: str) -> DataFrame:
    """Add a batch to the folder ``table`` as it arrived; return the matches in it.

    Copies stay, those of a replayed batch too, as whoever reads events or
    frames removes them.  So nothing stored is ever read or written again to
    take up more, and the batch is read once.
    """
    path = f"{table}/batch={uuid.uuid4().hex}"
    batch.write.parquet(path)
    return materialize(batch.sparkSession.read.schema("matchid bigint").parquet(path).distinct(), "affected_matches")


def read_arrivals(spark: SparkSession, table: str, schema: T.StructType, matchids: DataFrame) -> DataFrame:
    """All rows of the matches in ``matchids`` that have arrived so far, copies included."""
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames()).join(matchids, "matchid", "left_semi")


def refresh_fights(spark: SparkSession, affected: DataFrame, event_table: str, fight_table: str) -> None:
    """Recompute the fight segments of the affected matches from all their events."""
    events = read_arrivals(spark, event_table, _schema_of(GAME_EVENTS, EVENT_COLUMNS), affected)
    upsert_matches(spark, fight_table, sequences.fight_segments(events), affected)


def refresh_features(spark: SparkSession, affected: DataFrame, event_table: str, frame_table: str,
                     feature_table: str) -> None:
    """Recompute every feature row of the affected matches from all their events and frames."""
    if not exists(spark, event_table):
        return  # no events yet, so no segments
    events = read_arrivals(spark, event_table, _schema_of(GAME_EVENTS, EVENT_COLUMNS), affected)
    frames = read_arrivals(spark, frame_table, _schema_of(PARTICIPANT_FRAMES, FRAME_COLUMNS), affected)
    segments = materialize(intervals.segment_windows(events), "segments")
    rows = feat.segment_features(events, frames, segments)
    upsert_matches(spark, feature_table, rows, affected)


def fight_segment_stream(spark: SparkSession, events: DataFrame, event_table: str, fight_table: str,
                         checkpoint: str) -> None:
    """Maintain fight segments as kills arrive; a late kill renumbers its whole match."""

    def update(s: SparkSession, batch: DataFrame) -> None:
        affected = store_arrivals(batch, event_table)
        refresh_fights(s, affected, event_table, fight_table)

    _each_batch(events.filter(F.col("eventtype") == "CHAMPION_KILL").select(*EVENT_COLUMNS), update, checkpoint)


def feature_streams(spark: SparkSession, events: DataFrame, frames: DataFrame, tables: dict, checkpoint: str) -> None:
    """Keep the feature table current from arriving frames and events.

    Each micro-batch stores its rows and recomputes every segment of the
    matches it touched.  Frames are applied first, then events; both streams
    share the stores and the feature table.
    """

    def on_frames(s: SparkSession, batch: DataFrame) -> None:
        affected = store_arrivals(batch, tables["frames"])
        refresh_features(s, affected, tables["events"], tables["frames"], tables["features"])

    def on_events(s: SparkSession, batch: DataFrame) -> None:
        affected = store_arrivals(batch.filter(F.col("eventtype").isin(list(feat.COUNTS_OF_TYPE))), tables["events"])
        refresh_features(s, affected, tables["events"], tables["frames"], tables["features"])

    _each_batch(frames.select(*FRAME_COLUMNS), on_frames, f"{checkpoint}/frames")
    _each_batch(events.select(*EVENT_COLUMNS), on_events, f"{checkpoint}/events")


def stored_features(spark: SparkSession, table: str) -> DataFrame:
    return read_store(spark, table, SEGMENT_FEATURES)


def stored_fights(spark: SparkSession, table: str) -> DataFrame:
    return read_store(spark, table, SEGMENTS)


def stored_versions(spark: SparkSession, table: str) -> DataFrame:
    return read_store(spark, table, MATCHES)
