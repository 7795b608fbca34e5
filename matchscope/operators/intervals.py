"""Segment windows and the interval join that finds their members.

A window ``(start_time, end_time]`` belongs to one match.  Joining points to
windows on ``matchid`` alone would compare every point of a match with every
window of that match, and a long match would land in one task.  The interval
join therefore adds a game-time bucket to the key: each window is expanded to
the few buckets it overlaps, each point has exactly one bucket, and the range
condition is checked as a residual filter.  Every (point, window) pair is found
exactly once and the work per key is bounded by the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.functions import objective_label, window_bounds
from matchscope.operators.sequences import CHUNK, fight_segments, with_chunk
from matchscope.schemas import SEGMENT_KEY
from matchscope.session import materialize

OBJECTIVE_TYPES = ["BUILDING_KILL", "CHAMPION_KILL", "ELITE_MONSTER_KILL"]
DEFAULT_BUCKET_MS = 60_000


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str = "matchid",
    time_col: str = "timestamp",
    start_col: str = "start_time",
    end_col: str = "end_time",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Inner join of points to intervals of the same key with ``start < time <= end``.

    Point and interval columns other than ``key`` must not share names.
    """
    bucket = "_bucket"
    p = points.withColumn(bucket, F.floor(F.col(time_col) / F.lit(bucket_ms)))
    # A point at time t is in bucket floor(t / b); the interval's points lie in
    # buckets floor(start / b) .. floor(end / b).
    i = intervals.withColumn(
        bucket,
        F.explode(F.sequence(F.floor(F.col(start_col) / F.lit(bucket_ms)), F.floor(F.col(end_col) / F.lit(bucket_ms)))),
    )
    cond = (
        (p[key] == i[key]) & (p[bucket] == i[bucket])
        & (p[time_col] > i[start_col]) & (p[time_col] <= i[end_col])
    )
    joined = p.join(i, cond, "inner")
    return joined.select(p[key], *[p[c] for c in points.columns if c != key], *[i[c] for c in intervals.columns if c != key])


def window_totals(changes: DataFrame, windows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("matchid",)) -> DataFrame:
    """``windows`` with ``columns`` summed over the rows of ``changes`` inside each (0 when there are none).

    A sum over ``(start, end]`` is the running total at its end less the one at
    its start, so no row of ``changes`` ever meets the windows that hold it:
    the work grows with rows plus windows however densely they overlap.
    Running totals are built per game-time chunk over one row per
    millisecond and carried across chunks by one summary row each.  ``windows``
    must not repeat rows.
    """
    keys, columns = list(keys), list(columns)
    edge = F.explode(F.array(
        F.struct(F.col("start_time").alias("timestamp"), F.lit(-1).alias("sign")),
        F.struct(F.col("end_time").alias("timestamp"), F.lit(1).alias("sign")),
    )).alias("_edge")
    edges = windows.select("*", edge).select(*windows.columns, "_edge.*")
    asked = edges.select(*keys, "timestamp", *[F.lit(0).alias(c) for c in columns], F.lit(True).alias("_asked"))
    rows = changes.select(*keys, "timestamp", *columns, F.lit(False).alias("_asked")).unionByName(asked)
    sums = [F.sum(c).alias(c) for c in columns]
    steps = materialize(with_chunk(rows.groupBy(*keys, "timestamp").agg(*sums, F.max("_asked").alias("_asked"))), "running_steps")

    so_far = Window.partitionBy(*keys, CHUNK).orderBy("timestamp")
    within = steps.withColumns({c: F.sum(c).over(so_far) for c in columns}).filter("_asked")
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = steps.groupBy(*keys, CHUNK).agg(*sums)
    before = chunks.select(*keys, CHUNK, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    totals = within.join(before, [*keys, CHUNK]).select(*keys, "timestamp", *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in columns])
    return (
        edges.join(totals, [*keys, "timestamp"], "left")
        .groupBy(*windows.columns)
        .agg(*[F.coalesce(F.sum(F.col("sign") * F.col(c)), F.lit(0)).cast("long").alias(c) for c in columns])
    )


def objective_segments(events: DataFrame, before_ms: int = 90_000, after_ms: int = 90_000) -> DataFrame:
    """A window around the first event of each objective kind in each match.

    Kinds are the distinct ``(eventtype, towertype, buildingtype, monstertype)``
    combinations of building, champion and elite-monster kills, null being a
    value of its own.  The anchor is the earliest event, ties broken by
    ``eventid``.  The minimum is computed with partial aggregation, so copies
    and hot matches cost nothing extra.
    """
    kinds = ["matchid", "eventtype", "towertype", "buildingtype", "monstertype"]
    firsts = (
        events.filter(F.col("eventtype").isin(OBJECTIVE_TYPES))
        .groupBy(*kinds)
        .agg(F.min(F.struct("timestamp", "eventid")).alias("first"))
    )
    start, end = window_bounds(F.col("first.timestamp"), before_ms, after_ms)
    return firsts.select(
        "matchid",
        objective_label(F.col("monstertype"), F.col("towertype"), F.col("eventtype")).alias("segment"),
        F.col("first.eventid").alias("anchor_eventid"),
        start.alias("start_time"),
        end.alias("end_time"),
    )


def segment_windows(
    events: DataFrame,
    max_gap_ms: int = 60_000,
    max_distance: float = 5_000,
    before_ms: int = 90_000,
    after_ms: int = 90_000,
    keep_first_fight: bool = False,
) -> DataFrame:
    """Objective windows and fight windows together (repeats kept)."""
    objectives = objective_segments(events, before_ms, after_ms)
    fights = fight_segments(events, max_gap_ms, max_distance, keep_first_fight, before_ms, after_ms)
    return objectives.unionByName(fights)


def frame_totals(frames: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Counters summed over all participants of a match at each frame time.

    Copies of a frame row count once.  Sums skip nulls and are null when every
    value is null.  Summing before joining to windows shrinks the join input to
    one row per match and frame time.  Frames are moved once, to where both
    their copies and the other participants' frames are.
    """
    from matchscope.operators.events import FRAME_KEY, distinct_frames

    clean = distinct_frames(frames.select(*FRAME_KEY, *counters).repartition("matchid", "timestamp"), *counters)
    return clean.groupBy("matchid", "timestamp").agg(*[F.sum(c).alias(c) for c in counters])


def window_snapshots(totals: DataFrame, segments: DataFrame, counters: Sequence[str], bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Opening and closing snapshot of each window that contains frame times.

    Returns the segment key, ``opening_time``/``closing_time`` (earliest and
    latest member frame time) and structs ``opening``/``closing`` holding the
    summed counters at those times.
    """
    pairs = interval_join(totals.withColumnRenamed("timestamp", "frame_time"),
                          segments.select(*SEGMENT_KEY, "start_time", "end_time"),
                          time_col="frame_time", bucket_ms=bucket_ms)
    values = F.struct(*counters)
    return pairs.groupBy(*SEGMENT_KEY).agg(
        F.min("frame_time").alias("opening_time"),
        F.max("frame_time").alias("closing_time"),
        F.min_by(values, F.col("frame_time")).alias("opening"),
        F.max_by(values, F.col("frame_time")).alias("closing"),
    )
