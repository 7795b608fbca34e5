"""Data-quality audits: copies, late arrivals, missing frames and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.functions import parse_position
from matchscope.operators.events import distinct_events, spread_events
from matchscope.operators.intervals import DEFAULT_BUCKET_MS, interval_join
from matchscope.schemas import SEGMENT_KEY


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, how often, and whether all copies agree.

    Repeated ids are found from the id column alone; only their rows are then
    compared in full.  Copies agree if the smallest and largest row of an id
    are equal (struct ordering treats nulls as equal values).
    """
    repeated = events.groupBy("eventid").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    again = events.join(repeated.withColumnRenamed("eventid", "_id"), F.col("eventid").eqNullSafe(F.col("_id")))
    row = F.struct(*[F.col(c) for c in events.columns])
    return again.groupBy("eventid", "copies").agg(F.min("matchid").alias("matchid"), F.min(row).eqNullSafe(F.max(row)).alias("identical")).select(
        "eventid", "matchid", "copies", "identical"
    )


def late_event_report(events: DataFrame, latest_matches: DataFrame, allowed_lag_seconds: int = 3600) -> DataFrame:
    """Per match: distinct events, how many arrived later than allowed, and the largest lag.

    An event happened at the match's creation time plus its game clock.  Lags
    are computed in microseconds and reported in whole seconds rounded down;
    both are null for a match without a usable version.
    """
    ev = distinct_events(events, "matchid", "timestamp", "ingest_time")
    created = latest_matches.select("matchid", F.unix_micros("matchcreation").alias("_created"))
    lag = F.unix_micros("ingest_time") - F.col("_created") - F.col("timestamp") * F.lit(1000)
    joined = ev.join(created, "matchid", "left").withColumn("_lag", lag)
    out = joined.groupBy("matchid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_lag") > F.lit(allowed_lag_seconds * 1_000_000)).alias("_late"),
        F.max("_lag").alias("_max_lag"),
        F.max("_created").alias("_created"),
    )
    usable = F.col("_created").isNotNull()
    return out.select(
        "matchid", "events",
        F.when(usable, F.col("_late")).cast("long").alias("late_events"),
        F.when(usable, F.floor(F.col("_max_lag") / F.lit(1_000_000))).cast("long").alias("max_lag_seconds"),
    )


def frame_gap_report(frames: DataFrame) -> DataFrame:
    """Frame times at which fewer of a match's participants have a snapshot than appear in the match."""
    present = frames.select("matchid", "timestamp", "participantid").distinct()
    per_time = present.groupBy("matchid", "timestamp").agg(F.count(F.lit(1)).alias("participants_present"))
    expected = present.select("matchid", "participantid").distinct().groupBy("matchid").agg(
        F.count(F.lit(1)).alias("participants_expected")
    )
    return per_time.join(expected, "matchid").filter(F.col("participants_present") < F.col("participants_expected")).select(
        "matchid", "timestamp", "participants_present", "participants_expected"
    )


def position_parse(events: DataFrame) -> DataFrame:
    """Parsed coordinates of every distinct event with a position, flagging text that does not parse."""
    ev = distinct_events(events.filter(F.col("position").isNotNull()), "matchid", "position")
    pos = parse_position("position")
    return ev.select(
        "eventid", "matchid", "position", pos.x.alias("x"), pos.y.alias("y"),
        (pos.x.isNotNull() & pos.y.isNotNull()).alias("valid"),
    )


def hot_match_detection(events: DataFrame, report_share: float = 0.015, rsd: float = 0.01) -> DataFrame:
    """Matches holding an outsized share of distinct events.

    Rows are counted first; only matches with enough of them, of which there
    are at most ``1 / report_share`` or so, have their distinct events counted.
    The total is a sketch with relative error ``rsd``, so reporting from a 1.5%
    share catches every match at 2% or more and none under 1%.
    """
    total = float(events.agg(F.approx_count_distinct("eventid", rsd)).first()[0] or 0)
    large = events.groupBy("matchid").count().filter(F.col("count") >= report_share * total).select("matchid")
    distinct = spread_events(events.join(large, "matchid", "left_semi"), "matchid").distinct()
    exact = distinct.groupBy("matchid").agg(F.count(F.lit(1)).cast("double").alias("approx_events"))
    return exact.withColumn("approx_share", F.col("approx_events") / F.lit(total)).filter(F.col("approx_share") >= report_share)


def approx_event_profile(events: DataFrame, rsd: float = 0.01, few_rows: int = 10_000) -> DataFrame:
    """Approximate distinct events and exact distinct matches per event type.

    Types with at most ``few_rows`` rows get exact event counts; the others
    come from mergeable sketches.  Matches are few per type, so they are
    counted from the distinct pairs.
    """
    sketched = events.groupBy("eventtype").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("eventid", rsd).alias("sketched")
    )
    rare = sketched.filter(F.col("rows") <= few_rows).select(F.col("eventtype").alias("rare"))
    exact = events.join(rare, F.col("eventtype").eqNullSafe(F.col("rare")), "left_semi").groupBy(F.col("eventtype").alias("t1")).agg(
        F.count_distinct("eventid").alias("exact")
    )
    matches = events.select(F.col("eventtype").alias("t2"), "matchid").distinct().groupBy("t2").agg(F.count("matchid").alias("matches"))
    return (
        sketched.join(exact, F.col("eventtype").eqNullSafe(F.col("t1")), "left")
        .join(matches, F.col("eventtype").eqNullSafe(F.col("t2")))
        .select(
            "eventtype",
            F.coalesce("exact", "sketched").cast("double").alias("approx_events"),
            F.col("matches").cast("double").alias("approx_matches"),
        )
    )


def snapshot_coverage_audit(frames: DataFrame, segments: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per segment, whether its counter changes rest on the same participants at both ends.

    A participant with a snapshot (with experience) at only one of the earliest
    and the latest frame time inside the window would pass for a jump in the
    summed counters.  The frames of one time are gathered to one row before they
    meet the windows.
    """
    counted = F.when(F.col("xp").isNotNull(), F.col("participantid"))
    times = frames.groupBy("matchid", F.col("timestamp").alias("frame_time")).agg(F.collect_set(counted).alias("present"))
    windows = segments.select(*SEGMENT_KEY, "start_time", "end_time")
    ends = interval_join(times, windows, time_col="frame_time", bucket_ms=bucket_ms).groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("times"), F.min_by("present", "frame_time").alias("first"), F.max_by("present", "frame_time").alias("last")
    )
    uneven = F.size(F.array_except("first", "last")) + F.size(F.array_except("last", "first"))
    found = segments.select(*SEGMENT_KEY).join(ends, SEGMENT_KEY, "left").select(
        *SEGMENT_KEY,
        F.coalesce("times", F.lit(0)).cast("long").alias("snapshot_times"),
        F.coalesce(uneven, F.lit(0)).cast("long").alias("uneven_participants"),
    )
    return found.withColumn("reliable", (F.col("snapshot_times") >= 2) & (F.col("uneven_participants") == 0))
