"""What reviewers look at: a match's unusual rows, anomalies merged into incidents, and archetypes over game time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchscope.operators.archetypes import standardize
from matchscope.operators.sequences import FIGHT_LABEL, running_max, sequence_context, with_chunk
from matchscope.schemas import FEATURES, SEGMENT_KEY
from matchscope.session import materialize

SAME = 1e-6  # errors this close count as equal


def match_review(features: DataFrame, matrix: DataFrame, moments: dict, matchid: int) -> DataFrame:
    """A match's feature rows in time order, each with the feature that departs most from all matches' play."""
    z = standardize(matrix.filter(F.col("matchid") == matchid), moments)
    sizes = F.array(*(F.abs(c) for c in FEATURES))
    names = F.array(*(F.lit(c) for c in FEATURES))
    first = F.array_position(F.transform(sizes, lambda s: s >= F.array_max(sizes) - 1e-9), F.lit(True))
    marked = z.select(*SEGMENT_KEY, F.element_at(names, first.cast("int")).alias("top_feature"), F.array_max(sizes).alias("top_deviation"))
    rows = features.filter(F.col("matchid") == matchid).join(marked, SEGMENT_KEY)
    return rows.select(*features.columns, "top_feature", "top_deviation").orderBy("timestamp", "segment", "anchor_eventid")


def kth_largest(df: DataFrame, column: str, k: int, few: int = 100_000) -> float:
    """The exact ``k``-th largest value of ``column``, from 1.

    Quantile sketches narrow down where it lies until ``few`` rows are left, so
    no task or driver ever sorts all values.
    """
    value, rows = F.col(column), df.select(column)
    while (count := rows.count()) > few:
        share = 1 - k / count
        near = [min(max(share + step, 0.0), 1.0) for step in (-0.01, 0.0, 0.01)]
        guesses = sorted(set(rows.agg(F.percentile_approx(value, near, 10_000)).first()[0]))
        counts = rows.agg(*(f(value, F.lit(g)) for g in guesses for f in (_above, _from))).first()
        low, high, higher = None, None, 0
        for guess, above, at_least in zip(guesses, counts[::2], counts[1::2], strict=True):
            if above < k <= at_least:
                return guess
            if k <= above:
                low = guess
            elif high is None:
                high, higher = guess, at_least
        rows = rows.filter((value > low if low is not None else F.lit(True)) & (value < high if high is not None else F.lit(True)))
        k -= higher
    return rows.orderBy(F.desc(column)).offset(k - 1).first()[0]


def _above(value: Column, limit: Column) -> Column:
    return F.count_if(value > limit)


def _from(value: Column, limit: Column) -> Column:
    return F.count_if(value >= limit)


def anomaly_incidents(scored: DataFrame, segments: DataFrame, share: float = 0.01) -> DataFrame:
    """Anomalous segments of a match whose windows overlap or touch, merged into one row.

    ``scored`` holds each segment's ``sse``.  Anomalous are those with fewer
    than ``share`` of all segments clearly above them.  Windows are merged per
    game-time chunk and carried across chunks, so a match full of anomalies
    stays spread out.
    """
    scored = materialize(scored.select(*SEGMENT_KEY, "sse"), "segment_errors")
    count = scored.count()
    rank = math.ceil(share * count)
    limit = -math.inf if rank > count else kth_largest(scored, "sse", rank) - SAME if rank else math.inf
    order = ["start_time", "anchor_eventid", "segment"]
    rows = scored.filter(F.col("sse") >= limit).join(segments.select(*SEGMENT_KEY, "start_time", "end_time"), SEGMENT_KEY)
    rows = materialize(with_chunk(rows, time_col="start_time"), "anomalies")
    rows = materialize(running_max(rows, ["matchid"], order, F.col("end_time"), "reach"), "anomalies")
    rows = sequence_context(rows, ["matchid"], order, carry=["reach"])
    opens = F.col("prev_reach").isNull() | (F.col("start_time") > F.col("prev_reach"))
    rows = materialize(rows.withColumn("opens", opens), "anomalies")
    named = materialize(running_max(rows, ["matchid"], order, F.when(F.col("opens"), F.col("start_time")), "incident"), "incidents")
    whole = named.groupBy("matchid", "incident").agg(F.max("end_time").alias("end_time"), F.count(F.lit(1)).alias("segments"), F.max("sse").alias("top_sse"))
    worst = named.select("matchid", "incident", "sse", "anchor_eventid", "segment").join(whole, ["matchid", "incident"]).filter(F.col("sse") >= F.col("top_sse") - SAME)
    worst = worst.groupBy("matchid", "incident", "end_time", "segments", "top_sse").agg(F.min(F.struct("anchor_eventid", "segment")).alias("top"))
    return worst.select(
        "matchid", F.col("incident").alias("start_time"), "end_time", "segments",
        F.col("top.segment").alias("top_segment"), F.col("top.anchor_eventid").alias("top_anchor_eventid"), "top_sse",
    )


def archetype_phases(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Mean weight of every archetype by kind of segment and game minute; all fights are one kind."""
    kind = F.when(F.startswith("segment", F.lit(FIGHT_LABEL)), FIGHT_LABEL.rstrip("_")).otherwise(F.col("segment"))
    times = features.select(*SEGMENT_KEY, kind.alias("kind"), F.floor(F.col("timestamp") / 60_000).cast("long").alias("minute"))
    each = scored.select(*SEGMENT_KEY, "weights").join(times, SEGMENT_KEY).select("kind", "minute", F.posexplode("weights").alias("_j", "weight"))
    return each.groupBy("kind", "minute", (F.col("_j") + 1).alias("archetype")).agg(F.count(F.lit(1)).alias("segments"), F.avg("weight").alias("mean_weight"))
