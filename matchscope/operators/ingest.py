"""Ingest: clean event and frame tables from raw deliveries.

Copies are removed by key, positions are parsed strictly, and events whose
position text is present but malformed are kept (with null coordinates) and
also copied to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.functions import parse_position
from matchscope.operators.events import FRAME_KEY, spread_events


def with_coordinates(df: DataFrame) -> DataFrame:
    pos = parse_position("position")
    return df.withColumns({"x": pos.x, "y": pos.y})


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per ``eventid`` with all delivered columns plus parsed ``x``, ``y``.

    Copies are equal in all columns, so whole rows are compared, which hashes
    them instead of sorting.
    """
    return with_coordinates(spread_events(raw).distinct())


def quarantine(clean: DataFrame) -> DataFrame:
    """Rows whose position text is present but does not parse, with the reason."""
    bad = clean.filter(F.col("position").isNotNull() & F.col("x").isNull())
    reason = (
        F.when(F.trim(F.col("position")) == "", F.lit("empty position"))
        .otherwise(F.lit("position is not (x,y) with two 32-bit integers"))
    )
    return bad.withColumn("reason", reason)


def clean_frames(raw: DataFrame) -> DataFrame:
    """One row per ``(matchid, participantid, timestamp)`` plus parsed ``x``, ``y``."""
    return with_coordinates(raw.dropDuplicates(FRAME_KEY))
