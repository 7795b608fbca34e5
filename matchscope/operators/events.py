"""Cleaning steps every event and frame job starts from.

The raw tables carry re-delivered copies: rows equal in ``eventid`` (events) or
in ``(matchid, participantid, timestamp)`` (frames) are identical copies.  Each
job projects the columns it needs first and only then removes copies, so the
de-duplicating shuffle moves as few bytes as possible.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.functions import parse_position

FRAME_KEY = ["matchid", "participantid", "timestamp"]


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per ``eventid`` with the given columns (all when none are given)."""
    cols = list(dict.fromkeys(["eventid", *columns])) if columns else events.columns
    return events.select(*cols).dropDuplicates(["eventid"])


def spread_events(events: DataFrame, *columns: str, most_rows: int = 500_000) -> DataFrame:
    """The given columns of all events, each id's copies in one of enough partitions that none gets many more than ``most_rows``.

    Removing copies from unspread files starts with a table of all ids of a
    file split, which hardly repeats any and may have millions.
    """
    tasks = math.ceil(events.count() / most_rows)
    least = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = list(dict.fromkeys(["eventid", *columns])) if columns else events.columns
    return events.select(*cols).repartition(max(tasks, least), "eventid")


def events_of_type(events: DataFrame, types: list[str], *columns: str) -> DataFrame:
    """Distinct events whose ``eventtype`` is one of ``types``; the filter reaches the scan."""
    return distinct_events(events.filter(F.col("eventtype").isin(types)), *columns)


def champion_kills(events: DataFrame) -> DataFrame:
    """Distinct champion kills with parsed integer ``x``/``y`` (null when invalid)."""
    kills = events_of_type(events, ["CHAMPION_KILL"], "matchid", "timestamp", "position")
    pos = parse_position("position")
    return kills.select("matchid", "eventid", "timestamp", pos.x.alias("x"), pos.y.alias("y"))


def distinct_frames(frames: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(matchid, participantid, timestamp)``."""
    cols = list(dict.fromkeys([*FRAME_KEY, *columns])) if columns else frames.columns
    return frames.select(*cols).dropDuplicates(FRAME_KEY)
