"""Ordered per-match sequences: numbering, previous-row values, fights.

A per-match window (``Window.partitionBy("matchid")``) sends a whole match to
one task.  One match may hold a large share of all events, so sequence work is
split into fixed game-time chunks instead: rows are windowed per
``(matchid, chunk)``, and one small summary row per chunk (its row count and its
last row) carries the sequence across chunk borders.  The result is exactly the
per-match window's, while no task ever holds more than one chunk of one match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchscope.functions import distance, window_bounds
from matchscope.operators.events import champion_kills
from matchscope.session import materialize

CHUNK = "_chunk"
# Game-time width of one chunk.  Any width gives the same results; it bounds the
# rows one task handles for a long match, and is narrowed for dense ones.
DEFAULT_CHUNK_MS = 60_000
CHUNK_ROWS = 100_000

ORDER = ["timestamp", "eventid"]
FIGHT_LABEL = "Z_TEAM_FIGHT_"


def with_chunk(df: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS, time_col: str = "timestamp") -> DataFrame:
    """Adds the game-time chunk a row falls in."""
    return df.withColumn(CHUNK, F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("long"))


def chunk_width(df: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS, most_rows: int = CHUNK_ROWS) -> int:
    """``chunk_ms``, or a narrower width with which the densest match has about ``most_rows`` in a chunk."""
    sizes = with_chunk(df, chunk_ms).groupBy("matchid", CHUNK).agg(F.count(F.lit(1)).alias("n"))
    densest = sizes.agg(F.max("n")).first()[0] or 0
    return chunk_ms if densest <= most_rows else max(chunk_ms * most_rows // densest, 1)


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    number: str | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Previous-row values and 1-based position of every row within ``keys``.

    ``df`` must carry the chunk column (see :func:`with_chunk`) and the chunk
    must not decrease along ``order``.  Adds ``prefix + c`` for each column in
    ``carry`` (null on a key's first row) and, when ``number`` is given, that
    column with the row's position.  Rows must be totally ordered by ``order``.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    part = [*keys, CHUNK]
    local_w = Window.partitionBy(*part).orderBy(*order)
    local = df.withColumn("_pos", F.row_number().over(local_w))
    if carry:
        local = local.withColumns({f"_lag_{c}": F.lag(c).over(local_w) for c in carry})

    tail_fields = carry or [order[0]]
    tails = df.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*tail_fields), F.struct(*order)).alias("_tail"),
    )
    chunk_w = Window.partitionBy(*keys).orderBy(CHUNK)
    heads = tails.select(
        *part,
        (F.sum("_n").over(chunk_w) - F.col("_n")).alias("_before"),
        F.lag("_tail").over(chunk_w).alias("_carry"),
    )
    out = local.join(heads, part)
    first = F.col("_pos") == 1
    added: dict[str, Column] = {
        prefix + c: F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")) for c in carry
    }
    if number:
        added[number] = (F.col("_before") + F.col("_pos")).cast("long")
    out = out.withColumns(added)
    return out.drop("_pos", "_before", "_carry", *[f"_lag_{c}" for c in carry])


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds the greatest ``value`` of a row and those before it within ``keys`` (null before the first).

    ``df`` must carry the chunk column, as for :func:`sequence_context`.
    """
    keys, order = list(keys), list(order)
    df = df.withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(*keys, CHUNK).agg(F.max("_value").alias("_max"))
    before = chunks.select(*keys, CHUNK, F.max("_max").over(earlier).alias("_before"))
    so_far = F.max("_value").over(Window.partitionBy(*keys, CHUNK).orderBy(*order))
    return df.withColumn("_value", so_far).join(before, [*keys, CHUNK]).withColumn(name, F.greatest("_value", "_before")).drop("_value", "_before")


def kill_steps(events: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS, keep_chunk: bool = False) -> DataFrame:
    """Each distinct champion kill with its gap and distance to the match's previous kill.

    Columns: ``matchid, eventid, kill_number, timestamp, x, y, gap_ms, distance``
    (gap and distance null on a match's first kill; distance null when either
    position is missing or invalid).
    """
    # The kills are read twice below (row windows and chunk tails); store them
    # once so the event table is scanned only once.
    kills = materialize(champion_kills(events), "champion_kills")
    kills = with_chunk(kills, chunk_width(kills, chunk_ms))
    seq = sequence_context(kills, ["matchid"], ORDER, carry=["timestamp", "x", "y"], number="kill_number")
    seq = seq.withColumns({
        "gap_ms": F.col("timestamp") - F.col("prev_timestamp"),
        "distance": distance(F.col("x"), F.col("y"), F.col("prev_x"), F.col("prev_y")),
    })
    cols = ["matchid", "eventid", "kill_number", "timestamp", "x", "y", "gap_ms", "distance"]
    return seq.select(*cols, CHUNK) if keep_chunk else seq.select(*cols)


def is_linked(gap: Column, dist: Column, max_gap_ms, max_distance) -> Column:
    """A kill continues a fight when it is close to the previous kill in time and space."""
    return F.coalesce((gap <= max_gap_ms) & (dist < max_distance), F.lit(False))


def fight_anchors(
    events: DataFrame,
    max_gap_ms: int = 60_000,
    max_distance: float = 5_000,
    keep_first: bool = False,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """The kill that opens each fight, numbered per match as ``fight_number``.

    A kill is linked when it is within ``max_gap_ms`` (inclusive) and
    ``max_distance`` (exclusive) of the previous kill.  A fight starts at a
    linked kill whose previous kill is not linked.  By default the match's first
    such run is not counted as a fight (``keep_first`` keeps it).
    """
    steps = kill_steps(events, chunk_ms, keep_chunk=True)
    steps = materialize(steps.withColumn("linked", is_linked(F.col("gap_ms"), F.col("distance"), max_gap_ms, max_distance)), "kill_links")
    steps = sequence_context(steps, ["matchid"], ORDER, carry=["linked"])
    starts = steps.filter(F.col("linked") & ~F.coalesce(F.col("prev_linked"), F.lit(False)))
    starts = materialize(starts.select("matchid", "eventid", "timestamp", CHUNK), "run_starts")
    starts = sequence_context(starts, ["matchid"], ORDER, number="run_number")
    offset = 0 if keep_first else 1
    return starts.filter(F.col("run_number") > offset).select(
        "matchid", "eventid", "timestamp", (F.col("run_number") - offset).alias("fight_number")
    )


def fight_segments(
    events: DataFrame,
    max_gap_ms: int = 60_000,
    max_distance: float = 5_000,
    keep_first: bool = False,
    before_ms: int = 90_000,
    after_ms: int = 90_000,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Windows around team fights, labelled ``Z_TEAM_FIGHT_<n>`` per match."""
    anchors = fight_anchors(events, max_gap_ms, max_distance, keep_first, chunk_ms)
    start, end = window_bounds(F.col("timestamp"), before_ms, after_ms)
    return anchors.select(
        "matchid",
        F.concat(F.lit(FIGHT_LABEL), F.col("fight_number").cast("string")).alias("segment"),
        F.col("eventid").alias("anchor_eventid"),
        start.alias("start_time"),
        end.alias("end_time"),
    )


def fight_duration_profile(
    events: DataFrame, max_gap_ms: int = 60_000, max_distance: float = 5_000, chunk_ms: int = DEFAULT_CHUNK_MS
) -> DataFrame:
    """How long each fight of :func:`fight_segments` lasts and how many linked kills it has.

    A run is named by the number of the last kill before it that isn't linked,
    which is carried across chunks to every member.  Runs are then summed with
    partial aggregation, so one endless fight never fills a task.
    """
    steps = kill_steps(events, chunk_ms, keep_chunk=True)
    steps = materialize(steps.withColumn("linked", is_linked(F.col("gap_ms"), F.col("distance"), max_gap_ms, max_distance)), "kill_links")
    named = running_max(steps, ["matchid"], ORDER, F.when(~F.col("linked"), F.col("kill_number")), "run")
    runs = named.filter("linked").groupBy("matchid", "run").agg(
        F.min(F.struct(*ORDER, CHUNK)).alias("anchor"),
        (F.max("timestamp") - F.min("timestamp")).alias("duration_ms"),
        F.count(F.lit(1)).alias("linked_kills"),
    )
    runs = materialize(runs.select("matchid", "anchor.*", "duration_ms", "linked_kills"), "fight_runs")
    runs = sequence_context(runs, ["matchid"], ORDER, number="run_number")
    label = F.concat(F.lit(FIGHT_LABEL), (F.col("run_number") - 1).cast("string"))
    return runs.filter("run_number > 1").select(
        "matchid", label.alias("segment"), F.col("eventid").alias("anchor_eventid"), "duration_ms", "linked_kills"
    )


def fight_grid_sweep(
    events: DataFrame,
    gaps: Sequence[int] = (15_000, 30_000, 60_000),
    distances: Sequence[int] = (2_500, 5_000, 7_500),
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Number of fights over all matches for every ``(max_gap_ms, max_distance)`` pair.

    Kill steps and the previous kill's step are computed once; each threshold
    pair is then a narrow expansion followed by a partially aggregated count.
    A match contributes its number of linked runs minus one (its first run is
    not a fight), or nothing when it has no linked kill.
    """
    steps = materialize(kill_steps(events, chunk_ms, keep_chunk=True), "kill_steps")
    steps = sequence_context(steps, ["matchid"], ORDER, carry=["gap_ms", "distance"])
    # Each kill is expanded once per threshold pair (a narrow step, no join).
    grid = F.array(*[
        F.struct(F.lit(int(g)).cast("long").alias("max_gap_ms"), F.lit(d).cast("long").alias("max_distance"))
        for g in gaps for d in distances
    ])
    pairs = steps.select(
        "matchid", "gap_ms", "distance", "prev_gap_ms", "prev_distance", F.inline(grid)
    )
    linked = is_linked(F.col("gap_ms"), F.col("distance"), F.col("max_gap_ms"), F.col("max_distance"))
    prev_linked = is_linked(F.col("prev_gap_ms"), F.col("prev_distance"), F.col("max_gap_ms"), F.col("max_distance"))
    per_match = pairs.groupBy("max_gap_ms", "max_distance", "matchid").agg(
        F.count_if(linked & ~prev_linked).alias("runs")
    )
    counted = per_match.groupBy("max_gap_ms", "max_distance").agg(
        F.sum(F.greatest(F.col("runs") - 1, F.lit(0))).cast("long").alias("fights")
    )
    # Pairs without any kill to count still have a row.
    every = events.sparkSession.range(1).select(F.inline(grid))
    return every.join(counted, ["max_gap_ms", "max_distance"], "left").fillna(0, ["fights"])


def fight_threshold_sweep(
    events: DataFrame, gaps: Sequence[int] = (15_000, 30_000, 60_000), max_distance: int = 5_000,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Number of fights over all matches for each time-gap threshold."""
    sweep = fight_grid_sweep(events, gaps, [max_distance], chunk_ms)
    return sweep.select("max_gap_ms", "fights")
