"""Scalar column expressions.

Everything here builds a ``Column`` from built-in functions, so it stays in the
JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A position is the text "(x,y)" with two integers; white space may surround
# each number.  Anything else (decimals, other separators, a third number,
# junk) is rejected rather than guessed at.
POSITION_PATTERN = r"^\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)\z"


def parse_position(text: Column | str) -> Column:
    """``struct<x:int, y:int>`` from position text; both null unless it parses.

    Numbers outside the 32-bit range fail ``try_cast`` and make the whole
    position invalid.
    """
    text = F.col(text) if isinstance(text, str) else text
    # "\z" anchors at the very end; "$" would also accept a trailing line break.
    ok = text.rlike(POSITION_PATTERN)
    x = F.regexp_extract(text, POSITION_PATTERN, 1).try_cast("int")
    y = F.regexp_extract(text, POSITION_PATTERN, 2).try_cast("int")
    valid = ok & x.isNotNull() & y.isNotNull()
    return F.struct(F.when(valid, x).alias("x"), F.when(valid, y).alias("y"))


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar Euclidean distance as a double; null when any coordinate is null.

    Coordinates are widened to double before squaring: 32-bit differences can
    overflow a long when squared.
    """
    dx = x1.cast("double") - x2.cast("double")
    dy = y1.cast("double") - y2.cast("double")
    return F.sqrt(dx * dx + dy * dy)


def clamp_zero(value: Column) -> Column:
    """Negative values become 0; null stays null (``greatest`` would not keep it)."""
    return F.when(value < 0, F.lit(0)).otherwise(value)


def window_bounds(anchor_time: Column, before_ms: int, after_ms: int) -> tuple[Column, Column]:
    """``(start, end]`` around an anchor: ``start = max(t - before, 0)``, ``end = t + after``."""
    start = clamp_zero(anchor_time - F.lit(before_ms)).cast("long")
    end = (anchor_time + F.lit(after_ms)).cast("long")
    return start, end


def rounded_minutes(ms: Column) -> Column:
    """Game-clock milliseconds to the nearest whole minute, halves away from zero."""
    return F.round(ms.cast("decimal(20,0)") / F.lit(60000), 0).cast("int")


def objective_label(monstertype: Column, towertype: Column, eventtype: Column) -> Column:
    """Segment label of an objective: the most specific category that is set.

    Inhibitors are reported with an undefined turret type, so that type is
    renamed to what it stands for.
    """
    label = F.coalesce(monstertype, towertype, eventtype)
    return F.when(label == F.lit("UNDEFINED_TURRET"), F.lit("INHIBITOR")).otherwise(label)
