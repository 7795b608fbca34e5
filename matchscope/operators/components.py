"""Connected components of links between items, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: rows ``(node, component)``, component < node.

    ``links`` has the columns ``node`` and ``other``.  Nodes that are in no
    link, or the smallest of their component, have no row.  Each round points
    neighbours at the smallest node near them, first larger ones, then smaller
    ones, which at least halves the depth of long chains; rounds are stored, so
    a lost executor repeats only the last.
    """
    node, other, low = F.col("node"), F.col("other"), F.col("low")

    def lowest(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("other").alias("low"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    now = materialize(
        links.where(node != other)
        .select(F.greatest(node, other).alias("node"), F.least(node, other).alias("other"))
        .distinct(),
        "links",
    )
    seen = state(now)
    while seen[0]:
        both = now.union(now.select("other", "node"))
        near = lowest(both).select("node", F.least(node, low).alias("low"))
        large = both.join(near, "node").where(other > node).select(other.alias("node"), low.alias("other")).distinct()
        below = lowest(large)
        small = large.join(below, "node").where(other != low).select(other.alias("node"), low.alias("other"))
        now = materialize(small.union(below).distinct(), "links")
        before, seen = seen, state(now)
        if seen == before:
            break
    return now.select("node", other.alias("component"))
