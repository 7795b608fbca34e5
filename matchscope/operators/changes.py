"""What changes in the feature table: between two versions of it, and from one period of play to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.schemas import FEATURES, SEGMENT_KEY


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str] = SEGMENT_KEY, columns: Sequence[str] = FEATURES) -> DataFrame:
    """The rows that differ between two versions of a table whose ``keys`` are unique.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_features``
    names the unequal columns of a changed row in order.  Two nulls are equal,
    in keys as well as in values.
    """
    before, after = (df.select(*keys, F.struct(*columns).alias("row")).alias(name) for df, name in ((old, "o"), (new, "n")))
    same = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
    condition = same[0]
    for other in same[1:]:
        condition = condition & other
    both = before.join(after, condition, "full")
    unequal = F.filter(
        F.array(*(F.when(~F.col(f"o.row.{c}").eqNullSafe(F.col(f"n.row.{c}")), F.lit(c)) for c in columns)), lambda c: c.isNotNull()
    )
    added, removed = F.col("o.row").isNull(), F.col("n.row").isNull()
    change = F.when(added, "added").when(removed, "removed").when(F.size(unequal) > 0, "changed")
    return both.select(
        *(F.when(added, F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in keys),
        change.alias("change"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(unequal).alias("changed_features"),
    ).filter("change is not null")


def late_events(events: DataFrame, latest_matches: DataFrame, allowed_lag_seconds: int = 3600) -> DataFrame:
    """``events`` with ``late``: whether each arrived too long after it happened (false without a match version)."""
    created = latest_matches.select("matchid", F.unix_micros("matchcreation").alias("_created"))
    lag = F.unix_micros("ingest_time") - F.col("_created") - F.col("timestamp") * 1000
    marked = events.join(created, "matchid", "left").withColumn("late", F.coalesce(lag > allowed_lag_seconds * 1_000_000, F.lit(False)))
    return marked.select(*events.columns, "late")


def segment_feature_drift(matrix: DataFrame, latest_matches: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows, mean and sample standard deviation of every feature per season and per patch.

    Both kinds of period are summed in one pass with partial aggregation.  A
    patch is a match version up to its second dot.
    """
    versions = latest_matches.select("matchid", "season", F.substring_index("matchversion", ".", 2).alias("patch"))
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("period_type"), F.col(p).alias("period")) for p in ("season", "patch"))))
    rows = matrix.join(versions, "matchid").select(periods, *features)
    sums = rows.groupBy("period_type", "period").agg(*(
        F.struct(F.lit(c).alias("feature"), F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev")).alias(c)
        for c in features
    ))
    return sums.select("period_type", "period", F.inline(F.array(*features)))
