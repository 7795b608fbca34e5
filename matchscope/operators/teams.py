"""Objectives credited to teams, and players compared with others of their rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchscope.session import materialize

# What a team can take, by event: kinds in the order of the report.
KINDS = {
    "champion": ("CHAMPION_KILL", None, None),
    "tower": ("BUILDING_KILL", "buildingtype", "TOWER_BUILDING"),
    "inhibitor": ("BUILDING_KILL", "buildingtype", "INHIBITOR_BUILDING"),
    "dragon": ("ELITE_MONSTER_KILL", "monstertype", "DRAGON"),
    "baron": ("ELITE_MONSTER_KILL", "monstertype", "BARON_NASHOR"),
    "herald": ("ELITE_MONSTER_KILL", "monstertype", "RIFTHERALD"),
}


def objective_kind() -> Column:
    """The kind of ``KINDS`` an event belongs to, null for others."""
    kind = F.lit(None).cast("string")
    for name, (eventtype, column, value) in KINDS.items():
        same = F.col("eventtype") == eventtype
        kind = F.when(same if column is None else same & (F.col(column) == value), name).otherwise(kind)
    return kind


def team_objective_summary(events: DataFrame, participants: DataFrame, teams: DataFrame) -> DataFrame:
    """Per match and team: the result, how many of each kind it took and whether it took the first.

    A champion kill is credited to the killer's team, a monster to the event's
    team and a building to every team but its owner.  Killers that are no
    participant (0: minions and turrets) and teams that aren't in ``teams``
    earn no credit.  Events are counted by who did it before they meet the
    other tables, so a match's number of events doesn't matter.
    """
    first = F.min(F.struct("timestamp", "eventid")).alias("first")
    known = events.select("matchid", "eventid", "timestamp", "killerid", "teamid", objective_kind().alias("kind")).filter("kind is not null")
    by = known.withColumn("side", F.when(F.col("kind") == "champion", F.col("killerid")).otherwise(F.col("teamid")))
    done = by.select("matchid", "kind", "side", "eventid", "timestamp").distinct()
    done = materialize(done.groupBy("matchid", "kind", "side").agg(F.count(F.lit(1)).alias("n"), first), "objectives_taken")

    sides = teams.select("matchid", "teamid").distinct()
    killers = participants.select("matchid", F.col("participantid").alias("side"), "teamid").filter("side != 0").distinct()
    kills = done.filter("kind = 'champion'").join(killers, ["matchid", "side"]).join(sides, ["matchid", "teamid"])
    monsters = done.filter("kind in ('dragon', 'baron', 'herald')").withColumnRenamed("side", "teamid").join(sides, ["matchid", "teamid"])
    owners = sides.withColumnRenamed("teamid", "side")
    buildings = done.filter("kind in ('tower', 'inhibitor')").join(owners, ["matchid", "side"]).join(sides, "matchid").filter("teamid != side")
    columns = ["matchid", "teamid", "kind", "n", "first"]
    credited = kills.select(columns).union(monsters.select(columns)).union(buildings.select(columns))
    credited = credited.groupBy("matchid", "teamid", "kind").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    # At most one row for each team and kind of a match.
    credited = credited.withColumn("earliest", F.min("first").over(Window.partitionBy("matchid", "kind")))

    def of(kind: str) -> Column:
        return F.col("kind") == kind

    taken = credited.groupBy("matchid", "teamid").agg(
        *(F.sum(F.when(of(k), F.col("n"))).alias(f"{k}_kills") for k in KINDS),
        *(F.bool_or(of(k) & (F.col("first") == F.col("earliest"))).alias(f"first_{k}") for k in KINDS),
    )
    return teams.join(taken, ["matchid", "teamid"], "left").select(
        "matchid", "teamid", "win",
        *(F.coalesce(f"{k}_kills", F.lit(0)).cast("long").alias(f"{k}_kills") for k in KINDS),
        *(F.coalesce(f"first_{k}", F.lit(False)).alias(f"first_{k}") for k in KINDS),
    )


RATES = ("gold", "xp", "minion")


def player_growth_outliers(frames: DataFrame, participants: DataFrame, valid: DataFrame) -> DataFrame:
    """Per player of a valid match, income a minute and how far it departs from players of the same rank.

    Rates come from the last snapshot.  Their means and spreads by rank are
    partial sums, and the few ranks are then sent to the players, so a rank that
    most players hold stays spread out.
    """
    last = F.max_by(F.struct("totalgold", "xp", (F.col("minionskilled") + F.col("jungleminionskilled")).alias("minions")), "timestamp")
    ends = frames.groupBy("matchid", "participantid").agg(F.max("timestamp").alias("end"), last.alias("last")).filter("end > 0")
    minutes = F.col("end") / F.lit(60_000)
    players = participants.select("matchid", "participantid", F.col("highestachievedseasontier").alias("tier"))
    players = players.join(valid.select("matchid").distinct(), "matchid", "left_semi").join(ends, ["matchid", "participantid"])
    rated = materialize(players.select(
        "matchid", "participantid", "tier", (F.col("last.totalgold") / minutes).alias("gold_rate"),
        (F.col("last.xp") / minutes).alias("xp_rate"), (F.col("last.minions") / minutes).alias("minion_rate"),
    ), "growth_rates")

    usual = rated.groupBy("tier").agg(*(
        F.struct(F.avg(f"{r}_rate").alias("mean"), F.stddev_samp(f"{r}_rate").alias("sd"), (F.min(f"{r}_rate") < F.max(f"{r}_rate")).alias("varies")).alias(r)
        for r in RATES
    ))
    usual = materialize(usual.withColumnRenamed("tier", "rank"), "growth_by_rank")

    def z(r: str) -> Column:
        rate = F.col(f"{r}_rate")
        return F.when(rate.isNotNull(), F.when(F.col(r)["varies"], (rate - F.col(r)["mean"]) / F.col(r)["sd"]).otherwise(0.0)).alias(f"{r}_z")

    return rated.join(usual, F.col("tier").eqNullSafe(F.col("rank")), "left").select(rated.columns + [z(r) for r in RATES])
