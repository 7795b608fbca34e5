"""Signs of idle players and thrown games."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.operators.events import distinct_frames
from matchscope.operators.explore import team_gold_timeline
from matchscope.operators.sequences import sequence_context, with_chunk
from matchscope.session import materialize

PLAYER = ["matchid", "participantid"]


def activity(events: DataFrame, assists: DataFrame, frames: DataFrame) -> DataFrame:
    """The times at which each player did something: ``matchid, participantid, timestamp``, without repeats.

    A player acts in events that name them as actor or killer or credit them
    with an assist, and between two snapshots if their minion count has grown.
    """
    acted = [events.select("matchid", F.col(c).alias("participantid"), "timestamp") for c in ("participantid", "killerid")]
    helped = events.select("eventid", "matchid", "timestamp").join(assists, "eventid").select("matchid", F.col("assistingparticipantid").alias("participantid"), "timestamp")
    minions = ["minionskilled", "jungleminionskilled"]
    counts = materialize(with_chunk(distinct_frames(frames, *minions)), "minion_counts")
    steps = sequence_context(counts, PLAYER, ["timestamp"], carry=minions)
    farmed = steps.filter(" or ".join(f"{c} > prev_{c}" for c in minions)).select(*PLAYER, "timestamp")
    return reduce(DataFrame.union, [*acted, helped, farmed]).distinct()


def longest_idle_spells(events: DataFrame, assists: DataFrame, frames: DataFrame, participants: DataFrame) -> DataFrame:
    """Per player the longest time without a sign of activity, from the match's start to its last event or snapshot.

    Of equally long spells the earliest counts.
    """
    ends = events.select("matchid", "timestamp").union(frames.select("matchid", "timestamp")).groupBy("matchid").agg(F.max("timestamp").alias("end"))
    players = participants.select(*PLAYER).distinct().join(ends, "matchid")
    signs = activity(events, assists, frames).join(players.select(*PLAYER), PLAYER, "left_semi").withColumn("sign", F.lit(1))
    edges = players.select(*PLAYER, F.explode(F.array(F.lit(0).cast("long"), "end")).alias("timestamp"), F.lit(0).alias("sign"))
    stops = signs.union(edges).groupBy(*PLAYER, "timestamp").agg(F.max("sign").alias("sign"))
    steps = sequence_context(materialize(with_chunk(stops), "player_activity"), PLAYER, ["timestamp"], carry=["timestamp"])
    # A match that ends at 0 has a single stop and no spell but that of no length.
    since = F.coalesce("prev_timestamp", F.lit(0))
    longest = F.max(F.struct((F.col("timestamp") - since).alias("idle_ms"), (-since).alias("before")))
    found = steps.groupBy(*PLAYER).agg(F.sum("sign").alias("signs"), longest.alias("longest"))
    return found.select(*PLAYER, "signs", (-F.col("longest.before")).alias("idle_from_ms"), "longest.idle_ms")


def lost_gold_leads(frames: DataFrame, participants: DataFrame, teams: DataFrame, valid: DataFrame) -> DataFrame:
    """Matches that a team lost after leading in gold, and how often teams with such a lead lose.

    Only times at which every participant has a snapshot count.  How many teams
    reached a lead follows from running totals over the different peak values,
    whose number is bounded by the gold a match can yield.
    """
    results = teams.filter("teamid in (100, 200)").select("matchid", "teamid", F.coalesce(F.col("win") == "Win", F.lit(False)).alias("won")).distinct()
    decided = results.groupBy("matchid").agg(F.count_if("won").alias("winners"), F.min(F.when(F.col("won"), F.col("teamid"))).alias("winner")).filter("winners = 1")
    decided = decided.join(valid.select("matchid").distinct(), "matchid", "left_semi").select("matchid", "winner")

    players = participants.join(decided, "matchid", "left_semi")
    whole = players.select(*PLAYER).distinct().groupBy("matchid").agg(F.count(F.lit(1)).alias("players"))
    present = frames.join(players.select(*PLAYER).distinct(), PLAYER, "left_semi").select(*PLAYER, "timestamp").distinct()
    times = present.groupBy("matchid", "timestamp").agg(F.count(F.lit(1)).alias("players")).join(whole, ["matchid", "players"], "left_semi")
    gold = team_gold_timeline(frames.join(decided, "matchid", "left_semi"), players).join(times, ["matchid", "timestamp"], "left_semi")

    lead = F.struct(F.col("gold_lead").alias("lead"), (-F.col("timestamp")).alias("before"))
    behind = F.struct((-F.col("gold_lead")).alias("lead"), (-F.col("timestamp")).alias("before"))
    ends = gold.groupBy("matchid").agg(F.max(lead).alias("p100"), F.max(behind).alias("p200")).join(decided, "matchid")
    sides = F.inline(F.array(*(F.struct(F.lit(t).cast("long").alias("teamid"), F.col(f"p{t}.lead").alias("peak_lead"), (-F.col(f"p{t}.before")).alias("peak_ms")) for t in (100, 200))))
    peaks = materialize(ends.select("matchid", "winner", sides).withColumn("lost", F.col("teamid") != F.col("winner")), "gold_peaks")

    at_least = Window.orderBy(F.desc("peak_lead"))
    reached = peaks.groupBy("peak_lead").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("n_lost"))
    reached = reached.select("peak_lead", F.sum("n").over(at_least).alias("teams"), F.sum("n_lost").over(at_least).alias("lost_teams"))
    return peaks.filter("lost and peak_lead > 0").join(reached, "peak_lead").select(
        "matchid", "teamid", "peak_lead", "peak_ms", "teams", (F.col("lost_teams") / F.col("teams")).alias("lost_share")
    )
