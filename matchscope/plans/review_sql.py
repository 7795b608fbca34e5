"""Reference SQL (DuckDB dialect) for the review jobs."""

from matchscope.plans.exploration_sql import _LATEST
from matchscope.plans.segmentation_sql import _FEATURE_NAMES, _FIGHTS, _MODEL, _SEGMENTS, _WINDOW_STATS

FIGHT_DURATION_PROFILE = "WITH" + _FIGHTS + r""",
members AS (
    SELECT matchid, timestamp, linked,
           count(*) FILTER (WHERE linked AND NOT coalesce(prev_linked, false)) OVER (PARTITION BY matchid ORDER BY timestamp, eventid) AS run_number
    FROM runs
),
lengths AS (
    SELECT matchid, run_number, max(timestamp) - min(timestamp) AS duration_ms, count(*) AS linked_kills
    FROM members WHERE linked GROUP BY ALL
)
SELECT r.matchid, 'Z_TEAM_FIGHT_' || CAST(run_number - 1 AS VARCHAR) AS segment, r.eventid AS anchor_eventid, duration_ms, linked_kills
FROM run_starts r JOIN lengths USING (matchid, run_number) WHERE run_number >= 2"""

FIGHT_SPLIT_REPORT = "WITH RECURSIVE" + _FIGHTS + r""",
placed AS (SELECT matchid, eventid, timestamp, x, y FROM steps WHERE x IS NOT NULL AND y IS NOT NULL),
close_kills AS (
    SELECT a.eventid, b.eventid AS other
    FROM placed a JOIN placed b ON a.matchid = b.matchid AND abs(a.timestamp - b.timestamp) <= 60000
     AND sqrt((a.x::DOUBLE - b.x) ** 2 + (a.y::DOUBLE - b.y) ** 2) < 5000
),
reached AS (
    SELECT eventid, eventid AS member FROM placed
    UNION
    SELECT r.eventid, c.other FROM reached r JOIN close_kills c ON c.eventid = r.member
),
fight_of AS (SELECT eventid, min(member) AS fight FROM reached GROUP BY ALL)
SELECT p.matchid, min_by(p.eventid, (p.timestamp, p.eventid)) AS first_eventid, min(p.timestamp) AS start_ms, max(p.timestamp) AS end_ms,
       count(*) AS kills, count(f.anchor_eventid) AS windows
FROM placed p JOIN fight_of USING (eventid) LEFT JOIN fights f ON f.matchid = p.matchid AND f.anchor_eventid = p.eventid
GROUP BY p.matchid, fight HAVING count(*) > 1"""

SNAPSHOT_COVERAGE_AUDIT = "WITH" + _SEGMENTS + r""",
member_frames AS (
    SELECT s.matchid, s.segment, s.anchor_eventid, f.participantid, f.timestamp, f.xp
    FROM segs s JOIN (SELECT DISTINCT matchid, participantid, timestamp, xp FROM participant_frames) f
      ON f.matchid = s.matchid AND f.timestamp > s.start_time AND f.timestamp <= s.end_time
),
edges AS (
    SELECT matchid, segment, anchor_eventid, count(DISTINCT timestamp) AS times, min(timestamp) AS lo, max(timestamp) AS hi
    FROM member_frames GROUP BY ALL
),
one_sided AS (
    SELECT m.matchid, m.segment, m.anchor_eventid, m.participantid
    FROM member_frames m JOIN edges e USING (matchid, segment, anchor_eventid)
    WHERE m.xp IS NOT NULL AND m.timestamp IN (e.lo, e.hi) AND e.times >= 2
    GROUP BY ALL HAVING count(DISTINCT m.timestamp) = 1
),
uneven AS (SELECT matchid, segment, anchor_eventid, count(*) AS uneven FROM one_sided GROUP BY ALL)
SELECT s.matchid, s.segment, s.anchor_eventid, coalesce(e.times, 0) AS snapshot_times, coalesce(u.uneven, 0) AS uneven_participants,
       coalesce(e.times, 0) >= 2 AND u.uneven IS NULL AS reliable
FROM segs s LEFT JOIN edges e USING (matchid, segment, anchor_eventid) LEFT JOIN uneven u USING (matchid, segment, anchor_eventid)"""

_KIND_NAMES = ["champion", "tower", "inhibitor", "dragon", "baron", "herald"]

TEAM_OBJECTIVE_SUMMARY = r"""
WITH ev AS (
    SELECT DISTINCT eventid, matchid, timestamp, killerid, teamid,
        CASE WHEN eventtype = 'CHAMPION_KILL' THEN 'champion'
             WHEN eventtype = 'BUILDING_KILL' AND buildingtype = 'TOWER_BUILDING' THEN 'tower'
             WHEN eventtype = 'BUILDING_KILL' AND buildingtype = 'INHIBITOR_BUILDING' THEN 'inhibitor'
             WHEN eventtype = 'ELITE_MONSTER_KILL' AND monstertype = 'DRAGON' THEN 'dragon'
             WHEN eventtype = 'ELITE_MONSTER_KILL' AND monstertype = 'BARON_NASHOR' THEN 'baron'
             WHEN eventtype = 'ELITE_MONSTER_KILL' AND monstertype = 'RIFTHERALD' THEN 'herald' END AS kind
    FROM game_events
),
credited AS (
    SELECT e.matchid, t.teamid, e.kind, e.timestamp, e.eventid
    FROM ev e JOIN participants p ON p.matchid = e.matchid AND p.participantid = e.killerid AND e.killerid <> 0
    JOIN teams t ON t.matchid = p.matchid AND t.teamid = p.teamid WHERE kind = 'champion'
    UNION ALL
    SELECT e.matchid, t.teamid, e.kind, e.timestamp, e.eventid
    FROM ev e JOIN teams t ON t.matchid = e.matchid AND t.teamid = e.teamid WHERE kind IN ('dragon', 'baron', 'herald')
    UNION ALL
    SELECT e.matchid, t.teamid, e.kind, e.timestamp, e.eventid
    FROM ev e JOIN teams o ON o.matchid = e.matchid AND o.teamid = e.teamid
    JOIN teams t ON t.matchid = e.matchid AND t.teamid <> e.teamid WHERE kind IN ('tower', 'inhibitor')
),
ranked AS (SELECT *, rank() OVER (PARTITION BY matchid, kind ORDER BY timestamp, eventid) = 1 AS is_first FROM credited)
SELECT t.matchid, t.teamid, t.win, """ + ", ".join(
    [f"count(r.eventid) FILTER (WHERE r.kind = '{k}') AS {k}_kills" for k in _KIND_NAMES]
    + [f"coalesce(bool_or(r.is_first) FILTER (WHERE r.kind = '{k}'), false) AS first_{k}" for k in _KIND_NAMES]
) + "\nFROM teams t LEFT JOIN ranked r USING (matchid, teamid) GROUP BY t.matchid, t.teamid, t.win"

PLAYER_GROWTH_OUTLIERS = "WITH" + _LATEST + r""",
final AS (
    SELECT DISTINCT matchid, participantid, timestamp / 60000.0 AS minutes, totalgold, xp, minionskilled + jungleminionskilled AS minions
    FROM participant_frames QUALIFY rank() OVER (PARTITION BY matchid, participantid ORDER BY timestamp DESC) = 1
),
rates AS (
    SELECT matchid, participantid, highestachievedseasontier AS tier,
           CAST(totalgold AS DOUBLE) / minutes AS gold_rate, CAST(xp AS DOUBLE) / minutes AS xp_rate, CAST(minions AS DOUBLE) / minutes AS minion_rate
    FROM participants JOIN final USING (matchid, participantid) JOIN latest USING (matchid)
    WHERE minutes > 0 AND matchmode = 'CLASSIC' AND season = 'SEASON2018' AND frameinterval IS NOT NULL
)
SELECT *, """ + ", ".join(
    f"CASE WHEN {r}_rate IS NOT NULL THEN CASE WHEN min({r}_rate) OVER w < max({r}_rate) OVER w "
    f"THEN ({r}_rate - avg({r}_rate) OVER w) / stddev_samp({r}_rate) OVER w ELSE 0 END END AS {r}_z"
    for r in ("gold", "xp", "minion")
) + "\nFROM rates WINDOW w AS (PARTITION BY tier)"

SEGMENT_FEATURE_DRIFT = "WITH" + _WINDOW_STATS + "," + _LATEST + r""",
dated AS (
    SELECT f.* REPLACE (f.timestamp / 60000.0 AS timestamp), season, array_to_string(string_split(matchversion, '.')[1:2], '.') AS patch
    FROM features f JOIN latest USING (matchid)
)
""" + "\nUNION ALL ".join(
    f"SELECT '{p}' AS period_type, {p} AS period, '{c}' AS feature, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM dated GROUP BY {p}"
    for p in ("season", "patch") for c in _FEATURE_NAMES
)

_Z = {c: f"CASE WHEN coalesce({c}_sd, 0) = 0 THEN 0.0 ELSE abs(m.{c} - {c}_mean) / {c}_sd END" for c in _FEATURE_NAMES}

MATCH_REVIEW = "WITH" + _MODEL + ", sizes AS (SELECT m.matchid, m.segment, m.anchor_eventid, [" + ", ".join(_Z.values()) + r"""] AS z FROM model m, moments)
SELECT f.*, """ + str(_FEATURE_NAMES) + r"""[list_position(list_transform(z, lambda v: v >= list_max(z) - 1e-9), true)] AS top_feature, list_max(z) AS top_deviation
FROM features f JOIN sizes USING (matchid, segment, anchor_eventid) WHERE matchid = 2999000017"""

LONGEST_IDLE_SPELLS = r"""
WITH f AS (SELECT DISTINCT matchid, participantid, timestamp, minionskilled AS a, jungleminionskilled AS b FROM participant_frames),
signs AS (
    SELECT matchid, participantid, timestamp FROM game_events
    UNION SELECT matchid, killerid, timestamp FROM game_events
    UNION SELECT matchid, assistingparticipantid, timestamp FROM game_events JOIN event_assists USING (eventid)
    UNION SELECT matchid, participantid, timestamp FROM f
    QUALIFY a > lag(a) OVER (PARTITION BY matchid, participantid ORDER BY timestamp) OR b > lag(b) OVER (PARTITION BY matchid, participantid ORDER BY timestamp)
),
ends AS (SELECT matchid, max(timestamp) AS hi FROM (SELECT matchid, timestamp FROM game_events UNION ALL SELECT matchid, timestamp FROM f) GROUP BY matchid),
players AS (SELECT DISTINCT matchid, participantid, hi FROM participants JOIN ends USING (matchid)),
stops AS (
    SELECT matchid, participantid, timestamp, 1 AS sign FROM signs SEMI JOIN players USING (matchid, participantid)
    UNION ALL SELECT matchid, participantid, 0, 0 FROM players UNION ALL SELECT matchid, participantid, hi, 0 FROM players
),
gaps AS (
    SELECT *, coalesce(lag(timestamp) OVER w, 0) AS since, timestamp - coalesce(lag(timestamp) OVER w, 0) AS gap
    FROM stops WINDOW w AS (PARTITION BY matchid, participantid ORDER BY timestamp)
)
SELECT matchid, participantid, CAST(sum(sign) AS BIGINT) AS signs, arg_max(since, gap * 1000000000 - since) AS idle_from_ms, max(gap) AS idle_ms
FROM gaps GROUP BY matchid, participantid"""

LOST_GOLD_LEADS = "WITH" + _LATEST + r""",
decided AS (
    SELECT matchid, max(teamid) FILTER (WHERE win = 'Win') AS winner FROM teams
    WHERE teamid IN (100, 200) AND matchid IN (SELECT matchid FROM latest WHERE matchmode = 'CLASSIC' AND season = 'SEASON2018' AND frameinterval IS NOT NULL)
    GROUP BY matchid HAVING count(*) FILTER (WHERE win = 'Win') = 1
),
gold AS (
    SELECT f.matchid, f.timestamp, coalesce(sum(totalgold) FILTER (WHERE teamid = 100), 0) - coalesce(sum(totalgold) FILTER (WHERE teamid = 200), 0) AS lead
    FROM (SELECT DISTINCT matchid, participantid, timestamp, totalgold FROM participant_frames) f JOIN participants USING (matchid, participantid)
    GROUP BY f.matchid, f.timestamp
    HAVING count(*) = (SELECT count(*) FROM participants p WHERE p.matchid = f.matchid)
),
leads AS (
    SELECT matchid, 100 AS teamid, timestamp, lead FROM gold UNION ALL SELECT matchid, 200, timestamp, -lead FROM gold
),
peaks AS (
    SELECT matchid, teamid, winner <> teamid AS lost, max(lead) AS peak_lead, min(timestamp) AS peak_ms
    FROM (SELECT * FROM leads QUALIFY rank() OVER (PARTITION BY matchid, teamid ORDER BY lead DESC) = 1) JOIN decided USING (matchid) GROUP BY ALL
)
SELECT matchid, CAST(teamid AS BIGINT) AS teamid, CAST(peak_lead AS BIGINT) AS peak_lead, peak_ms,
       (SELECT count(*) FROM peaks q WHERE q.peak_lead >= p.peak_lead) AS teams,
       (SELECT avg(CAST(lost AS INTEGER)) FROM peaks q WHERE q.peak_lead >= p.peak_lead) AS lost_share
FROM peaks p WHERE lost AND peak_lead > 0"""
