"""Reference SQL (DuckDB dialect) for the segmentation jobs, used as a test oracle.

Each constant is a complete query over the raw tables registered as views
under their names.  It restates what a job returns in plain window-function
SQL, without the chunking and bucketing the Spark plans use for scale.
"""

# Distinct champion kills with strictly parsed integer coordinates.
_KILLS = r"""
kills AS (
    SELECT DISTINCT eventid, matchid, timestamp, position
    FROM game_events WHERE eventtype = 'CHAMPION_KILL'
),
kill_pos AS (
    SELECT *,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 1) AS INTEGER) END AS x0,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 2) AS INTEGER) END AS y0
    FROM kills
),
kill_xy AS (
    SELECT eventid, matchid, timestamp,
        CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
        CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y
    FROM kill_pos
),
steps AS (
    SELECT *,
        row_number() OVER w AS kill_number,
        timestamp - lag(timestamp) OVER w AS gap_ms,
        sqrt(power(CAST(x AS DOUBLE) - lag(x) OVER w, 2) + power(CAST(y AS DOUBLE) - lag(y) OVER w, 2)) AS distance
    FROM kill_xy
    WINDOW w AS (PARTITION BY matchid ORDER BY timestamp, eventid)
)"""

# Linked kills, run starts and fights numbered per match.
_FIGHTS = _KILLS + r""",
linked AS (
    SELECT *, coalesce(gap_ms <= 60000 AND distance < 5000, false) AS linked FROM steps
),
runs AS (
    SELECT *, lag(linked) OVER (PARTITION BY matchid ORDER BY timestamp, eventid) AS prev_linked FROM linked
),
run_starts AS (
    SELECT *, row_number() OVER (PARTITION BY matchid ORDER BY timestamp, eventid) AS run_number
    FROM runs WHERE linked AND NOT coalesce(prev_linked, false)
),
fights AS (
    SELECT matchid, 'Z_TEAM_FIGHT_' || CAST(run_number - 1 AS VARCHAR) AS segment, eventid AS anchor_eventid,
           greatest(timestamp - 90000, 0) AS start_time, timestamp + 90000 AS end_time
    FROM run_starts WHERE run_number >= 2
),
fights_all AS (
    SELECT matchid, 'Z_TEAM_FIGHT_' || CAST(run_number AS VARCHAR) AS segment, eventid AS anchor_eventid,
           greatest(timestamp - 90000, 0) AS start_time, timestamp + 90000 AS end_time
    FROM run_starts
)"""

# First objectives, then all segment windows.
_SEGMENTS = _FIGHTS + r""",
first_objectives AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY matchid, eventtype, towertype, buildingtype, monstertype ORDER BY timestamp, eventid) AS rn
        FROM game_events WHERE eventtype IN ('BUILDING_KILL', 'CHAMPION_KILL', 'ELITE_MONSTER_KILL')
    ) WHERE rn = 1
),
objectives AS (
    SELECT matchid,
        CASE WHEN coalesce(monstertype, towertype, eventtype) = 'UNDEFINED_TURRET' THEN 'INHIBITOR'
             ELSE coalesce(monstertype, towertype, eventtype) END AS segment,
        eventid AS anchor_eventid, greatest(timestamp - 90000, 0) AS start_time, timestamp + 90000 AS end_time
    FROM first_objectives
),
segs AS (
    SELECT * FROM objectives UNION ALL SELECT * FROM fights
)"""

# Event counts per window and per-time frame sums with opening/closing snapshots.
_WINDOW_STATS = _SEGMENTS + r""",
counted AS (
    SELECT DISTINCT eventid, matchid, timestamp, eventtype, buildingtype, towertype, monstertype
    FROM game_events WHERE eventtype IN ('BUILDING_KILL', 'CHAMPION_KILL', 'ELITE_MONSTER_KILL', 'ITEM_PURCHASED')
),
counts AS (
    SELECT s.matchid, s.segment, s.anchor_eventid,
        count(*) FILTER (WHERE e.eventtype = 'BUILDING_KILL' AND e.buildingtype <> 'INHIBITOR_BUILDING' AND e.towertype <> 'NEXUS_TURRET') AS building_kills,
        count(*) FILTER (WHERE e.eventtype = 'BUILDING_KILL' AND e.buildingtype = 'INHIBITOR_BUILDING') AS inhibitor_kills,
        count(*) FILTER (WHERE e.eventtype = 'BUILDING_KILL' AND e.towertype = 'NEXUS_TURRET') AS nexus_kills,
        count(*) FILTER (WHERE e.eventtype = 'CHAMPION_KILL') AS champion_kills,
        count(*) FILTER (WHERE e.eventtype = 'ELITE_MONSTER_KILL' AND e.monstertype = 'BARON_NASHOR') AS baron_kills,
        count(*) FILTER (WHERE e.eventtype = 'ELITE_MONSTER_KILL' AND e.monstertype = 'DRAGON') AS dragon_kills,
        count(*) FILTER (WHERE e.eventtype = 'ELITE_MONSTER_KILL' AND e.monstertype = 'RIFTHERALD') AS rift_kills,
        count(*) FILTER (WHERE e.eventtype = 'ITEM_PURCHASED') AS items_purchased,
        count(*) FILTER (WHERE e.eventtype = 'BUILDING_KILL') AS members_building,
        count(*) FILTER (WHERE e.eventtype = 'CHAMPION_KILL') AS members_champion,
        count(*) FILTER (WHERE e.eventtype = 'ELITE_MONSTER_KILL') AS members_monster,
        count(*) FILTER (WHERE e.eventtype = 'ITEM_PURCHASED') AS members_item
    FROM segs s JOIN counted e
      ON e.matchid = s.matchid AND e.timestamp > s.start_time AND e.timestamp <= s.end_time
    GROUP BY s.matchid, s.segment, s.anchor_eventid
),
frame_rows AS (
    SELECT DISTINCT matchid, participantid, timestamp, jungleminionskilled, minionskilled, level, totalgold, xp
    FROM participant_frames
),
frame_sums AS (
    SELECT matchid, timestamp,
        CAST(sum(jungleminionskilled) AS BIGINT) AS jungleminionskilled, CAST(sum(minionskilled) AS BIGINT) AS minionskilled,
        CAST(sum(level) AS BIGINT) AS level, CAST(sum(totalgold) AS BIGINT) AS totalgold, CAST(sum(xp) AS BIGINT) AS xp
    FROM frame_rows GROUP BY matchid, timestamp
),
bounds AS (
    SELECT s.matchid, s.segment, s.anchor_eventid, min(f.timestamp) AS opening_time, max(f.timestamp) AS closing_time
    FROM segs s JOIN frame_sums f
      ON f.matchid = s.matchid AND f.timestamp > s.start_time AND f.timestamp <= s.end_time
    GROUP BY s.matchid, s.segment, s.anchor_eventid
),
snaps AS (
    SELECT b.*,
        o.jungleminionskilled AS o_jungleminionskilled, o.minionskilled AS o_minionskilled, o.level AS o_level,
        o.totalgold AS o_totalgold, o.xp AS o_xp,
        c.jungleminionskilled AS c_jungleminionskilled, c.minionskilled AS c_minionskilled, c.level AS c_level,
        c.totalgold AS c_totalgold, c.xp AS c_xp
    FROM bounds b
    JOIN frame_sums o ON o.matchid = b.matchid AND o.timestamp = b.opening_time
    JOIN frame_sums c ON c.matchid = b.matchid AND c.timestamp = b.closing_time
),
features AS (
    SELECT s.matchid, s.segment, s.anchor_eventid, (s.start_time + s.end_time) / 2.0 AS timestamp,
        CAST(coalesce(n.c_jungleminionskilled - n.o_jungleminionskilled, 0) AS BIGINT) AS jungleminionskilled,
        CAST(coalesce(n.c_minionskilled - n.o_minionskilled, 0) AS BIGINT) AS minionskilled,
        CAST(coalesce(n.c_level - n.o_level, 0) AS BIGINT) AS level,
        CAST(coalesce(n.c_totalgold - n.o_totalgold, 0) AS BIGINT) AS totalgold,
        CAST(coalesce(n.c_xp - n.o_xp, 0) AS BIGINT) AS xp,
        CAST(coalesce(k.building_kills, 0) AS BIGINT) AS building_kills,
        CAST(coalesce(k.inhibitor_kills, 0) AS BIGINT) AS inhibitor_kills,
        CAST(coalesce(k.nexus_kills, 0) AS BIGINT) AS nexus_kills,
        CAST(coalesce(k.champion_kills, 0) AS BIGINT) AS champion_kills,
        CAST(coalesce(k.baron_kills, 0) AS BIGINT) AS baron_kills,
        CAST(coalesce(k.dragon_kills, 0) AS BIGINT) AS dragon_kills,
        CAST(coalesce(k.rift_kills, 0) AS BIGINT) AS rift_kills,
        CAST(coalesce(k.items_purchased, 0) AS BIGINT) AS items_purchased
    FROM segs s
    LEFT JOIN snaps n USING (matchid, segment, anchor_eventid)
    LEFT JOIN counts k USING (matchid, segment, anchor_eventid)
)"""

OBJECTIVE_SEGMENTS = "WITH" + _SEGMENTS + "\nSELECT * FROM objectives"
FIGHT_SEGMENTS = "WITH" + _FIGHTS + "\nSELECT * FROM fights"
FIGHT_SEGMENTS_ALL = "WITH" + _FIGHTS + "\nSELECT * FROM fights_all"
SEGMENT_WINDOWS = "WITH" + _SEGMENTS + "\nSELECT * FROM segs"
EVENT_STEPS = "WITH" + _KILLS + "\nSELECT matchid, eventid, kill_number, timestamp, gap_ms, distance FROM steps"

FIGHT_GRID_SWEEP = "WITH" + _KILLS + r""",
grid AS (
    SELECT CAST(g AS BIGINT) AS max_gap_ms, CAST(d AS BIGINT) AS max_distance
    FROM (VALUES (15000), (30000), (60000)) gs(g), (VALUES (2500), (5000), (7500)) ds(d)
),
flags AS (
    SELECT g.max_gap_ms, g.max_distance, s.matchid, s.timestamp, s.eventid,
           coalesce(s.gap_ms <= g.max_gap_ms AND s.distance < g.max_distance, false) AS linked
    FROM steps s, grid g
),
prev AS (
    SELECT *, lag(linked) OVER (PARTITION BY max_gap_ms, max_distance, matchid ORDER BY timestamp, eventid) AS prev_linked
    FROM flags
),
per_match AS (
    SELECT max_gap_ms, max_distance, matchid, count(*) FILTER (WHERE linked AND NOT coalesce(prev_linked, false)) AS runs
    FROM prev GROUP BY ALL
)
SELECT g.max_gap_ms, g.max_distance, CAST(coalesce(sum(greatest(p.runs - 1, 0)), 0) AS BIGINT) AS fights
FROM grid g LEFT JOIN per_match p USING (max_gap_ms, max_distance)
GROUP BY ALL"""

FIGHT_THRESHOLD_SWEEP = (
    "SELECT max_gap_ms, fights FROM (" + FIGHT_GRID_SWEEP + ") WHERE max_distance = 5000"
)

OBJECTIVE_CHAMPION_KILLS = "WITH" + _WINDOW_STATS + r"""
SELECT o.matchid, o.segment, o.anchor_eventid, o.start_time, o.end_time,
       CAST(coalesce(k.champion_kills, 0) AS BIGINT) AS champion_kills
FROM objectives o LEFT JOIN counts k USING (matchid, segment, anchor_eventid)"""

CLOSING_SNAPSHOT = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid, closing_time AS frame_time,
       c_jungleminionskilled AS jungleminionskilled, c_minionskilled AS minionskilled, c_level AS level,
       c_totalgold AS totalgold, c_xp AS xp
FROM snaps"""

OPENING_SNAPSHOT = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid, opening_time AS frame_time,
       o_jungleminionskilled AS jungleminionskilled, o_minionskilled AS minionskilled, o_level AS level,
       o_totalgold AS totalgold, o_xp AS xp
FROM snaps"""

SNAPSHOT_DELTAS = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid,
       c_jungleminionskilled - o_jungleminionskilled AS jungleminionskilled, c_minionskilled - o_minionskilled AS minionskilled,
       c_level - o_level AS level, c_totalgold - o_totalgold AS totalgold, c_xp - o_xp AS xp
FROM snaps"""

BUILDING_KILL_COUNTS = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid, CAST(building_kills AS BIGINT) AS building_kills,
       CAST(inhibitor_kills AS BIGINT) AS inhibitor_kills, CAST(nexus_kills AS BIGINT) AS nexus_kills
FROM counts WHERE members_building > 0"""

CHAMPION_KILL_COUNTS = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid, CAST(champion_kills AS BIGINT) AS champion_kills
FROM counts WHERE members_champion > 0"""

MONSTER_KILL_COUNTS = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid, CAST(baron_kills AS BIGINT) AS baron_kills,
       CAST(dragon_kills AS BIGINT) AS dragon_kills, CAST(rift_kills AS BIGINT) AS rift_kills
FROM counts WHERE members_monster > 0"""

ITEM_PURCHASE_COUNTS = "WITH" + _WINDOW_STATS + r"""
SELECT matchid, segment, anchor_eventid, CAST(items_purchased AS BIGINT) AS items_purchased
FROM counts WHERE members_item > 0"""

SEGMENT_FEATURES = "WITH" + _WINDOW_STATS + "\nSELECT * FROM features"

SEGMENT_LABEL_BOUNDS = "WITH" + _SEGMENTS + "\nSELECT min(segment) AS first_label, max(segment) AS last_label FROM segs"

# The largest match: most distinct events, smallest id on ties.
LARGEST_MATCH = r"""(
    SELECT matchid FROM (SELECT DISTINCT matchid, eventid FROM game_events)
    GROUP BY matchid ORDER BY count(*) DESC, matchid LIMIT 1
)"""

SEGMENT_TIMELINE = "WITH" + _SEGMENTS + r"""
SELECT matchid, segment, anchor_eventid, start_time, end_time,
       CAST(round(CAST(start_time AS DECIMAL(20, 0)) / 60000) AS INTEGER) AS start_min
FROM segs WHERE matchid = """ + LARGEST_MATCH + r"""
ORDER BY start_time, segment, anchor_eventid LIMIT 1000"""

MATCH_SEGMENT_SUMMARY = "WITH" + _WINDOW_STATS + r""",
o AS (SELECT matchid, count(*) AS n FROM objectives GROUP BY matchid),
f AS (SELECT matchid, count(*) AS n FROM fights GROUP BY matchid)
SELECT x.matchid,
       CAST(coalesce(o.n, 0) + coalesce(f.n, 0) AS BIGINT) AS segments,
       CAST(coalesce(o.n, 0) AS BIGINT) AS objective_segments,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fight_segments,
       avg(x.champion_kills) AS mean_champion_kills, max(x.champion_kills) AS max_champion_kills
FROM features x LEFT JOIN o USING (matchid) LEFT JOIN f USING (matchid)
GROUP BY x.matchid, o.n, f.n"""

TEAM_SNAPSHOT_DELTAS = "WITH" + _WINDOW_STATS + r""",
teams_of AS (SELECT DISTINCT matchid, participantid, teamid FROM participants),
team_rows AS (
    SELECT r.*, t.teamid FROM frame_rows r JOIN teams_of t USING (matchid, participantid)
),
team_sums AS (
    SELECT matchid, timestamp, teamid,
        sum(jungleminionskilled) AS jungleminionskilled, sum(minionskilled) AS minionskilled, sum(level) AS level,
        sum(totalgold) AS totalgold, sum(xp) AS xp
    FROM team_rows GROUP BY ALL
),
grid AS (
    SELECT b.*, t.teamid FROM bounds b JOIN (SELECT DISTINCT matchid, teamid FROM teams_of) t USING (matchid)
)
SELECT g.matchid, g.segment, g.anchor_eventid, g.teamid,
    CAST(coalesce(c.jungleminionskilled, 0) - coalesce(o.jungleminionskilled, 0) AS BIGINT) AS jungleminionskilled,
    CAST(coalesce(c.minionskilled, 0) - coalesce(o.minionskilled, 0) AS BIGINT) AS minionskilled,
    CAST(coalesce(c.level, 0) - coalesce(o.level, 0) AS BIGINT) AS level,
    CAST(coalesce(c.totalgold, 0) - coalesce(o.totalgold, 0) AS BIGINT) AS totalgold,
    CAST(coalesce(c.xp, 0) - coalesce(o.xp, 0) AS BIGINT) AS xp
FROM grid g
LEFT JOIN team_sums o ON o.matchid = g.matchid AND o.teamid = g.teamid AND o.timestamp = g.opening_time
LEFT JOIN team_sums c ON c.matchid = g.matchid AND c.teamid = g.teamid AND c.timestamp = g.closing_time"""

FIGHT_PARTICIPATION = "WITH" + _FIGHTS + r""",
kill_rows AS (
    SELECT DISTINCT eventid, matchid, timestamp, killerid, victimid FROM game_events WHERE eventtype = 'CHAMPION_KILL'
),
members AS (
    SELECT f.matchid, f.segment, f.anchor_eventid, k.eventid, k.killerid, k.victimid
    FROM fights f JOIN kill_rows k ON k.matchid = f.matchid AND k.timestamp > f.start_time AND k.timestamp <= f.end_time
),
credits AS (
    SELECT DISTINCT m.matchid, m.segment, m.anchor_eventid, a.eventid, a.assistingparticipantid
    FROM members m JOIN event_assists a USING (eventid)
),
players AS (
    SELECT matchid, segment, anchor_eventid, killerid AS p FROM members
    UNION ALL SELECT matchid, segment, anchor_eventid, victimid FROM members
    UNION ALL SELECT matchid, segment, anchor_eventid, assistingparticipantid FROM credits
)
SELECT f.matchid, f.segment, f.anchor_eventid,
    CAST((SELECT count(*) FROM members m WHERE m.matchid = f.matchid AND m.segment = f.segment AND m.anchor_eventid = f.anchor_eventid) AS BIGINT) AS champion_kills,
    CAST((SELECT count(*) FROM credits c WHERE c.matchid = f.matchid AND c.segment = f.segment AND c.anchor_eventid = f.anchor_eventid) AS BIGINT) AS assist_credits,
    CAST((SELECT count(DISTINCT p) FROM players q WHERE q.matchid = f.matchid AND q.segment = f.segment AND q.anchor_eventid = f.anchor_eventid AND q.p IS NOT NULL AND q.p <> 0) AS BIGINT) AS participants
FROM fights f"""

FEATURE_CSV_EXPORT = SEGMENT_FEATURES

FEATURE_CSV_LOAD = (
    "SELECT * REPLACE (timestamp / 60000.0 AS timestamp) FROM (" + SEGMENT_FEATURES + ")"
)

_FEATURE_NAMES = [
    "timestamp", "jungleminionskilled", "minionskilled", "level", "totalgold", "xp", "building_kills",
    "inhibitor_kills", "nexus_kills", "champion_kills", "baron_kills", "dragon_kills", "rift_kills", "items_purchased",
]

# Model matrix: window time in minutes, counts and deltas as doubles.
_MODEL = _WINDOW_STATS + r""",
model AS (
    SELECT matchid, segment, anchor_eventid, timestamp / 60000.0 AS timestamp, """ + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURE_NAMES[1:]) + r"""
    FROM features
),
moments AS (
    SELECT count(*) AS n, """ + ", ".join(
    f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_sd" for c in _FEATURE_NAMES) + r"""
    FROM model
)"""

FEATURE_MOMENTS = "WITH" + _MODEL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, n, {c}_mean AS mean, {c}_sd AS stddev FROM moments" for c in _FEATURE_NAMES
)

STANDARDIZE_FEATURES = "WITH" + _MODEL + "\nSELECT matchid, segment, anchor_eventid, " + ", ".join(
    f"CASE WHEN {c}_sd IS NULL OR {c}_sd = 0 THEN 0.0 ELSE ({c} - {c}_mean) / {c}_sd END AS {c}" for c in _FEATURE_NAMES
) + "\nFROM model, moments"
