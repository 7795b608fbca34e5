"""Reference SQL (DuckDB dialect) for the exploration and data-quality jobs."""

from matchscope.plans.segmentation_sql import LARGEST_MATCH, SEGMENT_FEATURES

_EVENT_COLUMNS = (
    "eventid, matchid, timestamp, eventtype, participantid, killerid, victimid, teamid, ascendedtype, "
    "buildingtype, lanetype, leveluptype, monstertype, towertype, wardtype, skillslot, itemid, position, ingest_time"
)

EVENT_PROFILE = r"""
SELECT eventtype, ascendedtype, buildingtype, lanetype, leveluptype, monstertype, towertype, wardtype,
       count(*) AS events, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT DISTINCT eventid, timestamp, eventtype, ascendedtype, buildingtype, lanetype, leveluptype, monstertype, towertype, wardtype
      FROM game_events)
GROUP BY ALL
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST, 6 NULLS LAST, 7 NULLS LAST, 8 NULLS LAST"""

MATCH_TIMELINE = (
    "SELECT DISTINCT " + _EVENT_COLUMNS + " FROM game_events WHERE matchid = " + LARGEST_MATCH
    + " ORDER BY timestamp, eventid"
)

PARTICIPANT_TIMELINE = r"""
WITH p AS (SELECT matchid, participantid FROM participant_frames GROUP BY ALL
           ORDER BY count(*) DESC, matchid NULLS FIRST, participantid NULLS FIRST LIMIT 1)
SELECT DISTINCT ON (timestamp) matchid, participantid, timestamp, level, xp, totalgold, currentgold, minionskilled,
       jungleminionskilled, position
FROM participant_frames
WHERE (matchid, participantid) IN (SELECT matchid, participantid FROM p)
ORDER BY timestamp DESC LIMIT 1000"""

OBJECTIVE_TIMING = r"""
SELECT eventtype, towertype, avg(timestamp) AS avg_time, count(*) AS kills
FROM (SELECT DISTINCT eventid, eventtype, towertype, timestamp FROM game_events
      WHERE eventtype = 'BUILDING_KILL' AND buildingtype = 'TOWER_BUILDING')
GROUP BY ALL ORDER BY avg_time"""

MATCH_EVENT_VOLUME = r"""
WITH per AS (SELECT matchid, count(*) AS events FROM (SELECT DISTINCT matchid, eventid FROM game_events) GROUP BY matchid),
tot AS (SELECT sum(events) AS total FROM per)
SELECT CAST(row_number() OVER (ORDER BY events DESC, matchid) AS INTEGER) AS rank, matchid, events,
       events / (SELECT total FROM tot) AS share
FROM per ORDER BY events DESC, matchid LIMIT 20"""

EVENT_MINUTE_HISTOGRAM = r"""
SELECT eventtype, CAST(floor(timestamp / 60000) AS BIGINT) AS minute, count(*) AS events, count(DISTINCT matchid) AS matches
FROM (SELECT DISTINCT eventid, matchid, eventtype, timestamp FROM game_events)
GROUP BY ALL"""

MATCH_OBJECTIVE_TIMELINE = r"""
SELECT matchid,
    min(timestamp) FILTER (WHERE eventtype = 'CHAMPION_KILL') AS first_kill_ms,
    min(timestamp) FILTER (WHERE eventtype = 'BUILDING_KILL' AND buildingtype = 'TOWER_BUILDING') AS first_tower_ms,
    min(timestamp) FILTER (WHERE eventtype = 'BUILDING_KILL' AND buildingtype = 'INHIBITOR_BUILDING') AS first_inhibitor_ms,
    min(timestamp) FILTER (WHERE eventtype = 'ELITE_MONSTER_KILL' AND monstertype = 'DRAGON') AS first_dragon_ms,
    min(timestamp) FILTER (WHERE eventtype = 'ELITE_MONSTER_KILL' AND monstertype = 'BARON_NASHOR') AS first_baron_ms,
    min(timestamp) FILTER (WHERE eventtype = 'ELITE_MONSTER_KILL' AND monstertype = 'RIFTHERALD') AS first_herald_ms
FROM game_events GROUP BY matchid"""

EVENT_LOOKUP = r"""
WITH target AS (
    SELECT eventid FROM (SELECT DISTINCT eventid, assistingparticipantid FROM event_assists)
    GROUP BY eventid ORDER BY count(*) DESC, eventid LIMIT 1
),
ev AS (SELECT DISTINCT """ + _EVENT_COLUMNS + r""" FROM game_events WHERE eventid = (SELECT eventid FROM target))
SELECT ev.*, coalesce((SELECT list_sort(list_distinct(list(a.assistingparticipantid))) FROM event_assists a
                       WHERE a.eventid = ev.eventid), []) AS assistants
FROM ev"""

TEAM_GOLD_TIMELINE = r"""
WITH rows AS (
    SELECT DISTINCT f.matchid, f.participantid, f.timestamp, f.totalgold, f.xp, p.teamid
    FROM (SELECT DISTINCT matchid, participantid, timestamp, totalgold, xp FROM participant_frames) f
    JOIN (SELECT DISTINCT matchid, participantid, teamid FROM participants) p USING (matchid, participantid)
)
SELECT matchid, timestamp,
    CAST(coalesce(sum(totalgold) FILTER (WHERE teamid = 100), 0) AS BIGINT) AS gold_100,
    CAST(coalesce(sum(totalgold) FILTER (WHERE teamid = 200), 0) AS BIGINT) AS gold_200,
    CAST(coalesce(sum(xp) FILTER (WHERE teamid = 100), 0) AS BIGINT) AS xp_100,
    CAST(coalesce(sum(xp) FILTER (WHERE teamid = 200), 0) AS BIGINT) AS xp_200,
    CAST(coalesce(sum(totalgold) FILTER (WHERE teamid = 100), 0) - coalesce(sum(totalgold) FILTER (WHERE teamid = 200), 0) AS BIGINT) AS gold_lead
FROM rows GROUP BY matchid, timestamp"""

DUPLICATE_EVENT_REPORT = r"""
SELECT eventid, min(matchid) AS matchid, count(*) AS copies,
       count(DISTINCT (""" + _EVENT_COLUMNS + r""")) = 1 AS identical
FROM game_events GROUP BY eventid HAVING count(*) > 1"""

# Latest published version of each match: exactly one distinct row at the greatest updated_at.
_LATEST = r"""
versions AS (SELECT DISTINCT * FROM matches),
at_latest AS (
    SELECT v.* FROM versions v
    JOIN (SELECT matchid, max(updated_at) AS mx FROM versions GROUP BY matchid) l
      ON l.matchid = v.matchid AND v.updated_at = l.mx
),
latest AS (
    SELECT * FROM at_latest WHERE matchid IN (SELECT matchid FROM at_latest GROUP BY matchid HAVING count(*) = 1)
),
conflicts AS (
    SELECT * FROM at_latest WHERE matchid IN (SELECT matchid FROM at_latest GROUP BY matchid HAVING count(*) > 1)
)"""

MATCH_VERSIONS_UPSERT = "WITH" + _LATEST + "\nSELECT * FROM latest"

VALID_MATCHES = "WITH" + _LATEST + r"""
SELECT matchid, matchmode, season, frameinterval FROM latest
WHERE matchmode IN ('CLASSIC') AND season IN ('SEASON2018') AND frameinterval IS NOT NULL"""

LATE_EVENT_REPORT = "WITH" + _LATEST + r""",
ev AS (SELECT DISTINCT eventid, matchid, timestamp, ingest_time FROM game_events),
lags AS (
    SELECT ev.matchid, l.matchid IS NOT NULL AS usable,
           epoch_us(ev.ingest_time) - epoch_us(l.matchcreation) - ev.timestamp * 1000 AS lag_us
    FROM ev LEFT JOIN latest l USING (matchid)
)
SELECT matchid, count(*) AS events,
       CASE WHEN bool_or(usable) THEN count(*) FILTER (WHERE lag_us > 3600000000) END AS late_events,
       CASE WHEN bool_or(usable) THEN CAST(floor(max(lag_us) / 1000000) AS BIGINT) END AS max_lag_seconds
FROM lags GROUP BY matchid"""

FRAME_GAP_REPORT = r"""
WITH present AS (SELECT DISTINCT matchid, timestamp, participantid FROM participant_frames),
per_time AS (SELECT matchid, timestamp, count(*) AS participants_present FROM present GROUP BY ALL),
expected AS (SELECT matchid, count(DISTINCT participantid) AS participants_expected FROM present GROUP BY ALL)
SELECT p.matchid, p.timestamp, p.participants_present, e.participants_expected
FROM per_time p JOIN expected e USING (matchid)
WHERE p.participants_present < e.participants_expected"""

POSITION_PARSE = r"""
WITH ev AS (SELECT DISTINCT eventid, matchid, position FROM game_events WHERE position IS NOT NULL),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 1) AS INTEGER) END AS x0,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 2) AS INTEGER) END AS y0
    FROM ev
)
SELECT eventid, matchid, position,
       CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
       CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y,
       x0 IS NOT NULL AND y0 IS NOT NULL AS valid
FROM p"""

PARTICIPANT_STATS_EXPAND = r"""
WITH p AS (
    SELECT *, CASE WHEN participantstats IS NULL THEN NULL
                   WHEN json_valid(participantstats) THEN json_type(participantstats) = 'OBJECT'
                   ELSE false END AS valid
    FROM participants
),
q AS (SELECT *, CASE WHEN valid THEN participantstats END AS js FROM p)
SELECT matchid, participantid, teamid, championid,
    try_cast(js ->> '$.visionscore' AS BIGINT) AS visionscore,
    try_cast(js ->> '$.wardsplaced' AS BIGINT) AS wardsplaced,
    try_cast(js ->> '$.goldspent' AS BIGINT) AS goldspent,
    try_cast(js ->> '$.totaldamagedealttochampions' AS BIGINT) AS totaldamagedealttochampions,
    try_cast(js ->> '$.largestmultikill' AS BIGINT) AS largestmultikill,
    try_cast(js -> '$.items' AS BIGINT[]) AS items,
    valid
FROM q"""

EVENT_INGEST = r"""
WITH ev AS (SELECT DISTINCT """ + _EVENT_COLUMNS + r""" FROM game_events),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 1) AS INTEGER) END AS x0,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 2) AS INTEGER) END AS y0
    FROM ev
)
SELECT """ + _EVENT_COLUMNS + r""",
       CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
       CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y
FROM p"""

FRAME_INGEST = r"""
WITH fr AS (SELECT DISTINCT * FROM participant_frames),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 1) AS INTEGER) END AS x0,
        CASE WHEN regexp_full_match(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)')
             THEN try_cast(regexp_extract(position, '\(\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*\)', 2) AS INTEGER) END AS y0
    FROM fr
)
SELECT matchid, participantid, timestamp, level, xp, totalgold, currentgold, minionskilled, jungleminionskilled, position,
       CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
       CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y
FROM p"""

VALID_MATCH_SEGMENT_FEATURES = (
    "SELECT * FROM (" + SEGMENT_FEATURES + ") f"
    " WHERE f.matchid IN (SELECT matchid FROM (" + VALID_MATCHES + "))"
)

STREAM_EVENT_DEDUP = "SELECT DISTINCT " + _EVENT_COLUMNS + " FROM game_events"

STREAM_LIVE_KILL_COUNTS = "WITH" + _LATEST + r""",
kills AS (SELECT DISTINCT eventid, matchid, timestamp, ingest_time FROM game_events WHERE eventtype = 'CHAMPION_KILL'),
flagged AS (
    SELECT k.matchid, CAST(floor(k.timestamp / 60000) AS BIGINT) AS minute,
           epoch_us(k.ingest_time) <= epoch_us(l.matchcreation) + k.timestamp * 1000 + 900000000 AS on_time
    FROM kills k JOIN latest l USING (matchid)
)
SELECT matchid, minute, count(*) FILTER (WHERE on_time) AS on_time_kills, count(*) FILTER (WHERE NOT on_time) AS late_kills
FROM flagged GROUP BY ALL"""
