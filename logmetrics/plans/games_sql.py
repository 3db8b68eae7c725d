"""Reference SQL (DuckDB dialect) for the game-log jobs over ``game_log``."""

_FIELDS = r"""
gl AS (SELECT file, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM game_log),
gt AS (
  SELECT file, f, f[1] AS event_type,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,[^,]*,[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(regexp_replace(f[2], ',[^,]*,', ' '), '%Y年%-m月%-d日 %-H:%-M:%-S') END AS ts
  FROM gl WHERE len(f) >= 2
),
events AS (
  SELECT file, event_type, ts, f[3] AS ip, f[4] AS player, f[5] AS role, f[6] AS gender,
         CAST(f[7] AS INTEGER) AS level, f[9] AS progress
  FROM gt WHERE len(f) = 9 AND ts IS NOT NULL AND regexp_full_match(f[7], '-?[0-9]+')
    AND try_cast(f[7] AS INTEGER) IS NOT NULL
)"""

_WITH = "WITH" + _FIELDS
_BETWEEN = "ts BETWEEN TIMESTAMP '2024-03-06 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00'"

GAME_LOG_TABLE_SQL = _WITH + "\nSELECT file, event_type, ts, ip, player, role, gender, level, progress FROM events"

GAME_EVENTS_BETWEEN_DATES_SQL = _WITH + f"\nSELECT count(*)::BIGINT AS n FROM gt WHERE {_BETWEEN}"

GAME_EVENTS_BY_TYPE_BETWEEN_SQL = _WITH + f"\nSELECT count(*)::BIGINT AS n FROM gt WHERE {_BETWEEN} AND event_type = '1'"

GAME_EVENTS_PER_TYPE_DAY_SQL = _WITH + """
SELECT event_type, CAST(ts AS DATE) AS day, count(*)::BIGINT AS n FROM events GROUP BY ALL"""

GAME_ACTIVE_PLAYERS_BETWEEN_SQL = _WITH + f"\nSELECT count(DISTINCT player)::BIGINT AS n_players FROM events WHERE {_BETWEEN}"

STREAM_GAME_EVENTS_BETWEEN_SQL = GAME_EVENTS_BETWEEN_DATES_SQL

PLAYER_RETENTION_SQL = _WITH + """,
active AS (SELECT DISTINCT player, CAST(ts AS DATE) AS day FROM events),
firsts AS (SELECT player, min(day) AS first_day FROM active GROUP BY player),
sizes AS (SELECT first_day, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, cohort_size,
       count(*)::BIGINT AS n_players, count(*) / cohort_size AS rate
FROM active JOIN firsts USING (player) JOIN sizes USING (first_day) GROUP BY first_day, day, cohort_size"""
