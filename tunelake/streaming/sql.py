"""DuckDB batch reference queries, used by the tests to verify the streaming jobs' final output."""

from tunelake.sources.sql import LOG_FILES_AT_ANY_DEPTH
from tunelake.star.sql import (
    ALL_LOG_EVENTS,
    ALL_SONG_RECORDS,
    KNOWN_USER_PLAYS,
    SONGPLAYS_DIRECT,
    TIMESTAMPED_PLAYS,
    USERS,
    UTC,
)

DAILY_PAGE_VIEWS = f"""
SELECT {UTC}::DATE AS day, page, count(*) AS events, count(DISTINCT nullif(userId, '')) AS users
FROM ({LOG_FILES_AT_ANY_DEPTH}) GROUP BY 1, 2
"""

USERS_FROM_ALL_LOGS = f"WITH log_events AS ({ALL_LOG_EVENTS}) {USERS}"

FULL_CATALOG_MATCHES = f"WITH song_records AS ({ALL_SONG_RECORDS}) {SONGPLAYS_DIRECT}"

HOURLY_PLAYS = f"""
WITH log_events AS (SELECT DISTINCT * FROM ({ALL_LOG_EVENTS}))
SELECT date_trunc('hour', {UTC}) AS hour_start, level, count(*) AS plays,
       coalesce(sum(length), 0) AS seconds
FROM ({TIMESTAMPED_PLAYS}) GROUP BY 1, 2
"""

LISTENING_SESSIONS = f"""
WITH pauses AS (
    SELECT userId AS user_id, ts, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS pause
    FROM ({KNOWN_USER_PLAYS})),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS spell
    FROM pauses)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays
FROM numbered GROUP BY user_id, spell
"""

TRENDING_SONGS = f"""
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, {UTC}) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           artist, song
    FROM ({TIMESTAMPED_PLAYS}) WHERE artist IS NOT NULL AND song IS NOT NULL)
SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, artist, song))::INT AS rank,
       artist, song, count(*) AS plays
FROM windowed GROUP BY window_start, artist, song QUALIFY rank <= 10
"""
