"""What the batch jobs leave in the lake, stated in DuckDB SQL. The tests compare both forms."""

from tunelake.sources.sql import CATALOG_FILES, LOG_FILES
from tunelake.star.sql import (
    ALL_LOG_EVENTS,
    ARTIST_SONGS,
    ARTISTS,
    ALL_SONG_RECORDS,
    PLAYS,
    RECORDING_JOIN_CONDITION,
    SONGPLAYS,
    SONGS,
    TIME,
    TIMESTAMPED_PLAYS,
    USERS,
)

JSON_FEED_CTES = f"WITH song_records AS ({CATALOG_FILES}), log_events AS ({LOG_FILES})"

STORED_SONGS = f"SELECT * REPLACE (nullif(artist_id, '') AS artist_id) FROM ({SONGS})"

TABLE_ROW_COUNTS = f"""
SELECT 'songs_table' AS table_name, count(*) AS row_count, count(DISTINCT song_id) AS id_count
FROM ({SONGS})
UNION ALL SELECT 'artists_table', count(*), count(DISTINCT artist_id) FROM ({ARTISTS})
UNION ALL SELECT 'users_table', count(*), count(DISTINCT user_id) FROM ({USERS})
UNION ALL SELECT 'time_table', count(*), count(DISTINCT ts) FROM ({TIME})
UNION ALL SELECT 'songplays_table', count(*), count(DISTINCT song_id) FROM ({SONGPLAYS})
"""

CATALOG_TABLES_FROM_JSON = f"""
{JSON_FEED_CTES}
SELECT 'songs_table' AS table_name, * FROM ({STORED_SONGS})
UNION ALL BY NAME
SELECT 'artists_table' AS table_name, * FROM ({ARTISTS})
"""

SONGPLAYS_FROM_JSON = f"{JSON_FEED_CTES} {SONGPLAYS}"

TABLE_ROW_COUNTS_FROM_JSON = f"{JSON_FEED_CTES} {TABLE_ROW_COUNTS}"

TIME_FROM_LATE_LOG = f"WITH log_events AS (SELECT * FROM late_log_events) {TIME}"

MONTHLY_ROW_COUNTS_FROM_LATE_LOG = f"""
WITH log_events AS (SELECT * FROM late_log_events)
SELECT 'time_table' AS table_name, year, month, count(*) AS row_count FROM ({TIME}) GROUP BY 2, 3
UNION ALL SELECT 'songplays_table', year, month, count(*) FROM ({SONGPLAYS}) GROUP BY 2, 3
"""

ROW_COUNTS_FROM_BOTH_LOGS = f"""
WITH log_events AS ({ALL_LOG_EVENTS}) SELECT table_name, row_count FROM ({TABLE_ROW_COUNTS})
"""

SONGPLAYS_FROM_BOTH_LOGS = f"WITH log_events AS ({ALL_LOG_EVENTS}) {SONGPLAYS}"

BACKFILLED_SONGPLAYS = f"""
WITH unmatched AS (
    SELECT * FROM log_events p
    WHERE NOT EXISTS (SELECT 1 FROM ({ARTIST_SONGS}) c WHERE {RECORDING_JOIN_CONDITION}))
SELECT * FROM (
    WITH log_events AS (SELECT * FROM unmatched), song_records AS ({ALL_SONG_RECORDS}) {SONGPLAYS})
"""

CURRENT_USERS = f"""
WITH log_events AS ({ALL_LOG_EVENTS})
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       ts AS last_ts
FROM ({TIMESTAMPED_PLAYS}) WHERE userId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userId
    ORDER BY ts DESC, level DESC NULLS LAST, lastName DESC NULLS LAST, firstName DESC NULLS LAST,
             gender DESC NULLS LAST) = 1
"""

MERGED_SONGS = f"""
WITH song_records AS (
    SELECT * FROM main.song_records ANTI JOIN song_updates USING (song_id)
    UNION ALL SELECT * FROM song_updates)
{STORED_SONGS}
"""

DENORMALIZED_PLAYS = f"""
WITH songs AS (
    SELECT DISTINCT ON (song_id) song_id, title, duration, year AS release_year FROM song_records
    ORDER BY title NULLS LAST, duration NULLS LAST, year NULLS LAST),
artists AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name, artist_location FROM song_records
    ORDER BY artist_name NULLS LAST, artist_location NULLS LAST),
users AS (
    SELECT DISTINCT ON (userId) userId AS user_id, firstName, lastName, gender FROM ({PLAYS})
    ORDER BY firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST)
SELECT ts, hour, day_of_week, user_id, firstName AS first_name, lastName AS last_name, gender,
       level, song_id, title, duration, release_year, artist_id, artist_name, artist_location
FROM ({SONGPLAYS}) JOIN ({TIME}) USING (ts) JOIN songs USING (song_id)
JOIN artists USING (artist_id) LEFT JOIN users USING (user_id)
"""

ACTIVE_USER_ROW_COUNTS = f"""
WITH stored AS (
    SELECT 'users_table' AS table_name, user_id FROM ({USERS})
    UNION ALL SELECT 'songplays_table', user_id FROM ({SONGPLAYS}))
SELECT table_name, user_id, count(*) AS row_count FROM stored
WHERE coalesce(user_id, '') = ''
   OR user_id IN (SELECT userId FROM log_events WHERE ts >= epoch_ms(TIMESTAMP '2020-02-15'))
GROUP BY 1, 2
"""
