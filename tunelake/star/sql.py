"""The star tables stated in DuckDB SQL over the feed extracts. The tests compare both forms."""

# Building blocks: the UTC time of `ts`, its calendar units, and the match of a play `p` to a
# catalog record `c`.
UTC = "epoch_ms(ts)"
YEAR_MONTH = f"year({UTC})::INT AS year, month({UTC})::INT AS month"
CALENDAR_UNITS = f"""
    hour({UTC})::INT AS hour, day({UTC})::INT AS day, weekofyear({UTC})::INT AS week,
    month({UTC})::INT AS month, year({UTC})::INT AS year,
    (dayofweek({UTC}) + 1)::INT AS day_of_week
"""
RECORDING_JOIN_CONDITION = (
    "p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration"
)

ALL_LOG_EVENTS = (
    "SELECT * FROM main.log_events UNION ALL SELECT * FROM main.late_log_events"
)

ALL_SONG_RECORDS = (
    "SELECT * FROM main.song_records UNION ALL SELECT * FROM main.song_updates"
)

PLAYS = "SELECT * FROM log_events WHERE page = 'NextSong'"

TIMESTAMPED_PLAYS = f"{PLAYS} AND ts IS NOT NULL"

KNOWN_USER_PLAYS = f"{TIMESTAMPED_PLAYS} AND userId <> ''"

PLAYS_WITH_TIME = f"""
SELECT ts, {YEAR_MONTH}, userId AS user_id, sessionId AS session_id, song, artist, length
FROM ({TIMESTAMPED_PLAYS})
"""

EVENT_TIME_COLUMNS = f"""
SELECT *, ts::DOUBLE / 1000 AS "timestamp", strftime({UTC}, '%Y-%m-%d %H:%M:%S') AS datetime
FROM log_events
"""

SONGS = """
SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
"""

ARTISTS = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

ARTISTS_DOCUMENTED = f"""
SELECT * FROM ({ARTISTS}) AS artists (artist_id, name, location, latitude, longitude)
"""

ARTISTS_CANONICAL = """
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
       count(*) OVER (PARTITION BY artist_id) AS variants,
       (sum(count(*)) OVER (PARTITION BY artist_id))::BIGINT AS records
FROM song_records WHERE artist_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY count(*) DESC, artist_name NULLS LAST, artist_location NULLS LAST,
             artist_latitude NULLS LAST, artist_longitude NULLS LAST) = 1
"""

USERS = f"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({PLAYS}) WHERE userId IS NOT NULL
"""

USER_LEVEL_HISTORY = f"""
WITH log_events AS ({ALL_LOG_EVENTS}),
instants AS (
    SELECT userId AS user_id, ts, max(level) AS level
    FROM ({KNOWN_USER_PLAYS}) WHERE level IS NOT NULL GROUP BY 1, 2),
changes AS (
    SELECT * FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER history)::INT AS version, level, ts AS valid_from,
       lead(ts) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY ts)
"""

TIME = f"""
SELECT ts, strftime({UTC}, '%Y-%m-%d %H:%M:%S') AS start_time, {CALENDAR_UNITS}
FROM ({TIMESTAMPED_PLAYS}) GROUP BY ts
"""

ARTIST_SONGS = f"""
SELECT artist_id, song_id, artist_name, title, duration
FROM ({SONGS}) JOIN ({ARTISTS}) USING (artist_id) WHERE artist_id <> ''
"""

PLAY_DETAILS = """
    userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location,
    userAgent AS user_agent
"""

SONGPLAYS = f"""
SELECT ts, {YEAR_MONTH}, {PLAY_DETAILS}
FROM ({TIMESTAMPED_PLAYS}) p JOIN ({ARTIST_SONGS}) c ON {RECORDING_JOIN_CONDITION}
"""

SONGPLAYS_DEDUPLICATED = f"""
SELECT ts, {YEAR_MONTH}, {PLAY_DETAILS}
FROM (SELECT *, row_number() OVER () AS play FROM ({TIMESTAMPED_PLAYS})) p
JOIN ({ARTIST_SONGS}) c ON {RECORDING_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY play ORDER BY song_id, artist_id) = 1
"""

TIME_DOCUMENTED = f"""
SELECT * EXCLUDE (day_of_week), day_of_week AS weekday
FROM ({TIME}) WHERE ts IN (SELECT ts FROM ({SONGPLAYS}))
"""

SONGPLAYS_DIRECT = f"""
SELECT {UTC} AS start_time, {PLAY_DETAILS} FROM ({PLAYS}) p JOIN song_records c ON {RECORDING_JOIN_CONDITION}
"""

TIME_FROM_SONGPLAYS = f"""
SELECT {UTC} AS start_time, {CALENDAR_UNITS}
FROM ({PLAYS}) p JOIN song_records c ON {RECORDING_JOIN_CONDITION}
"""
