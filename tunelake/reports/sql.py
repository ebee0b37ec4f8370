"""The exact reports stated in DuckDB SQL over the feed extracts. The tests compare both forms."""

from tunelake.star.sql import (
    KNOWN_USER_PLAYS,
    PLAYS,
    RECORDING_JOIN_CONDITION,
    TIMESTAMPED_PLAYS,
    UTC,
    YEAR_MONTH,
)

DAY = f"{UTC}::DATE"
WEEK = f"date_trunc('week', {UTC})::DATE"
LISTENER_COUNT = "count(DISTINCT nullif(userId, ''))"

SONG_IDS = """
SELECT DISTINCT title, artist_name, duration, song_id FROM song_records WHERE song_id IS NOT NULL
"""

ARTIST_IDS = """
SELECT DISTINCT title, artist_name, duration, artist_id FROM song_records WHERE artist_id <> ''
"""

WEEKLY_CHART = f"""
WITH weekly AS (
    SELECT {WEEK} AS week_start, song_id, count(*) AS plays, {LISTENER_COUNT} AS listeners
    FROM ({TIMESTAMPED_PLAYS}) p JOIN ({SONG_IDS}) c ON {RECORDING_JOIN_CONDITION} GROUP BY 1, 2),
ranked AS (
    SELECT *,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS rank
    FROM weekly)
SELECT this.week_start, this.rank, this.song_id, this.plays, this.listeners,
       earlier.rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.song_id = this.song_id AND earlier.week_start = this.week_start - 7
WHERE this.rank <= 40
"""

TOP_ARTISTS_BY_LOCATION = f"""
SELECT location,
       (row_number() OVER (
           PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))::INT AS rank,
       artist_id, listeners, plays
FROM (SELECT location, artist_id, {LISTENER_COUNT} AS listeners, count(*) AS plays
      FROM ({PLAYS}) p JOIN ({ARTIST_IDS}) c ON {RECORDING_JOIN_CONDITION}
      WHERE location IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 5
"""

ARTIST_STATEMENTS = f"""
SELECT *, plays / sum(plays) OVER (PARTITION BY year, month) AS share
FROM (SELECT artist_id, {YEAR_MONTH}, count(*) AS plays,
             count(*) FILTER (level = 'paid') AS paid_plays, {LISTENER_COUNT} AS listeners,
             sum(length) AS seconds
      FROM ({TIMESTAMPED_PLAYS}) p JOIN ({ARTIST_IDS}) c ON {RECORDING_JOIN_CONDITION} GROUP BY 1, 2, 3)
"""

PLAYS_BY_DECADE = f"""
SELECT level, decade, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM ({PLAYS}) p
JOIN (SELECT title, artist_name, duration, min(year) FILTER (year > 0) // 10 * 10 AS decade
      FROM song_records GROUP BY 1, 2, 3) c ON {RECORDING_JOIN_CONDITION}
GROUP BY level, decade
"""

PLAYS_BY_ORIGIN = f"""
SELECT floor(artist_latitude)::INT AS cell_latitude, floor(artist_longitude)::INT AS cell_longitude,
       count(DISTINCT play) AS plays, count(DISTINCT nullif(artist_id, '')) AS artists
FROM (SELECT *, row_number() OVER () AS play FROM ({PLAYS})) p
JOIN song_records c ON {RECORDING_JOIN_CONDITION}
WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
GROUP BY 1, 2
"""

CATALOG_COVERAGE = f"""
SELECT artist_id, count(DISTINCT song_id) AS songs,
       count(DISTINCT song_id) FILTER (played) AS played_songs, played_songs / songs AS coverage
FROM (SELECT *, EXISTS (SELECT 1 FROM ({PLAYS}) p WHERE {RECORDING_JOIN_CONDITION}) AS played
      FROM song_records c WHERE song_id IS NOT NULL AND artist_id <> '')
GROUP BY artist_id
"""

LISTENING_PROFILES = f"""
WITH played AS (SELECT *, userId AS user_id, {DAY} AS day FROM ({KNOWN_USER_PLAYS})),
favourites AS (
    SELECT user_id, artist AS top_artist FROM played WHERE artist IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1),
streaks AS (
    SELECT user_id, max(days) AS longest_streak
    FROM (SELECT user_id, count(DISTINCT day) AS days
          FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
                FROM played)
          GROUP BY user_id, run)
    GROUP BY user_id)
SELECT user_id, count(*) AS plays, coalesce(sum(length), 0) AS seconds,
       count(DISTINCT artist) AS artists, top_artist, count(DISTINCT day) AS active_days,
       longest_streak
FROM played JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_artist, longest_streak
"""

AUDIENCE_CUBE = f"""
SELECT grouping(month_start, level, gender)::INT AS rolled_up, month_start, level, gender,
       count(*) AS plays, {LISTENER_COUNT} AS listeners
FROM (SELECT *, date_trunc('month', {UTC})::DATE AS month_start FROM ({TIMESTAMPED_PLAYS}))
GROUP BY CUBE (month_start, level, gender) HAVING count(*) > 0
"""

ACTIVE_LISTENERS = f"""
WITH visits AS (
    SELECT *, min(visit) OVER (PARTITION BY userId) AS first_visit
    FROM (SELECT DISTINCT userId, {DAY} AS visit FROM ({KNOWN_USER_PLAYS})))
SELECT day, count(DISTINCT userId) FILTER (visit = day) AS listeners_1d,
       count(DISTINCT userId) FILTER (visit > day - 7) AS listeners_7d,
       count(DISTINCT userId) AS listeners_28d,
       count(DISTINCT userId) FILTER (first_visit = day) AS new_listeners
FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 27 AND day
GROUP BY day
"""

COHORT_RETENTION = f"""
WITH weeks AS (SELECT DISTINCT userId, {WEEK} AS week FROM ({KNOWN_USER_PLAYS})),
cohorts AS (
    SELECT userId, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY userId)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS listeners,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (userId) GROUP BY cohort_week, week_offset, cohort_size
"""

TIER_CONVERSION = f"""
WITH played AS ({KNOWN_USER_PLAYS}),
starts AS (SELECT userId, min(ts) AS ts FROM played WHERE level = 'free' GROUP BY userId)
SELECT {WEEK} AS start_week, count(*) AS free_users, count(wait) AS converted,
       count(wait) / count(*) AS conversion_rate, median(wait::DOUBLE) / 3600000 AS median_hours
FROM (SELECT ts, (SELECT min(p.ts) FROM played p
                  WHERE p.userId = s.userId AND p.level = 'paid' AND p.ts > s.ts) - ts AS wait
      FROM starts s)
GROUP BY 1
"""

PLATFORM_SHARE = rf"""
SELECT *, plays / sum(plays) OVER (PARTITION BY year, month) AS share
FROM (SELECT {YEAR_MONTH},
             coalesce(nullif(trim(regexp_extract(userAgent, '\(([^;)]*)', 1), ' '), ''), 'unknown')
                 AS platform,
             count(*) AS plays, {LISTENER_COUNT} AS listeners
      FROM ({TIMESTAMPED_PLAYS}) GROUP BY 1, 2, 3)
"""

SESSION_SUMMARIES = """
SELECT userId AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, min(ts) AS start_ts, max(ts) AS end_ts,
       list(page ORDER BY ts, itemInSession NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, itemInSession NULLS FIRST, page NULLS FIRST)[-1] AS exit_page,
       coalesce(max(itemInSession) - min(itemInSession) + 1 - count(DISTINCT itemInSession), 0)
           AS missing_items
FROM log_events WHERE userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

SKIP_LABELLED_PLAYS = f"""
SELECT *, lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts, artist, song, length) - ts
              < length * 500 AS skipped
FROM (SELECT DISTINCT userId AS user_id, sessionId AS session_id, ts, artist, song, length
      FROM ({KNOWN_USER_PLAYS}))
WHERE COLUMNS(*) IS NOT NULL
QUALIFY skipped IS NOT NULL
"""

SKIP_RATES = f"""
SELECT artist, song, count(*) AS judged, count(*) FILTER (skipped) AS skips,
       skips / judged AS skip_rate
FROM ({SKIP_LABELLED_PLAYS}) GROUP BY artist, song
"""

PLAYS_WITH_NEXT = f"""
SELECT artist, song, lead(artist) OVER visit AS next_artist, lead(song) OVER visit AS next_song
FROM (SELECT DISTINCT userId, sessionId, ts, artist, song FROM ({KNOWN_USER_PLAYS}))
WHERE COLUMNS(*) IS NOT NULL
WINDOW visit AS (PARTITION BY userId, sessionId ORDER BY ts, artist, song)
"""

SONG_TRANSITIONS = f"""
SELECT artist, song, next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM ({PLAYS_WITH_NEXT}) WHERE next_song IS NOT NULL GROUP BY 1, 2, 3, 4
"""

PLAYS_BY_WEEKDAY_HOUR = f"""
SELECT day_of_week::INT AS day_of_week, hour::INT AS hour, count(ts) AS plays,
       count(*) FILTER (level = 'free') AS free_plays,
       count(*) FILTER (level = 'paid') AS paid_plays
FROM (SELECT range // 24 + 1 AS day_of_week, range % 24 AS hour FROM range(168))
LEFT JOIN ({TIMESTAMPED_PLAYS}) ON dayofweek({UTC}) + 1 = day_of_week AND hour({UTC}) = hour
GROUP BY 1, 2
"""

DAILY_PEAKS = f"""
WITH played AS ({TIMESTAMPED_PLAYS} AND length > 0),
changes AS (
    SELECT ts, 1 AS change FROM played
    UNION ALL SELECT ts + ceil(length)::BIGINT * 1000, -1 FROM played
    UNION ALL SELECT epoch_ms({DAY}::TIMESTAMP), 0 FROM played),
levels AS (SELECT ts, sum(sum(change)) OVER (ORDER BY ts) AS running FROM changes GROUP BY ts)
SELECT {DAY} AS day, running::BIGINT AS peak, ts AS peak_ts
FROM levels WHERE day IN (SELECT {DAY} FROM played)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY running DESC, ts) = 1
"""

SONG_FEEDBACK = f"""
WITH reactions AS (
    SELECT DISTINCT userId, sessionId, ts, page FROM log_events WHERE page IN ('Like', 'Dislike')),
attributed AS (
    SELECT userId, r.page, artist, song
    FROM reactions r JOIN ({KNOWN_USER_PLAYS}) p USING (userId, sessionId) WHERE p.ts < r.ts
    QUALIFY row_number() OVER (
        PARTITION BY userId, sessionId, r.ts, r.page
        ORDER BY p.ts DESC, artist DESC NULLS LAST, song DESC NULLS LAST) = 1)
SELECT artist, song, count(*) FILTER (page = 'Like') AS likes,
       count(*) FILTER (page = 'Dislike') AS dislikes, count(DISTINCT userId) AS users
FROM attributed WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2
"""
