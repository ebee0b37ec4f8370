"""Exact, brute-force DuckDB reference queries that tests compare with the discovery results."""

from tunelake.reports.sql import ARTIST_IDS, SONG_IDS
from tunelake.star.sql import PLAYS, RECORDING_JOIN_CONDITION

SESSION_PLAYS = f"{PLAYS} AND userId <> '' AND sessionId IS NOT NULL"

SESSION_ARTISTS = f"""
SELECT DISTINCT userId, sessionId, artist_id
FROM ({SESSION_PLAYS}) p JOIN ({ARTIST_IDS}) c ON {RECORDING_JOIN_CONDITION}
"""

RELATED_ARTISTS = f"""
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions FROM ({SESSION_ARTISTS})),
partners AS (
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b USING (userId, sessionId) WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions HAVING count(*) >= 2)
SELECT artist_id,
       (row_number() OVER (
           PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id))::INT AS rank,
       related_artist_id, shared_sessions, similarity
FROM partners QUALIFY rank <= 10
"""

FREQUENT_SONG_SETS = f"""
WITH heard AS (
    SELECT DISTINCT userId, sessionId, song_id
    FROM ({SESSION_PLAYS}) p JOIN ({SONG_IDS}) c ON {RECORDING_JOIN_CONDITION}),
pairs AS (
    SELECT userId, sessionId, a.song_id AS song_a, b.song_id AS song_b
    FROM heard a JOIN heard b USING (userId, sessionId) WHERE a.song_id < b.song_id)
SELECT song_a, song_b, song_c, count(*) AS sessions
FROM (SELECT song_a, song_b, NULL AS song_c FROM pairs
      UNION ALL
      SELECT song_a, song_b, song_id FROM pairs JOIN heard USING (userId, sessionId)
      WHERE song_b < song_id)
GROUP BY ALL HAVING count(*) >= 10
"""

ALL_SIMILAR_LISTENERS = f"""
WITH tastes AS (
    SELECT userId, artist, count(*) OVER (PARTITION BY userId) AS artists
    FROM ({PLAYS}) WHERE userId <> '' AND artist IS NOT NULL
    GROUP BY userId, artist QUALIFY artists >= 5)
SELECT a.userId AS user_a, b.userId AS user_b, count(*) AS shared_artists,
       count(*) / (a.artists + b.artists - count(*)) AS similarity
FROM tastes a JOIN tastes b USING (artist) WHERE a.userId < b.userId
GROUP BY a.userId, b.userId, a.artists, b.artists HAVING similarity >= 0.5
"""
