"""The quality checks stated in DuckDB SQL over the feed extracts. The tests compare both forms."""

from pyspark.sql.types import StructType

from tunelake import schemas
from tunelake.sources.sql import IS_OBJECT, JSON_NUMERIC_TYPES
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
    UTC,
    YEAR_MONTH,
)


def _validated_lines_sql(
    feed: str, table: str, schema: StructType, lacks_key: str
) -> str:
    wrong_type = " OR ".join(
        f"nullif(json_type(line, '$.{field.name}'), 'NULL') NOT IN {JSON_NUMERIC_TYPES[field.dataType]}"
        for field in schema
        if field.dataType in JSON_NUMERIC_TYPES
    )
    return rf"""
    SELECT '{feed}' AS feed, path, line_no,
           CASE WHEN NOT {IS_OBJECT} THEN 'malformed'
                WHEN {wrong_type} THEN 'wrong_type'
                WHEN {lacks_key} THEN 'missing_key' END AS reason,
           line
    FROM {table} WHERE regexp_matches(line, '\S')
    """


def _orphan_check_sql(check_name: str, key: str, usable: str = "true") -> str:
    source, target = check_name.split("_to_")
    return f"""
    SELECT '{check_name}' AS check_name, count(*) AS checked,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM "{target}" t WHERE t.{key} = s.{key} AND {usable})) AS orphans
    FROM "{source}" s
    """


def _key_conflicts_sql(dimension: str, rows: str, schema: StructType) -> str:
    id_column, *attributes = schema.names
    differing = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in attributes
    )
    return f"""
    SELECT '{dimension}' AS dimension, {id_column} AS id, count(*) AS row_count,
           concat_ws(',', {differing}) AS differing
    FROM ({rows}) GROUP BY {id_column} HAVING count(*) > 1
    """


_SONG_MISSING_KEY = "(line ->> '$.song_id') IS NULL OR (line ->> '$.artist_id') IS NULL"
_PLAY_MISSING_KEY = """
    (line ->> '$.page') = 'NextSong'
    AND ((line ->> '$.ts') IS NULL OR (line ->> '$.userId') IS NULL)
"""
_NON_EMPTY_ARTIST_ID = "t.artist_id <> ''"

REJECTED_LINES = f"""
SELECT * FROM (
    {_validated_lines_sql("catalog", "song_lines", schemas.CATALOG_RECORD_SCHEMA, _SONG_MISSING_KEY)}
    UNION ALL {_validated_lines_sql("log", "log_lines", schemas.LOG_EVENT_SCHEMA, _PLAY_MISSING_KEY)})
WHERE reason IS NOT NULL
"""

EVENT_COPIES = f"SELECT *, count(*) AS copies FROM ({ALL_LOG_EVENTS}) GROUP BY ALL"

ARRIVAL_DELAYS = f"""
WITH objects AS MATERIALIZED (SELECT * FROM log_lines WHERE {IS_OBJECT}),
timed AS (
    SELECT try_cast(parse_filename(path)[:10] AS DATE) AS arrival, (line ->> '$.ts')::BIGINT AS ts
    FROM objects WHERE json_type(line, '$.ts') IN {JSON_NUMERIC_TYPES[schemas.LONG]})
SELECT *, sum(events) OVER (PARTITION BY day ORDER BY days_late)
              / sum(events) OVER (PARTITION BY day) AS arrived
FROM (SELECT {UTC}::DATE AS day, (arrival - {UTC}::DATE)::INT AS days_late, count(*) AS events
      FROM timed WHERE arrival IS NOT NULL GROUP BY 1, 2)
"""

FACT_DRIFT = f"""
WITH stored AS ({SONGPLAYS}),
expected AS (
    WITH log_events AS ({ALL_LOG_EVENTS}), song_records AS (
        SELECT * FROM main.song_records ANTI JOIN song_updates USING (song_id)
        UNION ALL SELECT * FROM song_updates)
    {SONGPLAYS})
SELECT year, month, count(*) FILTER (kind = 'stored') AS stored,
       count(*) FILTER (kind = 'expected') AS expected,
       count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'surplus') AS surplus
FROM (SELECT *, 'stored' AS kind FROM stored
      UNION ALL SELECT *, 'expected' FROM expected
      UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT ALL FROM stored)
      UNION ALL SELECT *, 'surplus' FROM (FROM stored EXCEPT ALL FROM expected))
GROUP BY year, month
"""

REFERENTIAL_INTEGRITY = f"""
WITH songs AS ({SONGS}), artists AS ({ARTISTS}), users AS ({USERS}), "time" AS ({TIME}),
     fact AS ({SONGPLAYS})
{_orphan_check_sql("songs_to_artists", "artist_id", _NON_EMPTY_ARTIST_ID)}
UNION ALL {_orphan_check_sql("artists_to_songs", "artist_id", _NON_EMPTY_ARTIST_ID)}
UNION ALL {_orphan_check_sql("fact_to_users", "user_id")}
UNION ALL {_orphan_check_sql("users_to_fact", "user_id")}
UNION ALL {_orphan_check_sql("fact_to_time", "ts")}
UNION ALL {_orphan_check_sql("time_to_fact", "ts")}
"""

KEY_CONFLICTS = f"""
{_key_conflicts_sql("songs", SONGS, schemas.SONGS_SCHEMA)}
UNION ALL {_key_conflicts_sql("artists", ARTISTS, schemas.ARTISTS_SCHEMA)}
UNION ALL {_key_conflicts_sql("users", USERS, schemas.USERS_SCHEMA)}
"""

MATCH_OUTCOMES = f"""
SELECT year, month, outcome, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT {YEAR_MONTH}, CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing_field'
        WHEN EXISTS (SELECT 1 FROM song_records c WHERE {RECORDING_JOIN_CONDITION}) THEN 'matched'
        WHEN EXISTS (SELECT 1 FROM song_records WHERE title = song AND artist_name = artist)
            THEN 'length_differs'
        WHEN EXISTS (SELECT 1 FROM song_records WHERE artist_name = artist) THEN 'unknown_title'
        ELSE 'unknown_artist' END AS outcome
    FROM ({PLAYS}) p)
GROUP BY year, month, outcome
"""

FANOUT = f"""
WITH repeated AS (
    SELECT title, artist_name, duration, count(*) AS lookup_rows,
           count(DISTINCT song_id) AS song_ids
    FROM ({ARTIST_SONGS})
    WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
SELECT *, plays * (lookup_rows - 1) AS surplus_rows
FROM (SELECT *, (SELECT count(*) FROM ({TIMESTAMPED_PLAYS}) p WHERE {RECORDING_JOIN_CONDITION}) AS plays
      FROM repeated c)
"""

CATALOG_GAPS = f"""
SELECT artist, song, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners,
       min(ts) AS first_ts, max(ts) AS last_ts,
       EXISTS (SELECT 1 FROM song_records WHERE artist_name = artist) AS artist_known
FROM ({PLAYS})
WHERE artist IS NOT NULL AND song IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_records WHERE artist_name = artist AND title = song)
GROUP BY artist, song
"""

_NORMALIZE_TEXT_TEMPLATE = (
    "regexp_replace(trim(lower(nfc_normalize({})), ' '), ' +', ' ', 'g')"
)

TOLERANT_MATCHES = f"""
SELECT song, artist, length, plays, song_id, duration
FROM (SELECT song, artist, length, count(*) AS plays FROM ({PLAYS})
      WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT * FROM song_records WHERE song_id IS NOT NULL)
  ON {_NORMALIZE_TEXT_TEMPLATE.format("song")} = {_NORMALIZE_TEXT_TEMPLATE.format("title")}
 AND {_NORMALIZE_TEXT_TEMPLATE.format("artist")} = {_NORMALIZE_TEXT_TEMPLATE.format("artist_name")}
 AND abs(duration - length) <= 1
QUALIFY row_number() OVER (
    PARTITION BY song, artist, length ORDER BY abs(duration - length), song_id, duration) = 1
"""

ARTIST_CLUSTERS = f"""
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, trim(lower(artist_name), ' ') AS name
    FROM ({ALL_SONG_RECORDS}) WHERE artist_id <> ''),
links AS (
    SELECT DISTINCT a.artist_id AS source, b.artist_id AS target
    FROM credits a JOIN credits b USING (name) WHERE name <> ''),
reached (artist_id, member) AS (
    SELECT artist_id, artist_id FROM credits
    UNION SELECT artist_id, target FROM reached JOIN links ON member = source)
SELECT artist_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""
