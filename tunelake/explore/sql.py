"""DuckDB reference queries that tests compare with the exploration results."""

from pyspark.sql.types import StructType

from tunelake.plans.sql import JSON_FEED_CTES
from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA, TEXT
from tunelake.sources.sql import IS_OBJECT
from tunelake.star.sql import (
    ARTIST_SONGS,
    PLAYS,
    RECORDING_JOIN_CONDITION,
    SONGPLAYS,
    UTC,
)


def _build_profile_sql(feed: str, table: str, schema: StructType) -> str:
    column_queries = []
    for field in schema:
        empty_predicate = f"{field.name} = ''" if field.dataType == TEXT else "false"
        numeric_expr = "NULL" if field.dataType == TEXT else field.name
        column_queries.append(f"""
        SELECT '{feed}' AS feed, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({field.name}) AS null_count,
               count(*) FILTER ({empty_predicate}) AS empty_count,
               count(DISTINCT {field.name}) AS distinct_count,
               min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value
        FROM {table}
        """)
    return " UNION ALL ".join(column_queries)


FEED_PROFILE = f"""
{_build_profile_sql("catalog", "song_records", CATALOG_RECORD_SCHEMA)}
UNION ALL {_build_profile_sql("log", "log_events", LOG_EVENT_SCHEMA)}
"""

FEED_SCHEMAS = f"""
WITH objects AS MATERIALIZED (
    SELECT 'catalog' AS feed, line FROM song_lines WHERE {IS_OBJECT}
    UNION ALL SELECT 'log', line FROM log_lines WHERE {IS_OBJECT}),
kinds AS (
    SELECT feed, field, nullif(json_type(line, '$."' || field || '"'), 'NULL') AS kind
    FROM (SELECT feed, line, unnest(json_keys(line)) AS field FROM objects))
SELECT feed, field,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       (row_number() OVER (PARTITION BY feed ORDER BY field))::INT AS position
FROM kinds GROUP BY feed, field
"""

DAILY_FACT_COUNTS = f"""
SELECT year, month, day({UTC})::INT AS day, level, count(*) AS fact_rows,
       count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
       count(DISTINCT user_id) AS users
FROM ({SONGPLAYS}) GROUP BY ALL
"""

PAIRS_PER_ARTIST = f"""
{JSON_FEED_CTES}
SELECT 'feeds' AS stage, artist_id, count(*) AS pairs, count(DISTINCT song_id) AS songs
FROM ({PLAYS}) p JOIN song_records c ON {RECORDING_JOIN_CONDITION} GROUP BY artist_id
UNION ALL
SELECT 'catalog', artist_id, count(*), count(DISTINCT song_id) FROM ({ARTIST_SONGS}) GROUP BY 2
"""
