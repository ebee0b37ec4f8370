"""The JSON scans stated in DuckDB SQL over the archived lines. The tests compare both forms."""

from pyspark.sql.types import StructType

from tunelake.schemas import CATALOG_RECORD_SCHEMA, DOUBLE, LOG_EVENT_SCHEMA, LONG

IS_OBJECT = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"

# DuckDB's names for the JSON values that fit each numeric type.
JSON_NUMERIC_TYPES = {
    LONG: "('BIGINT', 'UBIGINT')",
    DOUBLE: "('BIGINT', 'UBIGINT', 'DOUBLE')",
}


def _records(table: str, schema: StructType, path_pattern: str) -> str:
    columns = []
    for field in schema:
        value = f"line ->> '$.{field.name}'"
        if field.dataType in JSON_NUMERIC_TYPES:
            fits = f"json_type(line, '$.{field.name}') IN {JSON_NUMERIC_TYPES[field.dataType]}"
            value = (
                f"CASE WHEN {fits} THEN ({value})::{field.dataType.simpleString()} END"
            )
        columns.append(f'{value} AS "{field.name}"')
    return f"""
    WITH objects AS MATERIALIZED (
        SELECT line FROM {table} WHERE regexp_full_match(path, '{path_pattern}') AND {IS_OBJECT})
    SELECT {", ".join(columns)} FROM objects
    """


CATALOG_SAMPLE = _records(
    "song_lines", CATALOG_RECORD_SCHEMA, "song-data/A/A(/[^/]+){1,2}"
)

CATALOG_FILES = _records("song_lines", CATALOG_RECORD_SCHEMA, "song-data(/[^/]+){4}")

LOG_FILES = _records("log_lines", LOG_EVENT_SCHEMA, "log_data(/[^/]+){3}")

LOG_FILES_AT_ANY_DEPTH = _records("log_lines", LOG_EVENT_SCHEMA, ".*")
