"""Builders for small test feeds. All names and events are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA


def epoch_ms(utc_time: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(utc_time) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def song(**fields) -> dict:
    """Build a catalog record whose defaults match the default `play` event."""
    defaults = {
        "song_id": "S1",
        "title": "Alpha",
        "duration": 200.5,
        "year": 2001,
        "artist_id": "A1",
        "artist_name": "Ann",
    }
    return defaults | fields


def play(**fields) -> dict:
    """Build a log event for a song play."""
    defaults = {
        "userId": "1",
        "sessionId": 1,
        "ts": epoch_ms("2020-01-15 12:00"),
        "page": "NextSong",
        "song": "Alpha",
        "artist": "Ann",
        "length": 200.5,
        "level": "free",
    }
    return defaults | fields


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_catalog_df(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(records, CATALOG_RECORD_SCHEMA), CATALOG_RECORD_SCHEMA
    )


def create_log_df(spark: SparkSession, *events: dict) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(events, LOG_EVENT_SCHEMA), LOG_EVENT_SCHEMA
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(arrow_table(records, schema), schema)


def write_feed(root: Path, files: Mapping[str, Iterable[dict | str]]) -> str:
    """Write JSON Lines files and return their root directory. Strings are written verbatim."""
    for name, records in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        ]
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def data_files(table_path: str) -> dict[str, int]:
    """Map the relative path of each Parquet file visible to readers to its modification time."""
    mtimes = {
        str(path.relative_to(table_path)): path.stat().st_mtime_ns
        for path in Path(table_path).rglob("*.parquet")
    }
    return {
        name: mtime for name, mtime in mtimes.items() if not name.startswith(("_", "."))
    }
