"""Compare Spark results with DuckDB's, as multisets of typed rows."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

EXTRACTS = (
    "song_records",
    "song_updates",
    "log_events",
    "late_log_events",
    "song_lines",
    "log_lines",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each extract."""
    connection = duckdb.connect()
    for name in EXTRACTS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only `columns` if given."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for doubles."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(pa.table(connection.sql(sql)))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and all string types to `pa.string()`."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _count_rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13)
    return got == wanted
