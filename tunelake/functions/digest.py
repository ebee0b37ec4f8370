"""Content hashes that identify rows without a natural key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType


def row_digest(schema: StructType) -> Column:
    """Hash the schema's columns with SHA-256, truncated to 128 bits (32 hex digits).

    Values are serialized as JSON so nulls, empty strings and field boundaries are unambiguous.
    """
    values = F.struct(*[_canonicalize(field).alias(field.name) for field in schema])
    return F.substring(
        F.sha2(F.to_json(values, {"ignoreNullFields": "true"}), 256), 1, 32
    )


def _canonicalize(field: StructField) -> Column:
    """Normalize a value so its hash is unaffected by the session time zone or signed zeros."""
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(field.name)
    if isinstance(field.dataType, DoubleType):
        return F.col(field.name) + 0.0
    return F.col(field.name)
