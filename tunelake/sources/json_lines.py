"""Parse JSON Lines into typed records. Shared by batch loads, streaming and validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from tunelake.schemas import TEXT, record

_STANDARD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def is_non_blank(line: Column) -> Column:
    """Check whether the line contains a non-whitespace character."""
    return line.startswith("{") | line.rlike(r"(?U)\S")


def parse_lines(lines: DataFrame, schema: DataType) -> DataFrame:
    """Parse the `line` column once and add the `record` and `damaged` columns.

    `record` is null unless the line is exactly one complete JSON object. `damaged` flags a value
    that didn't match its declared type and became null; the record's other fields are preserved.

    Spark's JSON reader ignores trailing content after a line's first value. Each line is therefore
    wrapped in an envelope whose end is reached only if there is no trailing content. A line that
    could close the envelope's array early is also checked in an object-only envelope.
    """
    envelope_schema = record(values=ArrayType(schema), closed=BooleanType(), fault=TEXT)
    wrapped = F.concat(F.lit('{"values":['), F.col("line"), F.lit('],"closed":true}'))
    is_safe_to_wrap = ~_closes_envelope(F.col("line"))
    envelope = F.when(
        is_safe_to_wrap, F.from_json(wrapped, envelope_schema, _STANDARD_JSON_OPTIONS)
    )
    # Use a generator to parse once; a projection would be inlined into every downstream filter.
    parsed = lines.select("*", F.inline(F.array(envelope)))
    is_complete = F.col("closed") & (F.size("values") == 1)
    return parsed.select(
        *lines.columns,
        F.when(is_complete, F.get("values", 0)).alias("record"),
        F.col("fault").isNotNull().alias("damaged"),
    )


def parse_records(
    lines: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Return one row for each line that is a complete JSON object.

    With `strict`, a malformed line or a type mismatch fails the job.
    """
    is_valid = F.col("record").isNotNull()
    if strict:
        is_malformed = (~is_valid | F.col("damaged")) & is_non_blank(F.col("line"))
        parse_error = F.raise_error(
            F.concat(F.lit("Faulty feed line: "), F.col("line"))
        )
        is_valid = F.when(is_malformed, parse_error).otherwise(is_valid)
    return parse_lines(lines, schema).filter(is_valid).select("record.*")


def _closes_envelope(line: Column) -> Column:
    """Check if `]` follows the line's first object. Only the few lines with a `]` are parsed."""
    wrapped = F.concat(F.lit('{"value":'), line, F.lit(',"closed":true}'))
    return line.contains("]") & F.get_json_object(wrapped, "$.closed").isNull()
