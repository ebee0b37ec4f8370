"""What a feed really contains: its fields, their types and their values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
)

from tunelake.schemas import TEXT
from tunelake.sources.json_lines import parse_lines

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def discovered_fields(lines: DataFrame) -> DataFrame:
    """Every top-level `field` of the lines' JSON objects, with the `data_type` of all its values.

    Integers mixed with fractions are `double`. Any other mix, and a field that is always null, is
    `string`. `position` numbers the fields by name.
    """
    # Values are read as they are written. Every string gets a first character to tell it by.
    quoted = F.regexp_replace("line", _JSON_STRING, '"~$1"').alias("line")
    entries = parse_lines(lines.select(quoted), MapType(TEXT, TEXT)).select(
        F.explode("record")
    )
    field = F.substr("key", F.lit(2)).alias("field")
    shapes = entries.select(
        field, _infer_json_type(F.col("value")).alias("kind")
    ).distinct()
    kinds = F.sort_array(F.collect_set("kind"))
    data_type = (
        F.when(F.size(kinds) == 1, F.get(kinds, 0))
        .when(kinds == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        shapes.groupBy("field")
        .agg(data_type.alias("data_type"))
        .withColumn("position", F.row_number().over(Window.orderBy("field")))
    )


def _infer_json_type(written: Column) -> Column:
    """The kind of a JSON value, or null for null."""
    return (
        F.when(written.startswith("~"), "string")
        .when(written.startswith("{"), "struct")
        .when(written.startswith("["), "array")
        .when(written.isin("true", "false"), "boolean")
        .when(written.rlike(r"^-?\d+$"), "bigint")
        .when(written.isNotNull(), "double")
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty texts, exact distinct values, and the range of numbers.

    All columns share one scan: every cell becomes a row, and equal cells are counted in each task
    before the shuffle.
    """
    cells = F.array(
        *[_to_typed_value(index, field) for index, field in enumerate(rows.schema)]
    )
    values = (
        rows.select(F.inline(cells)).groupBy("index", "text", "whole", "real").count()
    )
    number = F.coalesce("real", F.col("whole").cast("double"))
    missing = F.col("text").isNull() & number.isNull()
    profile = values.groupBy("index").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(missing, F.col("count"))).alias("null_count"),
        F.sum(F.when(F.col("text") == "", F.col("count"))).alias("empty_count"),
        F.count_if(~missing).alias("distinct_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )
    names = rows.sparkSession.range(1).select(
        F.posexplode(F.lit(rows.columns)).alias("index", "column_name")
    )
    counts = [name for name in profile.columns if name.endswith("_count")]
    return names.join(profile, "index", "left").drop("index").fillna(0, counts)


def _to_typed_value(index: int, field: StructField) -> Column:
    """A value in the one slot that holds its type without loss."""
    slots = {
        "text": ("string", not isinstance(field.dataType, NumericType)),
        "whole": ("bigint", isinstance(field.dataType, IntegralType)),
        "real": ("double", isinstance(field.dataType, FractionalType)),
    }
    return F.struct(
        F.lit(index).alias("index"),
        *[
            (F.col(field.name) if fits else F.lit(None)).cast(kind).alias(slot)
            for slot, (kind, fits) in slots.items()
        ],
    )
