"""Readers for the song catalog and activity log, stored as JSON Lines under one input root."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA, LONG, TEXT, record
from tunelake.sources.files import FileSystemClient, join_path
from tunelake.sources.json_lines import parse_records
from tunelake.sources.table import empty_dataframe

# Directory layout: the catalog is nested under three letters, the log under year and month.
CATALOG_PATTERN = "song-data/*/*/*/"
CATALOG_SAMPLE_PATTERN = "song-data/A/A/*"
LOG_PATTERN = "log_data/*/*/"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a feed.

    strict: fail on a malformed line or a type mismatch instead of ignoring it.
    recursive: also read files in nested subdirectories.
    allow_empty: accept a pattern that matches nothing. This is off by default, so that a
        mistyped path cannot overwrite a lake with empty tables.
    """

    strict: bool = False
    recursive: bool = False
    allow_empty: bool = False


DEFAULT_READ_OPTIONS = ReadOptions()


def read_catalog(
    spark: SparkSession,
    root: str,
    pattern: str = CATALOG_PATTERN,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read catalog records from the files matching `pattern`, using the declared schema."""
    return parse_records(
        read_lines(spark, root, pattern, options), CATALOG_RECORD_SCHEMA, options.strict
    )


def read_log(
    spark: SparkSession,
    root: str,
    pattern: str = LOG_PATTERN,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read log events from the files matching `pattern`, using the declared schema."""
    return parse_records(
        read_lines(spark, root, pattern, options), LOG_EVENT_SCHEMA, options.strict
    )


def read_with_inferred_schema(
    spark: SparkSession,
    root: str,
    pattern: str,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read any JSON feed, inferring the schema from all of its files.

    Intended for exploration: inference costs an extra pass and the types depend on the data.
    """
    glob = _resolve_glob(spark, root, pattern, options)
    if glob is None:
        return empty_dataframe(spark, record())
    mode = "FAILFAST" if options.strict else "DROPMALFORMED"
    return spark.read.json(glob, mode=mode, recursiveFileLookup=options.recursive)


def read_lines(
    spark: SparkSession,
    root: str,
    pattern: str,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read each `line` of the matching files, with its `file` URI and input `split` offset.

    A pattern selects matching files and files directly inside matching directories. A pattern
    with a trailing slash matches directories only.
    """
    glob = _resolve_glob(spark, root, pattern, options)
    if glob is None:
        return empty_dataframe(spark, record(file=TEXT, split=LONG, line=TEXT))

    depth = glob.count("/")
    depth_filter = _is_deeper_than(depth if pattern.endswith("/") else depth - 1)
    if not options.recursive:
        depth_filter &= ~_is_deeper_than(depth + 1)
    return (
        spark.read.text(glob, lineSep="\n", recursiveFileLookup=True)
        .filter(depth_filter)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
        )
    )


def _is_deeper_than(depth: int) -> Column:
    """Check if the file URI has more than `depth` slashes, ignoring those of an empty authority."""
    uri = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    return F.substring_index(uri, "/", depth + 1) != uri


def _resolve_glob(
    spark: SparkSession, root: str, pattern: str, options: ReadOptions
) -> str | None:
    """Return the absolute glob for `pattern`, or None if unmatched and `allow_empty` is set."""
    fs = FileSystemClient(spark, root)
    glob = fs.qualified(join_path(root, pattern))
    if fs.matches_any(glob):
        return glob
    if options.allow_empty:
        return None
    raise FileNotFoundError(f"Nothing matches {glob}")
