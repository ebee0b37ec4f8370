"""Quarantine the feed lines that a load would silently drop or corrupt."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.concurrency import run_concurrently
from tunelake.functions.events import is_play
from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA, LONG, TEXT, record
from tunelake.sources.files import join_path
from tunelake.sources.json_lines import is_non_blank, parse_lines
from tunelake.sources.layout import as_computed
from tunelake.sources.scratch import cached
from tunelake.sources.table import Table

QUARANTINE_SCHEMA = record(feed=TEXT, path=TEXT, line_no=LONG, reason=TEXT, line=TEXT)


@dataclass(frozen=True)
class FeedRules:
    """A feed's name, declared schema, and predicate for records missing a required key."""

    name: str
    schema: StructType
    lacks_key: Callable[[], Column]


CATALOG_RULES = FeedRules(
    "catalog",
    CATALOG_RECORD_SCHEMA,
    lambda: F.col("song_id").isNull() | F.col("artist_id").isNull(),
)
LOG_RULES = FeedRules(
    "log",
    LOG_EVENT_SCHEMA,
    lambda: is_play() & (F.col("ts").isNull() | F.col("userId").isNull()),
)


class ValidatedFeeds:
    """The output tables of feed validation, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        make_feed_table = partial(Table, spark, layout=as_computed)
        self.catalog = make_feed_table(
            join_path(root, "catalog_records"), CATALOG_RECORD_SCHEMA
        )
        self.log = make_feed_table(join_path(root, "log_events"), LOG_EVENT_SCHEMA)
        self.quarantine = Table(
            spark, join_path(root, "quarantine"), QUARANTINE_SCHEMA, ("feed",)
        )


def validate_feeds(
    catalog_lines: DataFrame, log_lines: DataFrame, output: ValidatedFeeds
) -> None:
    """Write each non-blank archived line once, either as a typed record or to quarantine."""
    with (
        cached(validate_lines(catalog_lines, CATALOG_RULES)) as catalog,
        cached(validate_lines(log_lines, LOG_RULES)) as log,
    ):
        is_valid = F.col("reason").isNull()
        all_lines = catalog.select(*QUARANTINE_SCHEMA.names).unionByName(
            log.select(*QUARANTINE_SCHEMA.names)
        )
        run_concurrently(
            log.sparkSession,
            partial(output.catalog.overwrite, catalog.filter(is_valid)),
            partial(output.log.overwrite, log.filter(is_valid)),
            partial(output.quarantine.overwrite, all_lines.filter(~is_valid)),
        )


def validate_lines(lines: DataFrame, rules: FeedRules) -> DataFrame:
    """Parse non-blank lines into typed fields, adding the raw text and a `reason` to rejected ones.

    The first applicable reason is reported:
    `malformed`: the line is not a single complete JSON object.
    `wrong_type`: a value doesn't match its field's type.
    `missing_key`: a missing id or timestamp would exclude the record from a star schema table.
    """
    parsed = parse_lines(lines.filter(is_non_blank(F.col("line"))), rules.schema)
    reason = (
        F.when(F.col("record").isNull(), "malformed")
        .when(F.col("damaged"), "wrong_type")
        .when(rules.lacks_key(), "missing_key")
    )
    return parsed.select("*", "record.*").select(
        F.lit(rules.name).alias("feed"),
        "path",
        "line_no",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        *rules.schema.names,
    )
