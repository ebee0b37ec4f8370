"""Ingest raw log lines into a typed table partitioned by event month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunelake.functions.clock import utc_date, year_month
from tunelake.functions.text import empty_as_null
from tunelake.schemas import INT, LOG_EVENT_SCHEMA, TEXT, record
from tunelake.sources.files import join_path
from tunelake.sources.json_lines import is_non_blank, parse_lines
from tunelake.sources.lake import MONTH_PARTITION_COLUMNS
from tunelake.sources.table import Table
from tunelake.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

PARTITIONED_EVENT_SCHEMA = StructType([*LOG_EVENT_SCHEMA, *record(year=INT, month=INT)])
QUARANTINE_SCHEMA = record(path=TEXT, line=TEXT)


class LogIngest:
    """Writes parsed rows to `events` and non-blank lines that aren't JSON objects to `quarantine`."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = Table(
            spark,
            join_path(root, "log_events"),
            PARTITIONED_EVENT_SCHEMA,
            MONTH_PARTITION_COLUMNS,
        )
        self.quarantine = Table(
            spark, join_path(root, "broken_lines"), QUARANTINE_SCHEMA
        )

    def start(
        self, lines: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of (`path`, `line`) rows."""
        parsed = parse_lines(
            lines.filter(is_non_blank(F.col("line"))), LOG_EVENT_SCHEMA
        )
        malformed_line = F.when(F.col("record").isNull(), F.col("line")).alias("line")
        stream = parsed.select("path", malformed_line, "record.*")
        return start_foreach_batch(stream, self._apply, checkpoint, trigger)

    def _apply(self, batch: DataFrame, batch_id: str) -> None:
        is_valid = F.col("line").isNull()
        self.events.append(
            batch.filter(is_valid).select("*", *year_month("ts")), batch_id
        )
        self.quarantine.append(batch.filter(~is_valid), batch_id)


def count_daily_page_views(events: DataFrame) -> DataFrame:
    """Count events and distinct known users per day and page, for ingestion monitoring."""
    return events.groupBy(utc_date("ts").alias("day"), "page").agg(
        F.count("*").alias("events"),
        F.count_distinct(empty_as_null("userId")).alias("users"),
    )
