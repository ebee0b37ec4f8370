"""Aggregate play count and duration by hour and subscription level, deduplicating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    partition_period,
    ms_to_timestamp,
    period_number,
    year_month,
)
from tunelake.functions.digest import row_digest
from tunelake.operators.joins import filter_new_rows
from tunelake.schemas import (
    DOUBLE,
    INT,
    LOG_EVENT_SCHEMA,
    LONG,
    TEXT,
    TIMESTAMP,
    record,
)
from tunelake.sources.files import join_path
from tunelake.sources.table import Table
from tunelake.star.plays import filter_timestamped_plays
from tunelake.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

COUNTED_PLAY_SCHEMA = record(
    digest=TEXT, hour_start=TIMESTAMP, level=TEXT, seconds=DOUBLE, day=LONG
)
HOURLY_TOTAL_SCHEMA = record(
    hour_start=TIMESTAMP, level=TEXT, plays=LONG, seconds=DOUBLE, year=INT
)


class HourlyPlays:
    """Maintains hourly totals, storing a digest of each counted play for deduplication."""

    def __init__(self, spark: SparkSession, root: str):
        self._totals = Table(
            spark, join_path(root, "hourly_plays"), HOURLY_TOTAL_SCHEMA, ("year",)
        )
        self._counted = Table(
            spark, join_path(root, "counted_plays"), COUNTED_PLAY_SCHEMA, ("day",)
        )

    def totals(self) -> DataFrame:
        """Return the stored `plays` and `seconds` totals per hour and level."""
        return self._totals.read().drop("year")

    def start(
        self, events: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of log events."""
        hour_start_ms = F.try_multiply(period_number("ts", HOUR_MS), F.lit(HOUR_MS))
        stream = filter_timestamped_plays(events).select(
            row_digest(LOG_EVENT_SCHEMA).alias("digest"),
            ms_to_timestamp(hour_start_ms).alias("hour_start"),
            "level",
            F.coalesce("length", F.lit(0.0)).alias("seconds"),
            partition_period("ts", DAY_MS).alias("day"),
        )
        return start_foreach_batch(stream, self._apply, checkpoint, trigger)

    def _apply(self, batch: DataFrame, batch_id: str) -> None:
        day_partitions = self._counted.partitions_of(batch)
        new_plays = filter_new_rows(
            batch, self._counted.read_for_update(day_partitions), ["digest"]
        ).distinct()
        self._counted.append(new_plays, batch_id)

        year, _ = year_month(F.unix_millis("hour_start"))
        increments = self._counted.read_appended(batch_id, day_partitions).select(
            "hour_start", "level", F.lit(1).alias("plays"), "seconds", year
        )
        updated_totals = (
            self._totals.read_for_update(self._totals.partitions_of(increments))
            .unionByName(increments)
            .groupBy("year", "hour_start", "level")
            .agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
        )
        self._totals.replace_partitions(updated_totals, batch_id)
