"""Rank the most played songs over a 24-hour window that slides every six hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import (
    HOUR_MS,
    WEEK_MS,
    ms_to_timestamp,
    is_in_calendar_range,
    period_number,
)
from tunelake.functions.events import play_count
from tunelake.operators.ordering import top_k_per_group
from tunelake.schemas import INT, LONG, TEXT, record
from tunelake.sources.files import join_path
from tunelake.sources.table import Table
from tunelake.star.plays import filter_not_null, filter_timestamped_plays
from tunelake.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

SLOT_MS = 6 * HOUR_MS
SLOTS_PER_WINDOW = 4
SLOTS_PER_WEEK = WEEK_MS // SLOT_MS

# Sentinel slot for plays with out-of-range timestamps. It maps to one window with a null start.
_MAX_SLOT = (2**63 - 1) // SLOT_MS

# Slots and weeks are numbered from the epoch. A window is identified by its first slot.
SLOT_PLAYS_SCHEMA = record(slot=LONG, artist=TEXT, song=TEXT, plays=LONG, week=LONG)
CHART_SCHEMA = record(
    window=LONG, rank=INT, artist=TEXT, song=TEXT, plays=LONG, week=LONG
)


class TrendingSongs:
    """Maintains the top songs for each sliding window.

    Plays are pre-aggregated into six-hour slots, and each window sums four slots. A micro-batch
    re-ranks only the windows that contain its plays.
    """

    def __init__(self, spark: SparkSession, root: str, places: int = 10):
        self._charts = Table(
            spark, join_path(root, "trending_songs"), CHART_SCHEMA, ("week",)
        )
        self._counts = Table(
            spark, join_path(root, "slot_plays"), SLOT_PLAYS_SCHEMA, ("week",)
        )
        self._places = places

    def charts(self) -> DataFrame:
        """Return the stored top songs for each window."""
        window_start = ms_to_timestamp(F.col("window") * SLOT_MS).alias("window_start")
        return self._charts.read().select(
            window_start, "rank", "artist", "song", "plays"
        )

    def start(
        self, events: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of log events."""
        slot = F.when(
            is_in_calendar_range("ts"), period_number("ts", SLOT_MS)
        ).otherwise(_MAX_SLOT)
        valid_plays = filter_not_null(
            filter_timestamped_plays(events), "artist", "song"
        )
        stream = valid_plays.select(slot.alias("slot"), "artist", "song")
        return start_foreach_batch(stream, self._apply, checkpoint, trigger)

    def _apply(self, batch: DataFrame, batch_id: str) -> None:
        counts = batch.groupBy("slot", "artist", "song").agg(play_count())
        self._counts.append(counts.withColumn("week", _slot_to_week("slot")), batch_id)

        slots = [row.slot for row in batch.select("slot").distinct().collect()]
        windows = {
            slot - offset for slot in slots for offset in range(SLOTS_PER_WINDOW)
        }
        windows -= {_MAX_SLOT - offset for offset in range(1, SLOTS_PER_WINDOW)}
        unchanged = self._charts.read_for_update(_get_week_partitions(windows)).filter(
            ~F.col("window").isin(windows)
        )
        self._charts.replace_partitions(
            unchanged.unionByName(self._ranked(windows)), batch_id
        )

    def _ranked(self, windows: set[int]) -> DataFrame:
        slots = {
            window + offset for window in windows for offset in range(SLOTS_PER_WINDOW)
        }
        overlapping_windows = F.sequence(F.col("slot") - (SLOTS_PER_WINDOW - 1), "slot")
        totals = (
            self._counts.read(_get_week_partitions(slots))
            .withColumn("window", F.explode(overlapping_windows))
            .filter(F.col("window").isin(windows))
            .groupBy("window", "artist", "song")
            .agg(F.sum("plays").alias("plays"))
        )
        ranked = top_k_per_group(
            totals, ["window"], [F.desc("plays"), "artist", "song"], self._places
        )
        return ranked.withColumn("week", _slot_to_week("window"))


def _slot_to_week(slot_column: str) -> Column:
    return F.floor(F.col(slot_column) / SLOTS_PER_WEEK)


def _get_week_partitions(slots: set[int]) -> set[tuple[int]]:
    """Return the week partitions that contain the given slots."""
    return {(slot // SLOTS_PER_WEEK,) for slot in slots}
