"""Sessionize each user's plays, starting a new session after a gap of more than 30 minutes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.clock import MINUTE_MS, WEEK_MS, partition_period, period_number
from tunelake.functions.events import play_count
from tunelake.schemas import LONG, TEXT, record
from tunelake.sources.files import join_path
from tunelake.sources.scratch import cached
from tunelake.sources.table import Table
from tunelake.star.plays import filter_listener_plays
from tunelake.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

SESSION_SCHEMA = record(
    user_id=TEXT, start_ts=LONG, end_ts=LONG, plays=LONG, end_week=LONG
)


class ListeningSpells:
    """Maintains all sessions, open or closed. A late play can extend a session or merge two."""

    def __init__(
        self, spark: SparkSession, root: str, idle_timeout_ms: int = 30 * MINUTE_MS
    ):
        self._spells = Table(
            spark, join_path(root, "listening_spells"), SESSION_SCHEMA, ("end_week",)
        )
        self._idle_ms = idle_timeout_ms

    def spells(self) -> DataFrame:
        """Return the stored sessions with the timestamps of their first and last plays."""
        return self._spells.read().drop("end_week")

    def start(
        self, events: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of log events."""
        stream = filter_listener_plays(events).select(
            F.col("userId").alias("user_id"), "ts"
        )
        return start_foreach_batch(stream, self._apply, checkpoint, trigger)

    def _apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merge new plays into their users' sessions and rewrite the affected week partitions."""
        first_week = batch.agg(F.min(partition_period("ts", WEEK_MS))).first()[0]
        existing_sessions = self._spells.read_for_update()
        if first_week is None or self._spells.has_applied(batch_id):
            return
        candidates = existing_sessions.filter(
            F.col("end_week") >= first_week - 1 - self._idle_ms // WEEK_MS
        )
        batch_users = batch.select("user_id").distinct()
        partial_sessions = candidates.join(
            batch_users, "user_id", "left_semi"
        ).unionByName(self._pieces(batch), allowMissingColumns=True)
        with cached(self._merged(partial_sessions)) as sessions:
            weeks = F.explode(F.array_append("stored_in", F.col("end_week"))).alias(
                "end_week"
            )
            affected_weeks = sessions.filter("changed").select(weeks)
            partitions = self._spells.partitions_of(affected_weeks)
            other_user_sessions = self._spells.read(partitions).join(
                batch_users, "user_id", "left_anti"
            )
            batch_user_sessions = sessions.filter(
                F.col("end_week").isin([week for (week,) in partitions])
            )
            replacement_rows = other_user_sessions.unionByName(
                batch_user_sessions.select(*SESSION_SCHEMA.names)
            )
            self._spells.replace_partitions(
                replacement_rows, batch_id, vacated=affected_weeks
            )

    def _pieces(self, plays: DataFrame) -> DataFrame:
        """Pre-aggregate plays into partial sessions, using time buckets as wide as the idle timeout.

        A user's plays in one bucket always share a session, so they can be stored as one row. This
        bounds the rows per user by the time range, even for heavily shared accounts.
        """
        return (
            plays.groupBy(
                "user_id", period_number("ts", self._idle_ms).alias("stretch")
            )
            .agg(
                F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), play_count()
            )
            .drop("stretch")
        )

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions, adding their prior partitions (`stored_in`) and a `changed` flag."""
        user_window = Window.partitionBy("user_id").orderBy("start_ts")
        previous_end = F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        timeout_ts = F.try_add(previous_end, F.lit(self._idle_ms))
        return (
            partial_sessions.withColumn("after_pause", F.col("start_ts") > timeout_ts)
            .withColumn("spell", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "spell")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("plays").alias("plays"),
                F.collect_set("end_week").alias("stored_in"),
                F.bool_or(F.col("end_week").isNull()).alias("changed"),
            )
            .withColumn("end_week", partition_period("end_ts", WEEK_MS))
        )
