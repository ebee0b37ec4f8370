"""Stream incremental updates into the same star schema tables that the batch jobs write."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunelake.concurrency import run_concurrently
from tunelake.operators.sizing import bounded_writes
from tunelake.plans import incremental
from tunelake.schemas import (
    DIRECT_SONGPLAYS_SCHEMA,
    DOUBLE,
    INT,
    LOG_EVENT_SCHEMA,
    TEXT,
    record,
)
from tunelake.sources.files import join_path
from tunelake.sources.lake import Lake
from tunelake.sources.layout import as_computed, hash_bucket
from tunelake.sources.table import Table
from tunelake.star.dimensions import USER_FIELDS
from tunelake.star.facts import PLAY_FIELDS, direct_rows, songplays
from tunelake.star.matching import RECORDING_KEYS, prepare_catalog_for_join
from tunelake.star.plays import filter_not_null, plays, filter_timestamped_plays
from tunelake.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

# Log columns read by the jobs.
FACT_FIELDS = ["page", *PLAY_FIELDS]
DIMENSION_FIELDS = ["page", "ts", *USER_FIELDS]

PLAY_STATE_SCHEMA = StructType([LOG_EVENT_SCHEMA[name] for name in PLAY_FIELDS])
CATALOG_STATE_SCHEMA = record(
    song=TEXT, artist=TEXT, length=DOUBLE, song_id=TEXT, artist_id=TEXT
)
_BUCKET_SCHEMA = record(bucket=INT)


def start_songplays(
    lake: Lake, events: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Join incoming plays to the current song and artist dimensions and append the fact rows.

    The songs table has too many small partitions to list on every micro-batch. The job reads a
    compacted copy instead, and refreshes it only when the table version changes.
    """
    compacted_songs = Table(
        lake.spark, join_path(lake.root, "_copies", "songs"), lake.songs.schema
    )

    def append_fact_rows(batch: DataFrame, batch_id: str) -> None:
        version = lake.songs.version()
        if not compacted_songs.has_applied(version):
            compacted_songs.overwrite(lake.songs.read(), version)
        with bounded_writes(batch):
            matched = songplays(batch, compacted_songs.read(), lake.artists.read())
            lake.songplays.append(matched, batch_id)

    return start_foreach_batch(
        filter_timestamped_plays(events).select(*FACT_FIELDS),
        append_fact_rows,
        checkpoint,
        trigger,
    )


def start_users_and_time(
    lake: Lake, events: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append user and time dimension rows from incoming events, skipping existing rows."""

    def append_dimension_rows(batch: DataFrame, batch_id: str) -> None:
        run_concurrently(
            lake.spark,
            partial(incremental.add_new_users, lake, batch, batch_id),
            partial(incremental.add_new_times, lake, batch, batch_id),
        )

    return start_foreach_batch(
        plays(events).select(*DIMENSION_FIELDS),
        append_dimension_rows,
        checkpoint,
        trigger,
    )


class PlayCatalogJoin:
    """Stream-stream join of plays and catalog records into `matches`, regardless of arrival order.

    State for both sides is hash-partitioned by join key into `buckets` partitions, so a batch reads
    only the partitions for its own keys. The bucket count is fixed by the first run.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.matches = Table(
            spark, join_path(root, "matches"), DIRECT_SONGPLAYS_SCHEMA, (), as_computed
        )
        self._plays, self._records = (
            Table(
                spark,
                join_path(root, name),
                StructType([*schema, *_BUCKET_SCHEMA]),
                ("bucket",),
            )
            for name, schema in (
                ("seen_plays", PLAY_STATE_SCHEMA),
                ("seen_records", CATALOG_STATE_SCHEMA),
            )
        )
        self._buckets = buckets

    def start(
        self,
        events: DataFrame,
        catalog: DataFrame,
        checkpoint: str,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the query on a stream of log events and a stream of catalog records."""
        play_stream = filter_not_null(plays(events), *RECORDING_KEYS).select(
            *PLAY_STATE_SCHEMA.names
        )
        catalog_stream = prepare_catalog_for_join(catalog).select(
            *CATALOG_STATE_SCHEMA.names
        )
        combined = play_stream.withColumn("is_play", F.lit(True)).unionByName(
            catalog_stream.withColumn("is_play", F.lit(False)), allowMissingColumns=True
        )
        bucket = hash_bucket(
            RECORDING_KEYS, self._plays.fixed_setting("buckets", self._buckets)
        )
        return start_foreach_batch(
            combined.select("*", bucket), self._apply, checkpoint, trigger
        )

    def _apply(self, batch: DataFrame, batch_id: str) -> None:
        """Write the matches first, while the two state tables do not yet contain this batch."""
        new_plays = batch.filter("is_play").select(*self._plays.schema.names)
        new_records = batch.filter("NOT is_play").select(*self._records.schema.names)
        existing_records = self._records.read_for_update(
            self._records.partitions_of(new_plays)
        )
        existing_plays = self._plays.read_for_update(
            self._plays.partitions_of(new_records)
        )
        join_keys = [*RECORDING_KEYS, "bucket"]
        matched = new_plays.join(existing_records.union(new_records), join_keys)
        matched = matched.union(existing_plays.join(new_records, join_keys))
        self.matches.append(direct_rows(matched), batch_id)
        run_concurrently(
            batch.sparkSession,
            partial(self._plays.append, new_plays, batch_id),
            partial(self._records.append, new_records, batch_id),
        )
