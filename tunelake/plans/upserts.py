"""Upsert deliveries into keyed tables, rewriting only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.text import empty_as_null
from tunelake.operators.joins import lookup_join
from tunelake.schemas import INT, LONG, TEXT, record
from tunelake.sources.layout import hash_bucket
from tunelake.sources.scratch import cached, spooled
from tunelake.sources.table import Table
from tunelake.star import dimensions
from tunelake.star.plays import filter_not_null, filter_timestamped_plays

CURRENT_USERS_SCHEMA = record(
    user_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    level=TEXT,
    last_ts=LONG,
    bucket=INT,
)

CURRENT_USERS_NAME = "current_users"
USER_BUCKETS = 16

# Sort order for choosing a user's latest row: the timestamp, then the tie-breakers.
_RECENCY_ORDER = ["last_ts", "level", "last_name", "first_name", "gender"]


def upsert_songs(songs: Table, records: DataFrame, delivery_id: str) -> None:
    """Replace all existing rows for each incoming song id, across all partitions.

    The partition can't be derived from the id, so this requires a single full table scan.
    """
    change_id = f"upsert-{delivery_id}"
    partition_cols = list(songs.partition_by)
    if songs.has_applied(change_id):
        return
    updates = dimensions.songs(records).withColumn(
        "artist_id", empty_as_null("artist_id")
    )
    with cached(songs.read_for_update()) as existing:
        outdated = existing.join(updates, "song_id", "left_semi")
        affected_partitions = spooled(
            outdated.unionByName(updates).select(*partition_cols).distinct()
        )
        partition_rows = lookup_join(
            existing, affected_partitions, partition_cols, "left_semi"
        )
        unchanged = partition_rows.join(updates, "song_id", "left_anti")
        songs.replace_partitions(
            unchanged.unionByName(updates), change_id, vacated=affected_partitions
        )


def current_users_table(spark: SparkSession, path: str) -> Table:
    """Return the table that holds one row per user, taken from their latest play."""
    return Table(spark, path, CURRENT_USERS_SCHEMA, ("bucket",))


def upsert_users(
    current_users: Table,
    events: DataFrame,
    delivery_id: str,
    num_buckets: int = USER_BUCKETS,
) -> None:
    """Upsert each user's attributes from their latest play, regardless of delivery order.

    A new table is hash-partitioned by user id into `num_buckets` buckets, and that count is then
    fixed. A delivery rewrites every bucket that contains one of its users, so choose a bucket
    count above the number of users in a typical delivery.
    """
    if current_users.has_applied(delivery_id):
        return
    num_buckets = current_users.fixed_setting("buckets", num_buckets)
    updates = (
        filter_not_null(filter_timestamped_plays(events), "userId")
        .select(*dimensions.USER_FIELDS, F.col("ts").alias("last_ts"))
        .withColumnsRenamed(dimensions.USER_FIELDS)
        .withColumn("bucket", hash_bucket(["user_id"], num_buckets))
    )
    existing = current_users.read_for_update(current_users.partitions_of(updates))
    latest = (
        existing.unionByName(updates)
        .groupBy("bucket", *dimensions.USER_FIELDS.values())
        .agg(F.max("last_ts").alias("last_ts"))
        .groupBy("bucket", "user_id")
        .agg(F.max(F.struct(*_RECENCY_ORDER)).alias("newest"))
    )
    current_users.replace_partitions(
        latest.select("bucket", "user_id", "newest.*"), delivery_id
    )
