"""Append-only incremental loads into an existing lake. Stored files are never rewritten.

Loads are idempotent per delivery id: reapplying a delivery completes any interrupted attempt and
is otherwise a no-op. Log and catalog deliveries may use the same ids.
"""

from functools import partial

from pyspark.sql import DataFrame

from tunelake.concurrency import run_concurrently
from tunelake.functions.clock import year_month
from tunelake.operators.joins import filter_new_rows
from tunelake.sources.lake import Lake
from tunelake.sources.scratch import spooled
from tunelake.star import dimensions, facts
from tunelake.star.matching import (
    RECORDING_KEYS,
    match_dimensions,
    build_recording_lookup,
)
from tunelake.star.plays import filter_not_null, filter_timestamped_plays


def add_log_delivery(lake: Lake, events: DataFrame, delivery_id: str) -> None:
    """Load new events, with the same result as a full refresh over the earlier and new events.

    The earlier log isn't read. An event it already contained is counted twice, as in a refresh.
    """
    change_id = f"log-{delivery_id}"
    steps = {
        add_new_users: lake.users,
        add_new_times: lake.time,
        add_songplays: lake.songplays,
    }
    pending_steps = [
        step for step, table in steps.items() if not table.has_applied(change_id)
    ]
    run_concurrently(
        lake.spark, *[partial(step, lake, events, change_id) for step in pending_steps]
    )


def add_new_users(lake: Lake, events: DataFrame, change_id: str) -> None:
    """Append the user rows that aren't stored yet."""
    users = dimensions.users(events)
    lake.users.append(
        filter_new_rows(users, lake.users.read_for_update(), users.columns), change_id
    )


def add_new_times(lake: Lake, events: DataFrame, change_id: str) -> None:
    """Append the time rows that aren't stored yet, reading only the events' month partitions."""
    timestamps = filter_timestamped_plays(events).select("ts", *year_month("ts"))
    existing_times = lake.time.read_for_update(lake.time.partitions_of(timestamps))
    lake.time.append(
        dimensions.build_time_dimension(
            filter_new_rows(timestamps, existing_times, ["ts"])
        ),
        change_id,
    )


def add_songplays(lake: Lake, events: DataFrame, change_id: str) -> None:
    """Match events against the stored songs and artists and append their fact rows."""
    songplays = facts.songplays(events, lake.songs.read(), lake.artists.read())
    lake.songplays.append(songplays, change_id)


def add_catalog_delivery(
    lake: Lake, records: DataFrame, events: DataFrame, delivery_id: str
) -> None:
    """Append new catalog records and backfill the newly matched plays.

    `events` is the log already loaded into the lake. Plays that already have a fact row are skipped.
    The fact table is written first, while the stored dimensions still show which plays matched
    before this delivery.
    """
    change_id = _catalog_change_id(delivery_id)
    target_tables = (lake.songs, lake.artists, lake.songplays)
    for table in target_tables:
        table.settle()
    if all(table.has_applied(change_id) for table in target_tables):
        return

    artists = lake.artists.read_for_update()
    new_songs = dimensions.songs(records)
    new_artists = spooled(
        filter_new_rows(dimensions.artists(records), artists, artists.columns)
    )

    if not lake.songplays.has_applied(change_id):
        songs = lake.songs.read_for_update()
        plays = filter_timestamped_plays(events).select(*facts.PLAY_FIELDS)
        # Excluding unplayed recordings keeps `new_matches` small, which can avoid shuffling the log.
        played_recordings = spooled(
            filter_not_null(plays, *RECORDING_KEYS).select(*RECORDING_KEYS).distinct()
        )
        existing_matches = build_recording_lookup(played_recordings, songs, artists)
        updated_dimensions = songs.unionByName(new_songs), artists.unionByName(
            new_artists
        )
        new_matches = spooled(
            match_dimensions(
                played_recordings, *updated_dimensions, excluded=existing_matches
            )
        )
        lake.songplays.append(
            facts.fact_rows(plays.join(new_matches, RECORDING_KEYS)), change_id
        )

    run_concurrently(
        lake.spark,
        partial(lake.songs.append, new_songs, change_id),
        partial(lake.artists.append, new_artists, change_id),
    )


def read_backfilled_songplays(lake: Lake, delivery_id: str) -> DataFrame:
    """Read the fact rows a catalog delivery added. Valid only until their months are compacted."""
    return lake.songplays.read_appended(_catalog_change_id(delivery_id))


def _catalog_change_id(delivery_id: str) -> str:
    return f"catalog-{delivery_id}"
