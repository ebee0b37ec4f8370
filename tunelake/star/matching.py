"""Match plays to catalog records.

The log has no catalog ids, so plays are joined on `song`, `artist` and `length`, which must exactly
equal the catalog's title, artist name and duration. Null keys never match.

These joins have no broadcast hints because the catalog grows without bound. Spark broadcasts it
while it is small, then falls back to a shuffle join, where AQE handles skew from popular songs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import is_non_empty
from tunelake.operators.joins import split_large_groups
from tunelake.sources.scratch import spooled
from tunelake.star.plays import filter_not_null

RECORDING_KEYS = ["song", "artist", "length"]
_CATALOG_TO_LOG_COLUMNS = {
    "title": "song",
    "artist_name": "artist",
    "duration": "length",
}

# Artists with at most this many rows get every (song, name) pair in the lookup, played or not.
_FEW_NAMES = 32


def rename_to_log_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's join keys to the column names used in the log."""
    return catalog.withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS)


def prepare_catalog_for_join(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's join keys to `RECORDING_KEYS` and drop rows with a null key."""
    return filter_not_null(rename_to_log_columns(catalog), *RECORDING_KEYS)


def artist_songs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join songs to artists on `artist_id`, listing each song under every artist name variant.

    Empty artist ids are excluded because the stored songs table reads them back as null.
    """
    joined = songs.filter(is_non_empty("artist_id")).join(artists, "artist_id")
    return joined.select("artist_id", "song_id", "artist_name", "title", "duration")


def match_dimensions(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Add `song_id` and `artist_id`, returning one row per play and matching `artist_songs` row.

    Plays are joined to the catalog once, on all three keys. Recordings in `excluded` never match.
    The lookup is materialized so Spark knows its size before deciding whether to shuffle the plays.
    """
    lookup = build_recording_lookup(plays, songs, artists)
    if excluded is not None:
        lookup = lookup.join(excluded, RECORDING_KEYS, "left_anti")
    return plays.join(spooled(lookup), RECORDING_KEYS).select(
        *plays.columns, "song_id", "artist_id"
    )


def build_recording_lookup(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build a subset of `artist_songs`, with log column names, covering every match for `plays`.

    The full join is quadratic for an artist with many songs and many name variants. For those
    artists, only played recordings are included: the artist name resolves to an id, which is then
    used to look up the song. If there are no such artists, `plays` is not scanned.
    """
    songs = rename_to_log_columns(songs.filter(is_non_empty("artist_id")))
    # Rows with an empty id never match, but would be grouped as one artist with many names.
    artists = artists.filter(is_non_empty("artist_id"))
    artist_names = rename_to_log_columns(artists.select("artist_id", "artist_name"))
    small_groups, large_groups = split_large_groups(
        artist_names, ["artist_id"], _FEW_NAMES
    )
    lookup = songs.join(small_groups, "artist_id").select(
        *RECORDING_KEYS, "song_id", "artist_id"
    )
    if large_groups is not None:
        played_recordings = (
            plays.select(*RECORDING_KEYS).distinct().join(large_groups, "artist")
        )
        matched = played_recordings.join(songs, ["artist_id", "song", "length"])
        lookup = lookup.union(matched.select(*lookup.columns))
    return lookup


def with_song_ids(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `song_id`, returning one row per play and distinct, non-null matching id."""
    return _with_ids(plays, catalog, "song_id", F.col("song_id").isNotNull())


def with_artist_ids(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `artist_id`, returning one row per play and distinct, non-empty matching id."""
    return _with_ids(plays, catalog, "artist_id", is_non_empty("artist_id"))


def _with_ids(
    plays: DataFrame, catalog: DataFrame, name: str, is_valid: Column
) -> DataFrame:
    ids = (
        prepare_catalog_for_join(catalog)
        .filter(is_valid)
        .select(*RECORDING_KEYS, name)
        .distinct()
    )
    return plays.join(ids, RECORDING_KEYS)
