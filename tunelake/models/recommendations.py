"""Recommend unplayed songs based on each user's artist preferences.

The model has two stages: a user picks an artist, then one of that artist's songs. The artist
probability comes from the user's play counts, smoothed towards a global prior; the song probability
is proportional to listener count. Within an artist, and across all artists a user has never played,
a more popular song therefore always scores higher. The exact top-k songs can thus be taken from the
top of a few rankings, without scoring each user against the whole catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.events import play_count
from tunelake.functions.text import empty_as_null
from tunelake.operators.copies import explode_copies
from tunelake.operators.joins import lookup_join
from tunelake.operators.ordering import top_k_per_group, with_running_total
from tunelake.sources.scratch import spooled
from tunelake.star.matching import with_song_ids
from tunelake.star.plays import filter_listener_plays

# Weight of the global prior, as a pseudocount of plays per user.
_PRIOR_PLAYS = 20

# Number of hash buckets used to rank songs with equal listener counts in parallel.
_TIE_BUCKETS = 256


def recommend_songs(
    events: DataFrame, catalog: DataFrame, cutoff_ms: int, places: int = 10
) -> DataFrame:
    """Return each user's top `places` songs among those only others played before the cutoff.

    `score` is the model's probability that the user's next play is this song.
    """
    training_plays = filter_listener_plays(events).filter(F.col("ts") < cutoff_ms)
    history = spooled(
        with_song_ids(training_plays, catalog)
        .groupBy(F.col("userId").alias("user_id"), "song_id")
        .agg(play_count())
    )
    songs = spooled(_rank_songs(history, catalog))
    user_artist_totals = spooled(
        history.join(songs, "song_id")
        .groupBy("user_id", "artist", "artist_songs")
        .agg(F.sum("plays").alias("own_plays"), F.count("*").alias("played_songs"))
    )
    user_totals = user_artist_totals.groupBy("user_id").agg(
        F.sum("own_plays").alias("user_plays"),
        F.sum("played_songs").alias("played_songs"),
    )

    prior_weight = _PRIOR_PLAYS / max(history.count(), 1)
    weight = F.col("listeners") * (
        F.col("own_plays") / F.col("artist_listeners") + prior_weight
    )
    unplayed = (
        _generate_candidates(user_totals, user_artist_totals, songs, places)
        .groupBy("user_id", "song_id")
        .agg(F.max(weight).alias("weight"), F.min("place").alias("place"))
        .join(history, ["user_id", "song_id"], "left_anti")
    )
    top_songs = top_k_per_group(
        unplayed, ["user_id"], [F.desc("weight"), "place"], places
    )
    score = F.col("weight") / (F.col("user_plays") + _PRIOR_PLAYS)
    return top_songs.join(user_totals, "user_id").select(
        "user_id", "rank", "song_id", score.alias("score")
    )


def _rank_songs(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank played songs by listener count, globally (`place`) and per artist (`artist_place`).

    The `artist` key falls back to the song id if the artist id is missing.
    """
    artists = catalog.groupBy("song_id").agg(
        F.coalesce(F.min(empty_as_null("artist_id")), "song_id").alias("artist")
    )
    listener_counts = history.groupBy("song_id").agg(F.count("*").alias("listeners"))
    popularity_bucket = F.struct(
        -F.col("listeners"), F.pmod(F.xxhash64("song_id"), F.lit(_TIE_BUCKETS))
    )
    global_ranks = with_running_total(
        listener_counts, [], popularity_bucket, ["song_id"], F.lit(1), "place"
    )
    songs = spooled(global_ranks.join(artists, "song_id"))

    rank_bucket = F.floor(F.sqrt("place") / 100)
    ranked_songs = with_running_total(
        songs, ["artist"], rank_bucket, ["place"], F.lit(1), "artist_place"
    )
    artist_totals = songs.groupBy("artist").agg(
        F.count("*").alias("artist_songs"), F.sum("listeners").alias("artist_listeners")
    )
    return lookup_join(ranked_songs, artist_totals, ["artist"])


def _generate_candidates(
    user_totals: DataFrame, user_artist_totals: DataFrame, songs: DataFrame, places: int
) -> DataFrame:
    """Select each user's candidates from the global ranking and those of artists they played.

    Takes the top `played_songs + places` of each, so enough remain after excluding played songs.
    """
    num_candidates = F.col("played_songs") + places
    artist_candidates = explode_copies(
        user_artist_totals.withColumn(
            "copies", F.least(num_candidates, "artist_songs")
        ),
        "artist_place",
    ).join(songs, ["artist", "artist_place"])
    global_candidates = explode_copies(
        user_totals.withColumns({"copies": num_candidates, "own_plays": F.lit(0)}),
        "place",
    ).join(songs, "place")
    columns = [
        "user_id",
        "song_id",
        "own_plays",
        "listeners",
        "artist_listeners",
        "place",
    ]
    return artist_candidates.select(*columns).unionByName(
        global_candidates.select(*columns)
    )
