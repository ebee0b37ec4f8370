"""Fuzzy matching to recover plays that have no exact catalog match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.events import play_count
from tunelake.functions.text import normalize_text
from tunelake.operators.edit_distance import edit_distance_join
from tunelake.star.matching import RECORDING_KEYS, prepare_catalog_for_join
from tunelake.star.plays import filter_not_null, plays


def tolerant_matches(
    events: DataFrame, catalog: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Return each played recording with its best fuzzy match's `song_id` and `duration`, or nulls.

    Text may differ in Unicode form, case and spacing, and the length by up to `tolerance` seconds.
    Candidates are ranked by nearest duration, then smallest id, then shortest duration.

    To avoid a cross join of each title's lengths and durations, both are sorted together in bins
    of width `tolerance`, and each length is compared only with the nearest duration on either side.
    """
    text_keys = [
        normalize_text(F.col(name)).alias(f"{name}_key") for name in ("song", "artist")
    ]
    length_bin = F.rint(F.col("length") / tolerance)
    play_counts = (
        filter_not_null(plays(events), *RECORDING_KEYS)
        .groupBy(*RECORDING_KEYS)
        .agg(play_count())
        .select("*", *text_keys, length_bin.alias("cell"))
    )
    candidate_bins = [
        F.rint(F.col("length") / tolerance + step / 2) for step in range(-2, 3)
    ]
    candidates = (
        filter_not_null(prepare_catalog_for_join(catalog), "song_id")
        .select(*text_keys, "length", "song_id")
        .groupBy("song_key", "artist_key", "length")
        .agg(
            F.struct(F.min("song_id").alias("song_id"), F.col("length")).alias("entry")
        )
        .withColumn("cell", F.explode(F.array_distinct(F.array(*candidate_bins))))
    )

    def find_nearest(order: Column) -> Column:
        bin_window = Window.partitionBy("song_key", "artist_key", "cell").orderBy(order)
        return F.last("entry", ignorenulls=True).over(bin_window)

    def score_candidate(side: str) -> Column:
        duration = F.col(f"{side}.length")
        length_diff = F.abs(duration - F.col("length"))
        score = F.struct(
            length_diff.alias("gap"), f"{side}.song_id", duration.alias("duration")
        )
        return F.when(length_diff <= tolerance, score)

    return (
        play_counts.unionByName(candidates, allowMissingColumns=True)
        .withColumns(
            {
                "below": find_nearest(F.asc("length")),
                "above": find_nearest(F.desc("length")),
            }
        )
        .filter(F.col("plays").isNotNull())
        .withColumn("best", F.least(score_candidate("below"), score_candidate("above")))
        .select(*RECORDING_KEYS, "plays", "best.song_id", "best.duration")
    )


def typo_candidates(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched song, find its artist's closest `title` within `max_distance` edits."""
    titles = (
        filter_not_null(catalog, "artist_name", "title")
        .select(F.col("artist_name").alias("artist"), "title")
        .distinct()
    )
    unmatched = (
        filter_not_null(plays(events), "artist", "song")
        .groupBy("artist", "song")
        .agg(play_count())
        .join(
            titles.withColumnRenamed("title", "song"), ["artist", "song"], "left_anti"
        )
    )
    return (
        edit_distance_join(unmatched, "song", titles, "title", ["artist"], max_distance)
        .groupBy("artist", "song", "plays")
        .agg(F.min(F.struct("distance", "title")).alias("best"))
        .select("artist", "song", "best.title", "best.distance", "plays")
    )
