"""Report entry points that run against a directory of feed extracts."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.reports import audience, music, sketches, traffic, visits
from tunelake.sources.extracts import late_log_events, log_events, song_records
from tunelake.sources.scratch import new_scratch_path


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 songs for each week."""
    return music.weekly_chart(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listener count for each location."""
    return music.top_artists_by_location(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def artist_monthly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly listening metrics for each artist."""
    return music.artist_statements(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by subscription tier and release decade."""
    return music.plays_by_decade(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by the artist's geographic location."""
    return music.plays_by_origin(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each artist's catalog that has been played."""
    return music.catalog_coverage(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening activity."""
    return audience.listening_profiles(log_events(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by month, tier and gender, with subtotals."""
    return audience.audience_cube(log_events(spark, data_dir))


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active listener counts for each day."""
    return audience.active_listeners(log_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return audience.cohort_retention(log_events(spark, data_dir))


def tier_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free-to-paid conversion rate and time to conversion."""
    return audience.tier_conversion(log_events(spark, data_dir))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's monthly share of plays."""
    return audience.platform_share(log_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each session."""
    return visits.session_summaries(log_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate for each song."""
    return visits.skip_rates(log_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive songs."""
    return visits.song_transitions(log_events(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes and dislikes attributed to each song."""
    return visits.song_feedback(log_events(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays by day of week and hour."""
    return traffic.plays_by_weekday_hour(log_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays for each day."""
    return traffic.daily_peaks(log_events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners for each artist."""
    return sketches.artist_listeners(log_events(spark, data_dir))


def approx_listeners_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, merge in late-arriving events, and estimate listeners per period."""
    sketch_table = sketches.daily_listeners_table(
        spark, new_scratch_path(spark, "daily-listeners")
    )
    sketches.merge_into_daily_listeners(
        sketch_table, log_events(spark, data_dir), "log"
    )
    sketches.merge_into_daily_listeners(
        sketch_table, late_log_events(spark, data_dir), "late-log"
    )
    return sketches.estimate_listeners_by_period(sketch_table.read())


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the length of played songs."""
    return sketches.length_quantiles(log_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs estimated to account for at least 0.5% of all plays."""
    return sketches.heavy_songs(log_events(spark, data_dir))
