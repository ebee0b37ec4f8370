"""Entry points that run the data quality checks on a directory of feed extracts."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators.copies import count_copies
from tunelake.operators.sizing import bounded_tasks
from tunelake.quality import (
    freshness,
    identity,
    integrity,
    match_audit,
    near_matches,
    quarantine,
)
from tunelake.sources import extracts
from tunelake.sources.extracts import log_events, song_records
from tunelake.sources.scratch import new_scratch_path, spooled
from tunelake.star.queries import (
    artists_table,
    songplays_table,
    songs_table,
    users_table,
)
from tunelake.star.tables import build_star_schema


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds into the shared scratch directory and return the quarantined lines."""
    output = quarantine.ValidatedFeeds(spark, new_scratch_path(spark, "validated"))
    lines = extracts.song_lines(spark, data_dir), extracts.log_lines(spark, data_dir)
    quarantine.validate_feeds(*lines, output)
    return output.quarantine.read()


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across both log deliveries and count how many times each was sent."""
    events = extracts.read_all_log_events(spark, data_dir)
    with bounded_tasks(events):
        return spooled(count_copies(events))


def log_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, in days, for each event date."""
    return freshness.compute_arrival_delays(extracts.log_lines(spark, data_dir))


def songplays_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly fact table drift caused by late-arriving events and catalog updates."""
    updates = extracts.song_updates(spark, data_dir)
    unchanged = song_records(spark, data_dir).join(updates, "song_id", "left_anti")
    events = extracts.read_all_log_events(spark, data_dir)
    with bounded_tasks(events):
        refreshed = build_star_schema(unchanged.unionByName(updates), events)
        return spooled(
            freshness.compute_fact_drift(
                songplays_table(spark, data_dir), refreshed.songplays
            )
        )


def star_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table that have no match in a related table."""
    events = log_events(spark, data_dir)
    with bounded_tasks(events):
        return spooled(
            integrity.check_referential_integrity(
                build_star_schema(song_records(spark, data_dir), events)
            )
        )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song, artist and user ids that have more than one row."""
    return integrity.find_key_conflicts(
        songs_table(spark, data_dir),
        artists_table(spark, data_dir),
        users_table(spark, data_dir),
    )


def play_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's plays that match the catalog, and the unmatched ones by reason."""
    return match_audit.match_outcomes(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that cause join fan-out in the fact table."""
    return match_audit.audit_fanout(
        log_events(spark, data_dir),
        songs_table(spark, data_dir),
        artists_table(spark, data_dir),
    )


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played songs that are missing from the catalog."""
    return match_audit.catalog_gaps(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def tolerant_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played recordings to the catalog on normalized text and length within one second."""
    return near_matches.tolerant_matches(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def title_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalog title for each misspelled title in the log."""
    return near_matches.typo_candidates(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that refer to the same artist across both catalog deliveries."""
    catalog = song_records(spark, data_dir).unionByName(
        extracts.song_updates(spark, data_dir)
    )
    return identity.artist_clusters(catalog)
