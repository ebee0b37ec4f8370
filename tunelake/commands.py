"""Subcommand handlers. Their docstrings are used as the CLI help text."""

import inspect
from argparse import Namespace
from datetime import date, datetime, time, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunelake.discovery import artists, listeners, songs
from tunelake.explore import views
from tunelake.explore.preview import first_rows, show_rows
from tunelake.explore.profile import column_profile, discovered_fields
from tunelake.models import churn, embeddings, recommendations, segments, skips
from tunelake.plans import compaction, erasure, incremental, upserts
from tunelake.plans import refresh as rebuild
from tunelake.plans.mart import publish_mart
from tunelake.quality import identity, integrity, match_audit, near_matches, quarantine
from tunelake.reports import audience, music, sketches, traffic, visits
from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA
from tunelake.sources import feeds
from tunelake.sources.archive import archive_files
from tunelake.sources.files import join_path
from tunelake.sources.json_lines import parse_records
from tunelake.sources.lake import (
    SONG_ARTIST_PARTITION_COLUMNS,
    SONG_YEAR_PARTITION_COLUMNS,
    Lake,
)
from tunelake.sources.scratch import spooled
from tunelake.star import dimensions, facts, history
from tunelake.star.tables import read_star_schema
from tunelake.streaming.batches import AVAILABLE_NOW, read_line_stream
from tunelake.streaming.hourly import HourlyPlays
from tunelake.streaming.ingest import LogIngest
from tunelake.streaming.spells import ListeningSpells
from tunelake.streaming.star import (
    PlayCatalogJoin,
    start_songplays,
    start_users_and_time,
)
from tunelake.streaming.trending import TrendingSongs

# Each report takes `events`, `catalog` or both. Some also take `cutoff_ms`.
REPORTS = {
    report_fn.__name__.replace("_", "-"): report_fn
    for report_fn in (
        music.weekly_chart,
        music.top_artists_by_location,
        music.artist_statements,
        music.plays_by_decade,
        music.plays_by_origin,
        music.catalog_coverage,
        audience.listening_profiles,
        audience.audience_cube,
        audience.active_listeners,
        audience.cohort_retention,
        audience.tier_conversion,
        audience.platform_share,
        visits.session_summaries,
        visits.skip_rates,
        visits.song_transitions,
        visits.song_feedback,
        traffic.plays_by_weekday_hour,
        traffic.daily_peaks,
        sketches.artist_listeners,
        sketches.length_quantiles,
        sketches.heavy_songs,
        dimensions.canonical_artists,
        facts.direct_songplays,
        history.level_history,
        match_audit.match_outcomes,
        match_audit.catalog_gaps,
        near_matches.tolerant_matches,
        near_matches.typo_candidates,
        identity.artist_clusters,
        artists.related_artists,
        artists.artist_communities,
        songs.frequent_song_sets,
        songs.song_ranks,
        listeners.similar_listeners,
        recommendations.recommend_songs,
        churn.churn_scores,
        skips.skip_scores,
        segments.listener_segments,
        embeddings.song_embeddings,
    )
}

STREAMS = (
    "ingest",
    "songplays",
    "dimensions",
    "matches",
    "hourly",
    "spells",
    "trending",
)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all five star schema tables from both feeds and print their row counts."""
    lake = _open_lake(spark, options)
    patterns = options.catalog_pattern, options.log_pattern
    rebuild.full_refresh(
        lake, options.input, *patterns, _build_read_options(options), options.run_id
    )
    show_rows(rebuild.count_rows_by_table(lake))


def load_catalog(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the songs and artists tables from the catalog."""
    lake = _open_lake(spark, options)
    rebuild.load_catalog(
        lake, options.input, options.catalog_pattern, _build_read_options(options)
    )


def load_log(spark: SparkSession, options: Namespace) -> None:
    """Rebuild users, time and songplays from the log and the stored songs and artists."""
    rebuild.load_log(
        _open_lake(spark, options),
        options.input,
        options.log_pattern,
        _build_read_options(options),
    )


def add_log(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load the log files matching the pattern into the lake."""
    plays = spooled(rebuild.select_required_plays(_log(spark, options)))
    incremental.add_log_delivery(_open_lake(spark, options), plays, options.delivery_id)


def add_catalog(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load catalog files matching the pattern and backfill newly matched plays."""
    catalog = _catalog(spark, options)
    events = _log(spark, options)
    incremental.add_catalog_delivery(
        _open_lake(spark, options), catalog, events, options.delivery_id
    )


def upsert_songs(spark: SparkSession, options: Namespace) -> None:
    """Upsert songs from the catalog files matching the pattern."""
    upserts.upsert_songs(
        _open_lake(spark, options).songs, _catalog(spark, options), options.delivery_id
    )


def upsert_users(spark: SparkSession, options: Namespace) -> None:
    """Upsert users from the log files matching the pattern into the current users table."""
    table = upserts.current_users_table(
        spark, join_path(options.lake, upserts.CURRENT_USERS_NAME)
    )
    upserts.upsert_users(
        table, _log(spark, options), options.delivery_id, options.buckets
    )


def mart(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the denormalized listening_mart table from the five star schema tables."""
    publish_mart(_open_lake(spark, options))


def erase_dormant(spark: SparkSession, options: Namespace) -> None:
    """Delete users from the lake if they have no log events since the cutoff."""
    erasure.erase_dormant_users(
        _open_lake(spark, options), _log(spark, options), _cutoff_ms(options)
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the time and songplays tables."""
    lake = _open_lake(spark, options)
    for table in (lake.time, lake.songplays):
        compaction.compact(table, options.target_bytes)


def validate(spark: SparkSession, options: Namespace) -> None:
    """Load both feeds into typed tables, quarantine invalid lines and print error counts."""
    output = quarantine.ValidatedFeeds(spark, join_path(options.lake, "validated"))
    lines = [
        archive_files(spark, options.input, pattern, _build_read_options(options))
        for pattern in (options.catalog_pattern, options.log_pattern)
    ]
    quarantine.validate_feeds(*lines, output)
    show_rows(output.quarantine.read().groupBy("feed", "reason").count())


def check(spark: SparkSession, options: Namespace) -> None:
    """Check referential integrity by counting orphaned rows in each stored table."""
    _save_or_show(
        integrity.check_referential_integrity(
            read_star_schema(_open_lake(spark, options))
        ),
        options,
    )


def preview(spark: SparkSession, options: Namespace) -> None:
    """Show a few records from a feed."""
    _save_or_show(first_rows(_read_feed(spark, options), options.rows), options)


def schema(spark: SparkSession, options: Namespace) -> None:
    """Show the schema inferred from a feed's files."""
    pattern = (
        options.catalog_pattern if options.feed == "catalog" else options.log_pattern
    )
    lines = feeds.read_lines(
        spark, options.input, pattern, _build_read_options(options)
    )
    _save_or_show(discovered_fields(lines), options)


def profile(spark: SparkSession, options: Namespace) -> None:
    """Show null counts, distinct counts and value ranges for a feed's columns."""
    _save_or_show(column_profile(_read_feed(spark, options)), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against catalog_feed, log_feed and the stored tables, whichever exist."""
    sources = options.input, options.lake, options.catalog_pattern, options.log_pattern
    _save_or_show(
        views.run_sql(spark, options.statement, *sources, _build_read_options(options)),
        options,
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit or model over the feeds."""
    report_fn = REPORTS[options.name]
    input_loaders = {
        "events": partial(_log, spark),
        "catalog": partial(_catalog, spark),
        "cutoff_ms": _cutoff_ms,
    }
    required_inputs = (
        input_loaders.keys() & inspect.signature(report_fn).parameters.keys()
    )
    _save_or_show(
        report_fn(**{name: input_loaders[name](options) for name in required_inputs}),
        options,
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    lake = _open_lake(spark, options)
    lines = read_line_stream(spark, options.log_folder)
    events = parse_records(lines, LOG_EVENT_SCHEMA)
    if options.job == "matches":
        if not options.catalog_folder:
            raise SystemExit("This job needs --catalog-folder")
        catalog = parse_records(
            read_line_stream(spark, options.catalog_folder), CATALOG_RECORD_SCHEMA
        )
        start_query = partial(PlayCatalogJoin(spark, lake.root).start, events, catalog)
    else:
        start_query = {
            "ingest": partial(LogIngest(spark, lake.root).start, lines),
            "songplays": partial(start_songplays, lake, events),
            "dimensions": partial(start_users_and_time, lake, events),
            "hourly": partial(HourlyPlays(spark, lake.root).start, events),
            "spells": partial(ListeningSpells(spark, lake.root).start, events),
            "trending": partial(TrendingSongs(spark, lake.root).start, events),
        }[options.job]
    trigger = {"processingTime": options.every} if options.every else AVAILABLE_NOW
    start_query(options.checkpoint, trigger).awaitTermination()


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(
        spark,
        options.lake,
        (
            SONG_YEAR_PARTITION_COLUMNS
            if options.songs_by_year
            else SONG_ARTIST_PARTITION_COLUMNS
        ),
    )


def _build_read_options(options: Namespace) -> feeds.ReadOptions:
    return feeds.ReadOptions(strict=options.strict, recursive=options.recursive)


def _catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    return feeds.read_catalog(
        spark, options.input, options.catalog_pattern, _build_read_options(options)
    )


def _log(spark: SparkSession, options: Namespace) -> DataFrame:
    return feeds.read_log(
        spark, options.input, options.log_pattern, _build_read_options(options)
    )


def _read_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        _catalog(spark, options) if options.feed == "catalog" else _log(spark, options)
    )


def _cutoff_ms(options: Namespace) -> int:
    if not options.cutoff:
        raise SystemExit("This model needs --cutoff")
    midnight = datetime.combine(
        date.fromisoformat(options.cutoff), time(), timezone.utc
    )
    return int(midnight.timestamp()) * 1000


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        show_rows(df, options.rows)
