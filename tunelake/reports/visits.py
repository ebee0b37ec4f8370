"""Session reports: summaries, skip rates, song feedback and song transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import HOUR_MS, period_number
from tunelake.functions.events import is_play
from tunelake.functions.text import is_non_empty
from tunelake.operators.joins import with_group_share
from tunelake.operators.ordering import forward_fill
from tunelake.star.plays import filter_not_null
from tunelake.star.sessions import SESSION, judged_plays, with_next_play

# The `page` values that record user feedback on the current song.
LIKE_PAGE, DISLIKE_PAGE = "Like", "Dislike"


def session_summaries(events: DataFrame) -> DataFrame:
    """Return each session's time range, event counts, entry/exit pages and missing item count."""
    sort_key = F.struct("ts", "itemInSession", "page")
    item_index = F.col("itemInSession")
    missing_count = (
        F.max(item_index) - F.min(item_index) - (F.count_distinct(item_index) - 1)
    )
    return (
        filter_not_null(events, "sessionId", "ts")
        .filter(is_non_empty("userId"))
        .groupBy(
            F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.min(sort_key)["ts"].alias("start_ts"),
            F.max(sort_key)["ts"].alias("end_ts"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
            F.coalesce(missing_count, F.lit(0)).alias("missing_items"),
        )
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute the rate at which each song is skipped before its midpoint."""
    return (
        judged_plays(events)
        .groupBy("artist", "song")
        .agg(F.count("*").alias("judged"), F.count_if("skipped").alias("skips"))
        .withColumn("skip_rate", F.col("skips") / F.col("judged"))
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count and `probability` for each pair of consecutive songs."""
    counts = (
        filter_not_null(with_next_play(events, "artist", "song"), "next")
        .groupBy(
            "artist",
            "song",
            F.col("next.artist").alias("next_artist"),
            F.col("next.song").alias("next_song"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    return with_group_share(counts, ["artist", "song"], "transitions", "probability")


def song_feedback(events: DataFrame) -> DataFrame:
    """Count each song's `likes`, `dislikes` and the distinct `users` who gave feedback.

    Feedback events are deduplicated and attributed to the latest preceding play in the session.
    Timestamp ties between plays are broken by artist and song, descending. If the selected play
    has a null artist or song, the feedback is dropped.
    """
    page = F.col("page")
    session_events = filter_not_null(events, "sessionId", "ts").filter(
        is_non_empty("userId")
    )
    deduped = (
        session_events.filter(is_play() | page.isin(LIKE_PAGE, DISLIKE_PAGE))
        .groupBy(*SESSION, "ts", "page")
        .agg(F.max(F.when(is_play(), F.struct("artist", "song"))).alias("heard"))
        .withColumn("is_play", is_play())
    )
    return (
        forward_fill(
            deduped, SESSION, period_number("ts", HOUR_MS), ["ts", "is_play"], "heard"
        )
        .filter(
            ~F.col("is_play") & F.isnotnull("heard.artist") & F.isnotnull("heard.song")
        )
        .groupBy("heard.artist", "heard.song")
        .agg(
            F.count_if(page == LIKE_PAGE).alias("likes"),
            F.count_if(page == DISLIKE_PAGE).alias("dislikes"),
            F.count_distinct("userId").alias("users"),
        )
    )
