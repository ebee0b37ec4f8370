"""Tests for model accuracy on a time-based holdout, data leakage and degenerate input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key, pairwise_auc
from tests.builders import epoch_ms, create_log_df, play, song
from tests.comparison import assert_matches_sql, bag, connect
from tunelake.functions.clock import HOUR_MS
from tunelake.models import churn, queries, segments, skips, sql
from tunelake.models.queries import CUTOFF_MS
from tunelake.reports.sql import SONG_IDS
from tunelake.sources.extracts import log_events, song_records
from tunelake.star.sql import KNOWN_USER_PLAYS, RECORDING_JOIN_CONDITION

FROM_MATCHED_PLAYS = (
    f"FROM ({KNOWN_USER_PLAYS}) p JOIN ({SONG_IDS}) c ON {RECORDING_JOIN_CONDITION}"
)


def compute_auc(rows: list, label_col: str) -> float:
    positives = [row.score for row in rows if row[label_col]]
    return pairwise_auc(positives, [row.score for row in rows if not row[label_col]])


def played_songs(data_dir: str, predicate: str) -> list[tuple]:
    return (
        connect(data_dir)
        .sql(f"SELECT userId, song_id {FROM_MATCHED_PLAYS} WHERE {predicate}")
        .fetchall()
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    history_by_user = group_by_key(played_songs(large_dir, f"ts < {CUTOFF_MS}"))
    holdout = set(played_songs(large_dir, f"ts >= {CUTOFF_MS}"))
    listener_counts = Counter(
        song_id for songs in history_by_user.values() for song_id in songs
    )
    ranking = [song_id for song_id, _ in listener_counts.most_common()]
    baseline = {
        (user, song_id)
        for user, songs in history_by_user.items()
        for song_id in [
            candidate
            for candidate in ranking[: len(songs) + 10]
            if candidate not in songs
        ][:10]
    }
    recommended = set(
        bag(queries.song_recommendations(spark, large_dir), "user_id", "song_id")
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > 1.5 * len(baseline & holdout)


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir"])
def test_recommendations_are_top_scoring_unplayed_songs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = played_songs(data_dir, f"ts < {CUTOFF_MS}")
    song_artist_sql = "SELECT song_id, coalesce(min(nullif(artist_id, '')), song_id) FROM song_records"
    artist_by_song = dict(
        connect(data_dir).sql(f"{song_artist_sql} GROUP BY 1").fetchall()
    )
    listener_counts = Counter(song_id for _, song_id in set(history))
    artist_popularity = Counter(artist_by_song[song_id] for _, song_id in set(history))
    recommendations_by_user = group_by_key(
        (row.user_id, row)
        for row in queries.song_recommendations(spark, data_dir).collect()
    )
    for user, played_ids in group_by_key(history).items():
        artist_plays = Counter(
            artist_by_song[song_id] for listener, song_id in history if listener == user
        )
        artist_affinity = {
            artist_id: (
                artist_plays[artist_id] + 20 * popularity / listener_counts.total()
            )
            / (artist_plays.total() + 20)
            for artist_id, popularity in artist_popularity.items()
        }
        scores = {
            song_id: artist_affinity[artist_by_song[song_id]]
            * count
            / artist_popularity[artist_by_song[song_id]]
            for song_id, count in listener_counts.items()
            if song_id not in played_ids
        }
        rows = sorted(recommendations_by_user.pop(user, ()))
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores.values())[::-1][:10]
        )
        assert all(row.score == pytest.approx(scores.pop(row.song_id)) for row in rows)
    assert not recommendations_by_user


def checked_churn_scores(spark, data_dir: str) -> list:
    """Check the scored users and churn labels against the reference SQL and return the rows."""
    scores_df = queries.listener_churn_scores(spark, data_dir)
    assert_matches_sql(scores_df.drop("score"), connect(data_dir), sql.CHURN_OUTCOMES)
    return scores_df.collect()


def checked_skip_scores(spark, data_dir: str) -> list:
    """Check the scored plays and skip labels against the reference SQL and return the rows."""
    scores_df = queries.skip_prediction(spark, data_dir)
    assert_matches_sql(scores_df.drop("score"), connect(data_dir), sql.SKIP_OUTCOMES)
    return scores_df.collect()


def test_churn_scores_rank_churned_users_first(spark, large_dir):
    assert compute_auc(checked_churn_scores(spark, large_dir), "churned") > 0.7


def test_skip_scores_rank_skipped_plays_first(spark, medium_dir):
    assert compute_auc(checked_skip_scores(spark, medium_dir), "skipped") > 0.6


@pytest.mark.parametrize("checked_scores", [checked_churn_scores, checked_skip_scores])
def test_scores_are_valid_probabilities_on_messy_feeds(
    spark, messy_dir, checked_scores
):
    scores = [row.score for row in checked_scores(spark, messy_dir)]
    assert 0 <= min(scores) < max(scores) <= 1


@pytest.mark.parametrize("model", [churn.churn_scores, skips.skip_scores])
def test_scores_ignore_events_at_or_after_cutoff(spark, messy_dir, model):
    events = log_events(spark, messy_dir)
    future_events = events.withColumn("ts", CUTOFF_MS + F.pmod("ts", F.lit(7)))
    before, after = (
        {row[:-2]: row.score for row in model(log_df, CUTOFF_MS).collect()}
        for log_df in (events, events.union(future_events))
    )
    assert len(set(before.values())) > 1 and all(
        0 <= score <= 1 for score in before.values()
    )
    assert {key: after[key] for key in before} == pytest.approx(before, rel=1e-4)


def assert_good_clustering(rows: list) -> None:
    profiles = np.array([[row[part] for part in segments.DAY_PARTS] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert np.allclose(profiles.sum(axis=1), 1) and set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    assert (
        distances.min(axis=1).sum()
        < 0.25 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_segments_fit_listener_profiles(spark, medium_dir):
    assert_good_clustering(queries.listener_segments(spark, medium_dir).collect())


def test_profiles_match_reference_sql_and_determine_segment(spark, messy_dir):
    users = queries.listener_segments(spark, messy_dir)
    assert_matches_sql(users.drop("segment"), connect(messy_dir), sql.DAY_PART_SHARES)
    assert len(bag(users, *segments.DAY_PARTS)) == len(
        bag(users, *segments.DAY_PARTS, "segment")
    )


def test_all_segments_are_used_when_all_users_listen_mostly_at_night(spark):
    events = [
        play(
            userId=str(user),
            ts=epoch_ms("2020-01-01") + 6 * HOUR_MS * (play_index < user),
        )
        for user in range(20)
        for play_index in range(60)
    ]
    assert_good_clustering(
        segments.listener_segments(create_log_df(spark, *events)).collect()
    )


def test_segmentation_raises_when_not_converged(spark, small_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.listener_segments(log_events(spark, small_dir), max_iterations=1)


def test_training_cutoffs_control_churn_training_window(spark, medium_dir):
    events = log_events(spark, medium_dir)
    recent_events = events.filter(F.col("ts") >= CUTOFF_MS - 42 * 24 * HOUR_MS)

    def compute_scores(log_df, training_cutoffs: int) -> dict:
        scores_df = churn.churn_scores(log_df, CUTOFF_MS, training_cutoffs)
        return dict(scores_df.select("user_id", "score").collect())

    assert (
        compute_scores(recent_events, 1)
        == pytest.approx(compute_scores(events, 1))
        != compute_scores(events, 6)
    )
