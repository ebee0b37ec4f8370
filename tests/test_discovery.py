"""Compare results that cannot be expressed in SQL with brute-force results on the same extracts."""

from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.builders import create_catalog_df, create_log_df, play, song
from tests.comparison import bag, connect
from tunelake.discovery import queries
from tunelake.discovery.artists import artist_communities
from tunelake.discovery.sql import ALL_SIMILAR_LISTENERS, SESSION_ARTISTS
from tunelake.quality.queries import title_typo_candidates
from tunelake.star.sql import PLAYS


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_typo_candidates_are_nearest_titles_by_edit_distance(spark, data_dir):
    conn = connect(data_dir)
    catalog = conn.sql(
        "SELECT artist_name, title FROM song_records WHERE title IS NOT NULL"
    )
    titles_by_artist = brute_force.group_by_key(catalog.fetchall())
    play_counts = conn.sql(f"""
        SELECT artist, song, count(*) FROM ({PLAYS})
        WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2
    """)
    expected = Counter()
    for artist, song, plays in play_counts.fetchall():
        candidates = [
            title
            for title in titles_by_artist[artist]
            if abs(len(title) - len(song)) <= 2
        ]
        scored = [
            (brute_force.edit_distance(song, title), title) for title in candidates
        ]
        distance, title = min(scored, default=(0, None))
        if distance in (1, 2):
            expected[artist, song, title, distance, plays] = 1
    assert bag(title_typo_candidates(spark, data_dir)) == expected != {}


def test_similar_listeners_have_perfect_precision_and_high_recall(spark, data_dir):
    expected = Counter(connect(data_dir).sql(ALL_SIMILAR_LISTENERS).fetchall())
    actual = bag(queries.similar_listeners(spark, data_dir))
    assert actual <= expected and actual.total() >= 0.95 * expected.total() > 0


def test_communities_cover_all_artists_and_reflect_session_cooccurrence(
    spark, large_dir
):
    session_artists = connect(large_dir).sql(SESSION_ARTISTS).fetchall()
    rows = queries.artist_communities(spark, large_dir).collect()
    community = {row.artist_id: row.community_id for row in rows}
    sizes = Counter(community.values())
    assert {row.artist_id: row.sessions for row in rows} == Counter(
        row[2] for row in session_artists
    )
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert all(community[community_id] == community_id for community_id in sizes)

    sessions = brute_force.group_by_key(
        (row[:2], row[2]) for row in session_artists
    ).values()
    edges = [
        [community[a], community[b]]
        for group in sessions
        for a, b in combinations(group, 2)
    ]
    volumes = Counter(endpoint for edge in edges for endpoint in edge)
    internal_edge_fraction = sum(a == b for a, b in edges) / len(edges)
    random_baseline = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_edge_fraction > 2 * random_baseline


def test_cooccurring_artists_are_clustered_and_isolated_artist_is_singleton(spark):
    artist_ids = {name: name.upper() for name in "abcdefg"} | {"h": "", "i": None}
    records = [
        song(artist_name=name, artist_id=id_) for name, id_ in artist_ids.items()
    ] * 2
    sessions = ["abc", "abch", "ab", "b", "def", "defi", "deff", "f", "cd", "g"]
    events = [
        play(sessionId=session_id, artist=name)
        for session_id, names in enumerate(sessions)
        for name in names
    ]
    guest_events = [
        play(userId="", sessionId=session_id, artist=name)
        for session_id in (1, 2)
        for name in "ag"
    ]
    communities_df = artist_communities(
        create_log_df(spark, *events, *guest_events), create_catalog_df(spark, *records)
    )
    assert brute_force.group_by_key(
        communities_df.select("community_id", "artist_id").collect()
    ) == {
        "B": {"A", "B", "C"},
        "D": {"D", "E", "F"},
        "G": {"G"},
    }
