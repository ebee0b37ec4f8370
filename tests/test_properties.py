"""Property-based tests for invariants that hold for any input feeds."""

import unicodedata
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    epoch_ms,
    create_catalog_df,
    create_df,
    create_log_df,
    play,
    song,
)
from tests.comparison import bag
from tunelake.functions.text import normalize_nfc
from tunelake.star import dimensions
from tunelake.star.tables import build_star_schema

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
texts = st.sampled_from([None, "", "a", "a", "a"])
records = st.builds(
    song, song_id=texts, artist_id=texts, title=texts, artist_location=texts
)
events = st.builds(play, song=texts, userId=texts, ts=st.sampled_from([None, 1, 2]))


@few_examples
@given(
    st.sets(st.integers(epoch_ms("1000-01-01"), epoch_ms("9999-12-31")), min_size=50)
)
def test_time_dimension_matches_standard_library(spark, timestamps):
    expected = {}
    for ts in timestamps:
        dt = datetime(1970, 1, 1) + timedelta(milliseconds=ts)
        date_parts = dt.hour, dt.day, dt.isocalendar().week, dt.month, dt.year
        expected[
            (ts, f"{dt:%Y-%m-%d %H:%M:%S}", *date_parts, dt.isoweekday() % 7 + 1)
        ] = 1
    assert (
        bag(dimensions.time(create_log_df(spark, *[play(ts=ts) for ts in timestamps])))
        == expected
    )


@few_examples
@given(st.lists(st.text("aeA \u0301\u0323\u212b\ufb01\u1100\u1161🎵"), min_size=50))
def test_nfc_normalization_matches_standard_library(spark, words):
    words_df = create_df(spark, "word string", [(word,) for word in words])
    actual = dict(words_df.select("word", normalize_nfc(F.col("word"))).collect())
    assert actual == {word: unicodedata.normalize("NFC", word) for word in words}


@few_examples
@given(st.lists(records, min_size=8), st.lists(events, min_size=8))
def test_fact_table_has_referential_integrity(spark, catalog_records, log_events):
    star = build_star_schema(
        create_catalog_df(spark, *catalog_records), create_log_df(spark, *log_events)
    )
    fact_rows = star.songplays.collect()
    for key, dimension_df in zip(
        ("song_id", "artist_id", "user_id", "ts"), star[:4], strict=True
    ):
        assert {(row[key],) for row in fact_rows} - {(None,)} <= bag(
            dimension_df, key
        ).keys()
