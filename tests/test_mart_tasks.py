"""Test that task counts for the mart joins scale with fact table size, using synthetic data."""

from tests.builders import create_catalog_df, create_log_df, play, song
from tests.comparison import bag
from tests.task_counts import measure_task_counts
from tunelake.plans.mart import mart_table, publish_mart
from tunelake.plans.refresh import refresh


def test_mart_task_count_scales_with_fact_table_size(spark, lake, ten_rows_per_task):
    refresh(
        lake,
        create_catalog_df(spark, song()),
        create_log_df(spark, *[play(ts=ts) for ts in range(230)]),
    )
    assert 23 in measure_task_counts(spark, lambda: publish_mart(lake))
    assert bag(mart_table(lake).read(), "ts", "song_id") == {
        (ts, "S1"): 1 for ts in range(230)
    }
