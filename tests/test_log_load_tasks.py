"""Test that the log load's task count scales with log size, using synthetic data."""

from tests.builders import create_catalog_df, create_log_df, play, song
from tests.comparison import bag
from tests.task_counts import measure_task_counts
from tunelake.plans import refresh


def test_refresh_task_count_scales_with_log_size(spark, lake, ten_rows_per_task):
    catalog = create_catalog_df(spark, song())
    events = create_log_df(spark, *[play(ts=ts) for ts in range(230)])
    conf_before = spark.conf.getAll
    assert 23 in measure_task_counts(
        spark, lambda: refresh.refresh(lake, catalog, events)
    )
    assert spark.conf.getAll == conf_before
    for table in (lake.time, lake.songplays):
        assert bag(table.read(), "ts") == {(ts,): 1 for ts in range(230)}
