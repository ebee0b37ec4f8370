"""Test that compaction scans the file listing once per pass, using synthetic data."""

import pytest

from tests.builders import create_catalog_df, data_files, create_log_df, play, song
from tests.comparison import bag
from tunelake.plans.compaction import compact
from tunelake.star.tables import build_star_schema


def build_songplays_df(spark, *events: dict):
    return build_star_schema(
        create_catalog_df(spark, song()), create_log_df(spark, *events)
    ).songplays


def test_compaction_runs_one_job_when_table_is_already_compact(spark, lake, settings):
    lake.songplays.overwrite(build_songplays_df(spark, play()))
    # Disable AQE, which would run each stage as a separate job.
    settings({"spark.sql.adaptive.enabled": "false"})
    spark.sparkContext.setJobGroup("compact table", "")
    compact(lake.songplays)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("compact table")) == 1
    )


@pytest.mark.parametrize("appends", [0, 2])
def test_compaction_preserves_rows_without_valid_month_partitions(spark, lake, appends):
    table, ts_ns = lake.songplays, 1_583 * 10**15
    for i in range(appends):
        table.append(build_songplays_df(spark, play(ts=ts_ns, userId=None)), str(i))
    compact(table)
    assert (
        list(bag(table.read(), "month", "user_id").elements())
        == [(None, None)] * appends
    )
    assert len(data_files(table.path)) == min(appends, 1)
