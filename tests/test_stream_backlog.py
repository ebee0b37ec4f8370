"""Test that a large micro-batch increases task count, not task size. All data is synthetic."""

from tests.builders import create_catalog_df, create_log_df, play, song
from tests.comparison import bag
from tests.task_counts import get_group_task_counts
from tunelake.plans.refresh import store_catalog
from tunelake.schemas import LOG_EVENT_SCHEMA
from tunelake.streaming.batches import create_file_stream_reader
from tunelake.streaming.star import start_songplays


def test_play_matching_task_count_scales_with_batch_size(
    spark, lake, tmp_path, ten_rows_per_task
):
    store_catalog(lake, create_catalog_df(spark, song()))
    create_log_df(spark, *[play(ts=ts) for ts in range(230)]).write.parquet(
        str(tmp_path / "inbox")
    )
    events_df = (
        create_file_stream_reader(spark)
        .schema(LOG_EVENT_SCHEMA)
        .parquet(str(tmp_path / "inbox"))
    )
    query = start_songplays(lake, events_df, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert 23 in get_group_task_counts(spark, str(query.runId))
    assert bag(lake.songplays.read(), "ts") == {(ts,): 1 for ts in range(230)}
