"""Test that task counts for full-log jobs scale with log size. All data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.builders import arrow_table, play, song
from tunelake.models import queries as models
from tunelake.operators import sizing
from tunelake.quality import queries as quality
from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA


@pytest.fixture
def extract_dir(tmp_path) -> str:
    songs = [song(song_id=str(i), title=str(i)) for i in range(5)]
    events = [play(ts=i, userId=str(i % 10), song=str(i % 5)) for i in range(300)]
    for name, rows, schema in (
        ("song_records", songs, CATALOG_RECORD_SCHEMA),
        ("song_updates", [], CATALOG_RECORD_SCHEMA),
        ("log_events", events, LOG_EVENT_SCHEMA),
        ("late_log_events", [], LOG_EVENT_SCHEMA),
    ):
        pq.write_table(arrow_table(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (quality.star_integrity_checks, 6),
        (quality.songplays_drift, 1),
        (models.song_recommendations, 40),
        (quality.drop_resent_events, 300),
    ],
)
def test_task_count_scales_with_log_size(
    spark, settings, monkeypatch, extract_dir, query, size
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sizing, "_MAX_ROWS_PER_TASK", 15, raising=False)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup(query.__name__, "")
    rows = query(spark, extract_dir).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert len(rows) == size and 20 in {stage.numTasks for stage in stages if stage}
    assert sizing.get_shuffle_partitions(spark) == 8


def test_bounded_tasks_restores_spark_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sizing.bounded_tasks(spark.range(10_000_000)):
        raise KeyError
    assert spark.conf.getAll == original_conf
