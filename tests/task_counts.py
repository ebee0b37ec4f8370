"""Collect per-stage task counts for Spark jobs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def get_group_task_counts(spark: SparkSession, group_id: str) -> set[int]:
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return {stage.numTasks for stage in stages if stage}


def measure_task_counts(spark: SparkSession, action: Callable[[], object]) -> set[int]:
    group_id = uuid4().hex
    spark.sparkContext.setJobGroup(group_id, "")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return get_group_task_counts(spark, group_id)
