"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest

from tunelake.llm.workspace import BROADCAST_SETTING


@pytest.fixture
def as_if_large(spark, settings) -> Iterator[None]:
    """Simulate a large input by disabling size-based broadcasts and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        }
    )
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
