"""Replay stored batches through a streaming job to rebuild its tables or test a change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.sources.files import join_path
from tunelake.sources.scratch import new_scratch_path
from tunelake.streaming.batches import create_file_stream_reader


def replay(
    start_query: Callable[..., StreamingQuery], *sources: Sequence[DataFrame]
) -> None:
    """Run a job on one batch per source at a time, restarting from its checkpoint in between.

    Each source is a sequence of batches. `start_query` takes a stream per source and a checkpoint.
    """
    spark = sources[0][0].sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    for batches in zip(*sources, strict=True):
        streams = []
        for source_index, batch in enumerate(batches):
            input_dir = join_path(replay_dir, f"feed-{source_index}")
            batch.write.mode("append").parquet(input_dir)
            streams.append(
                create_file_stream_reader(spark).schema(batch.schema).parquet(input_dir)
            )
        start_query(*streams, join_path(replay_dir, "checkpoint")).awaitTermination()


def split_into_two_batches(df: DataFrame) -> list[DataFrame]:
    """Split rows by hash into two roughly equal batches that both span the full time range."""
    in_first_batch = F.xxhash64(*df.columns) < 0
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]
