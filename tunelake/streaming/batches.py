"""File stream sources and a `foreachBatch` runner for the streaming jobs."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tunelake.sources.scratch import cached

Trigger = Mapping[str, object]

# Process all available data, then stop. Use `{"processingTime": "5 minutes"}` to keep running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, accepts files over a week old."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_line_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream text files recursively from `input_dir`, returning each `line` and its file `path`."""
    lines = create_file_stream_reader(spark, batch_bytes).text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and a batch id that is stable across retries.

    The id includes the checkpoint's query id, so streams writing to the same table don't collide.
    Each batch is cached because it is read more than once; this also gives Spark its actual size.
    """

    def process_with_batch_id(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch):
            process_batch(batch, f"stream-{query_id}-{epoch_id}")

    return (
        stream.writeStream.foreachBatch(process_with_batch_id)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
