"""Count how many times a job scans its input."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def count_input_scans(df: DataFrame, job: Callable[[DataFrame], object]) -> float:
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()
