"""Freshness checks: late-arriving log events and drift between the fact table and its feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import utc_date
from tunelake.functions.digest import row_digest
from tunelake.schemas import LONG, SONGPLAYS_SCHEMA, record
from tunelake.sources.json_lines import parse_lines
from tunelake.sources.lake import MONTH_PARTITION_COLUMNS
from tunelake.star.plays import filter_not_null

# Log file names start with their arrival date.
_ARRIVAL_DAY_PATTERN = r"(?:^|/)(\d{4}-\d\d-\d\d)[^/]*$"


def compute_arrival_delays(log_lines: DataFrame) -> DataFrame:
    """Count events by event date (`day`) and arrival delay (`days_late`).

    `arrived` is the cumulative share of the day's events received within that delay, which shows
    how long to wait before daily metrics are reliable. Events without a timestamp and files
    without an arrival date are excluded.
    """
    arrival_date = F.regexp_extract("path", _ARRIVAL_DAY_PATTERN, 1).try_cast("date")
    delays = (
        parse_lines(log_lines, record(ts=LONG))
        .groupBy("path", utc_date("record.ts").alias("day"))
        .count()
        .groupBy("day", F.date_diff(arrival_date, "day").alias("days_late"))
        .agg(F.sum("count").alias("events"))
    )
    day_window = Window.partitionBy("day")
    event_count = F.sum("events")
    cumulative_share = event_count.over(
        day_window.orderBy("days_late")
    ) / event_count.over(day_window)
    return filter_not_null(delays, "days_late").withColumn("arrived", cumulative_share)


def compute_fact_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the fact rows per month that a refresh would add (`missing`) and remove (`surplus`).

    Duplicates are counted. Rows are compared by digest to avoid shuffling long string columns.
    """

    def hash_rows(fact: DataFrame, is_stored: bool) -> DataFrame:
        digest = F.unhex(row_digest(SONGPLAYS_SCHEMA)).alias("digest")
        return fact.select(
            *MONTH_PARTITION_COLUMNS, digest, F.lit(is_stored).alias("is_stored")
        )

    count_diff = F.col("expected") - F.col("stored")
    return (
        hash_rows(stored, True)
        .unionByName(hash_rows(expected, False))
        .groupBy(*MONTH_PARTITION_COLUMNS, "digest")
        .agg(
            F.count_if(F.col("is_stored")).alias("stored"),
            F.count_if(~F.col("is_stored")).alias("expected"),
        )
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            F.sum("stored").alias("stored"),
            F.sum("expected").alias("expected"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
        )
    )
