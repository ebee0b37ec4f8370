"""Erase long-inactive users from a lake without rebuilding it."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import is_non_empty
from tunelake.plans.mart import mart_table
from tunelake.plans.upserts import CURRENT_USERS_NAME, current_users_table
from tunelake.sources.files import join_path
from tunelake.sources.lake import Lake
from tunelake.sources.scratch import spooled
from tunelake.sources.table import Table


def erase_dormant_users(lake: Lake, events: DataFrame, cutoff_ms: int) -> None:
    """Delete the rows of every user with no activity in `events` at or after the cutoff.

    Applies to users and songplays, plus the current users table and listening mart if they exist.
    Rows with null or empty ids are kept, and partitions without dormant users are not rewritten.
    The next run completes an interrupted one and clears staging folders left by interrupted jobs.
    """
    recent_events = events.filter(F.col("ts") >= cutoff_ms)
    active_users = spooled(
        recent_events.select(F.col("userId").alias("user_id")).distinct()
    )
    current_users = current_users_table(
        lake.spark, join_path(lake.root, CURRENT_USERS_NAME)
    )
    for table in (lake.songplays, lake.users, current_users, mart_table(lake)):
        if table.exists():
            _erase_dormant_rows(table, active_users)
        elif table in lake.tables:
            raise FileNotFoundError(f"There is no table at {table.path}")


def _erase_dormant_rows(table: Table, active_users: DataFrame) -> None:
    table.blank_leftovers()
    stored_users = (
        table.read()
        .filter(is_non_empty("user_id"))
        .select("user_id", *table.partition_by)
    )
    dormant_users = spooled(
        stored_users.distinct().join(active_users, "user_id", "left_anti")
    )
    if dormant_users.isEmpty():
        return
    if table.partition_by:
        retained_rows = table.read(table.partitions_of(dormant_users)).join(
            dormant_users, "user_id", "left_anti"
        )
        table.replace_partitions(
            retained_rows, f"erasure-{uuid4().hex}", vacated=dormant_users
        )
    else:
        table.rewrite(table.read().join(dormant_users, "user_id", "left_anti"))
