"""Predicates and aggregate expressions for log events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.text import empty_as_null

# The page that the player requests when it starts a song.
PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """Check whether an event is a song play. The match is case- and whitespace-sensitive."""
    return F.col("page") == PLAY_PAGE


def play_count() -> Column:
    """Count rows as `plays`."""
    return F.count("*").alias("plays")


def listener_count() -> Column:
    """Count distinct users as `listeners`, excluding guests and unknown users."""
    return F.count_distinct(empty_as_null("userId")).alias("listeners")
