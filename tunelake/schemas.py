"""Explicit schemas for the two feeds and the star schema tables. All fields are nullable."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CATALOG_RECORD_SCHEMA = record(
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=LONG,
    artist_id=TEXT,
    artist_name=TEXT,
    artist_location=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    num_songs=LONG,
)

LOG_EVENT_SCHEMA = record(
    userId=TEXT,
    sessionId=LONG,
    itemInSession=LONG,
    ts=LONG,
    page=TEXT,
    song=TEXT,
    artist=TEXT,
    length=DOUBLE,
    level=TEXT,
    firstName=TEXT,
    lastName=TEXT,
    gender=TEXT,
    registration=DOUBLE,
    location=TEXT,
    userAgent=TEXT,
    auth=TEXT,
    method=TEXT,
    status=LONG,
)

FEED_LINE_SCHEMA = record(path=TEXT, line_no=LONG, line=TEXT)

SONGS_SCHEMA = record(
    song_id=TEXT, title=TEXT, artist_id=TEXT, year=LONG, duration=DOUBLE
)

ARTISTS_SCHEMA = record(
    artist_id=TEXT,
    artist_name=TEXT,
    artist_location=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
)

USERS_SCHEMA = record(
    user_id=TEXT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT
)

TIME_SCHEMA = record(
    ts=LONG,
    start_time=TEXT,
    hour=INT,
    day=INT,
    week=INT,
    month=INT,
    year=INT,
    day_of_week=INT,
)

SONGPLAYS_SCHEMA = record(
    ts=LONG,
    year=INT,
    month=INT,
    user_id=TEXT,
    level=TEXT,
    song_id=TEXT,
    artist_id=TEXT,
    session_id=LONG,
    location=TEXT,
    user_agent=TEXT,
)

DIRECT_SONGPLAYS_SCHEMA = record(
    start_time=TIMESTAMP,
    user_id=TEXT,
    level=TEXT,
    song_id=TEXT,
    artist_id=TEXT,
    session_id=LONG,
    location=TEXT,
    user_agent=TEXT,
)
