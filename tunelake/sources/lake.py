"""The data lake: one directory per star schema table under an output root."""

from pyspark.sql import SparkSession

from tunelake import schemas
from tunelake.sources.files import join_path
from tunelake.sources.layout import as_computed, many_small_folders
from tunelake.sources.scattered import HighlyPartitionedTable
from tunelake.sources.table import Table

MONTH_PARTITION_COLUMNS = ("year", "month")

# Partitioning schemes for the songs table. The first is the published layout. It creates a
# partition for every few songs, so prefer the second if the lake is only read through this library.
SONG_ARTIST_PARTITION_COLUMNS = ("year", "artist_id")
SONG_YEAR_PARTITION_COLUMNS = ("year",)


class Lake:
    """The five star schema tables under `root`, which is a path or a file system URI."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        song_partitions: tuple[str, ...] = SONG_ARTIST_PARTITION_COLUMNS,
    ):
        self.spark = spark
        self.root = root
        table_cls = HighlyPartitionedTable if "artist_id" in song_partitions else Table
        songs_path = join_path(root, "songs_table")
        self.songs = table_cls(
            spark, songs_path, schemas.SONGS_SCHEMA, song_partitions, many_small_folders
        )
        self.artists = self._table(
            "artists_table", schemas.ARTISTS_SCHEMA, (), as_computed
        )
        self.users = self._table("users_table", schemas.USERS_SCHEMA, (), as_computed)
        self.time = self._table(
            "time_table", schemas.TIME_SCHEMA, MONTH_PARTITION_COLUMNS
        )
        self.songplays = self._table(
            "songplays_table", schemas.SONGPLAYS_SCHEMA, MONTH_PARTITION_COLUMNS
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        """The four dimension tables, followed by the fact table."""
        return self.songs, self.artists, self.users, self.time, self.songplays

    def _table(self, name: str, *table_args) -> Table:
        return Table(self.spark, join_path(self.root, name), *table_args)
