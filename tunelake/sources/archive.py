"""Feed archives: compact a feed's many small files into one (`path`, `line_no`, `line`) table."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.concurrency import parallel_for_each
from tunelake.operators.ordering import with_running_total
from tunelake.operators.sizing import bounded_writes, get_shuffle_partitions
from tunelake.sources.feeds import DEFAULT_READ_OPTIONS, ReadOptions, read_lines
from tunelake.sources.files import FileSystemClient, StagingFolder, join_path
from tunelake.sources.scratch import new_scratch_path

# Options for reading restored files: an archive may contain no files that match a pattern.
ARCHIVE_READ_OPTIONS = ReadOptions(allow_empty=True)

# Large directories are restored in chunks. Consecutive lines stay together for better compression.
_LINES_PER_PIECE = 50_000
_LINES_PER_RUN = 1_000


def archive_files(
    spark: SparkSession,
    root: str,
    pattern: str,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Return each line of the matching files with its `root`-relative path and 1-based number.

    Line numbers are computed per input split, so large files are still read in parallel.
    """
    root_depth = sum(
        1
        for segment in FileSystemClient(spark, root).qualified(root).split("/")
        if segment
    )
    relative_path = F.regexp_replace("file", f"^([^/]+/+){{{root_depth}}}", "")
    lines = read_lines(spark, root, pattern, options).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias("path"),
        "split",
        F.monotonically_increasing_id().alias("position"),
        "line",
    )
    numbered_lines = with_running_total(
        lines, ["path"], F.col("split"), ["position"], F.lit(1), "line_no"
    )
    return numbered_lines.select("path", "line_no", "line")


def restore_files(lines: DataFrame, root: str, keep_names: bool = False) -> None:
    """Restore archived lines as JSON Lines files in their original directories under `root`.

    Load jobs select files by directory, so each directory's files are renamed and compacted or
    split to a size that suits Spark. With `keep_names`, every file is restored as it was.
    """
    spark = lines.sparkSession
    staging = StagingFolder(spark, root, "_restore")
    staging_path = join_path(staging.path, "lines")

    def move_staged_file(relative_path: str) -> None:
        partition, filename = relative_path.split("/")
        segments = [part for part in unquote(partition).split("/")[1:] if part]
        if ".." in segments:
            raise ValueError(f"An archived path leaves the root: {'/'.join(segments)}")
        new_name = [] if keep_names else [filename.removesuffix(".txt") + ".json"]
        staging.move(
            join_path(staging_path, relative_path),
            join_path(root, *segments, *new_name),
        )

    try:
        with bounded_writes(lines):
            _repartition_by_destination(lines, keep_names).write.partitionBy(
                "place"
            ).text(staging_path)
        parallel_for_each(
            spark, move_staged_file, staging.data_files(staging_path, depth=1)
        )
    finally:
        staging.discard()


def restored_root(lines: DataFrame, pattern: str = "*") -> str:
    """Restore an archive to a new input root in the shared scratch directory and return its path.

    Original file names are preserved if the `pattern` used to read them could depend on them.
    """
    root = new_scratch_path(lines.sparkSession, "feeds")
    restore_files(lines, root, keep_names=pattern.rpartition("/")[2] not in ("", "*"))
    return root


def _repartition_by_destination(lines: DataFrame, keep_names: bool) -> DataFrame:
    """Add each line's destination file or directory as `place` and repartition by it."""
    directory = F.left(
        "path", F.length("path") - F.length(F.substring_index("path", "/", -1))
    )
    routed_lines = lines.withColumn(
        "place", F.concat(F.lit("/"), "path" if keep_names else directory)
    )
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    if not keep_names:
        return (
            _split_large_destinations(routed_lines)
            .repartition(num_partitions, "place", "piece")
            .drop("piece")
        )
    lines_by_file = routed_lines.repartition(num_partitions, "place")
    return lines_by_file.sortWithinPartitions("place", "line_no").select(
        "place", "line"
    )


def _split_large_destinations(lines: DataFrame) -> DataFrame:
    """Return each `line` with its destination (`place`) and, for large ones, a salt (`piece`).

    Row counts are computed from the paths alone, so the line text is read only once.
    """
    num_chunks = F.ceil(F.count("*") / _LINES_PER_PIECE).alias("pieces")
    large_destinations = (
        lines.groupBy("place").agg(num_chunks).filter(F.col("pieces") > 1)
    )
    run_hash = F.xxhash64("path", F.floor(F.col("line_no") / _LINES_PER_RUN))
    with_chunk_counts = lines.join(F.broadcast(large_destinations), "place", "left")
    return with_chunk_counts.select(
        "place", "line", F.pmod(run_hash, "pieces").alias("piece")
    )
