"""Tests for selecting, parsing, validating and archiving JSON files."""

import json

import pytest
from pyspark.errors import PySparkException

from tests.builders import create_df, play, song, write_feed
from tests.comparison import bag
from tunelake.quality.quarantine import ValidatedFeeds, validate_feeds
from tunelake.schemas import CATALOG_RECORD_SCHEMA
from tunelake.sources import extracts, feeds, queries
from tunelake.sources.archive import archive_files, restore_files, restored_root
from tunelake.sources.feeds import ReadOptions

LINES_SCHEMA = "path string, line_no bigint, line string"

# Synthetic lines that do not parse as exactly one JSON object.
MALFORMED_LINES = [
    '{"userId": "1", "page": "Next',
    '{"userId": "1"',
    '{"userId": "1", "player": {"volume": 3}',
    '{"userId": "1"} and more',
    '{"userId": "1"}{"userId": "2"}',
    '{"userId": "1"},{"userId": "2"}',
    '{"userId": "1"}]',
    '{"userId":"1"}],"x":[1',
    '{"userId":"1"}],"closed":true} junk',
    '{"userId":"1"} ] ,"values":[{"userId":"2"}',
    '[{"userId": "1"}]',
    "{'userId': '1'}",
    '{"length": NaN}',
    "null",
    "upload interrupted",
]


@pytest.fixture
def tree(tmp_path) -> str:
    names = ["A/A/stray", "A/A/A/one", "A/A/A/old/deep", "A/B/C/two"]
    files = {
        f"song-data/{name}.json": [song(title=name.split("/")[-1])] for name in names
    }
    return write_feed(tmp_path / "the feeds", files)


@pytest.mark.parametrize(
    ("pattern", "recursive", "titles"),
    [
        (feeds.CATALOG_PATTERN, False, {"one", "two"}),
        (feeds.CATALOG_PATTERN, True, {"one", "two", "deep"}),
        (feeds.CATALOG_SAMPLE_PATTERN, False, {"stray", "one"}),
        ("song-data/A/B/C/two.json", False, {"two"}),
    ],
)
def test_pattern_selects_files(spark, tree, pattern, recursive, titles):
    for root in (tree, f"file://{tree}/"):
        records = feeds.read_catalog(
            spark, root, pattern, ReadOptions(recursive=recursive)
        )
        assert bag(records, "title") == {(title,): 1 for title in titles}


def test_unmatched_pattern_raises_unless_allow_empty(spark, tree):
    with pytest.raises(FileNotFoundError):
        feeds.read_catalog(spark, tree, "songs/*/")
    empty_df = feeds.read_catalog(
        spark, tree, "songs/*/", ReadOptions(allow_empty=True)
    )
    assert empty_df.schema == CATALOG_RECORD_SCHEMA and empty_df.isEmpty()


def test_read_drops_malformed_lines_and_nulls_mistyped_fields(spark, tmp_path):
    lines = [
        *MALFORMED_LINES,
        "",
        "{}",
        json.dumps({"userId": 417, "length": 200, "player": {"page": "Queue"}}) + "\r",
        json.dumps({"userId": "", "length": "NaN", "page": "é/🎵"}),
    ]
    root = write_feed(tmp_path, {"log_data/2020/01/a.json": lines})
    assert bag(feeds.read_log(spark, root), "userId", "length", "page") == {
        (None, None, None): 1,
        ("417", 200.0, None): 1,
        ("", None, "é/🎵"): 1,
    }


@pytest.mark.parametrize(
    "fault", [MALFORMED_LINES[0], play(length="n/a")], ids=["cut", "type"]
)
def test_strict_mode_raises_on_invalid_record(spark, tmp_path, fault):
    files = {
        "log_data/2020/01/a.json": [play(), " "],
        "log_data/2020/02/a.json": [fault],
    }
    root = write_feed(tmp_path, files)
    strict_options = ReadOptions(strict=True)
    assert feeds.read_log(spark, root, "log_data/2020/01/", strict_options).count() == 1
    with pytest.raises(PySparkException, match="Faulty feed line"):
        feeds.read_log(spark, root, options=strict_options).count()


def test_schema_inference_uses_all_files(spark, tmp_path):
    files = {
        "x/a.json": [{"n": 1, "gone": None}, MALFORMED_LINES[0]],
        "x/b.json": [{"n": 1.5}],
    }
    records = feeds.read_with_inferred_schema(spark, write_feed(tmp_path, files), "x/")
    assert records.dtypes == [("gone", "string"), ("n", "double")]
    assert bag(records, "n") == {(1.0,): 1, (1.5,): 1}


def test_inferred_and_explicit_schemas_return_same_records(spark, medium_dir):
    expected_df = feeds.read_catalog(
        spark, restored_root(extracts.song_lines(spark, medium_dir))
    )
    columns = "song_id", "title", "duration", "artist_id", "artist_name"
    assert bag(queries.scan_json_inferred(spark, medium_dir), *columns) == bag(
        expected_df, *columns
    )


def test_archive_preserves_line_numbers_across_input_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    files = {
        "x/a b+c%.json": [f"line {index}" for index in range(150)],
        "x/b.json": ["", "z"],
    }
    lines = archive_files(spark, write_feed(tmp_path / "the feeds", files), "x/")
    assert bag(lines) == {
        (path, line_no, line): 1
        for path, content in files.items()
        for line_no, line in enumerate(content, 1)
    }


def test_restore_writes_lines_to_original_directories(spark, tmp_path):
    lines = [("a/b c/1", 1, "x"), ("a/b c/2", 1, ""), ("a=%/3", 1, "y"), ("4", 1, "z")]
    restore_files(create_df(spark, LINES_SCHEMA, lines), str(tmp_path))
    restored_lines = {
        (str(path.parent.relative_to(tmp_path)), line)
        for path in tmp_path.rglob("*.json")
        for line in path.read_text().splitlines()
    }
    assert restored_lines == {("a/b c", "x"), ("a/b c", ""), ("a=%", "y"), (".", "z")}


def test_pattern_matches_archived_file_names(spark, tmp_path):
    ids_by_path = {
        "song-data/B/B/C/one.json": ["S1", "S2"],
        "song-data/B/B/C/two.json": ["S3"],
    }
    lines = [
        (path, line_no, json.dumps(song(song_id=song_id)))
        for path in ids_by_path
        for line_no, song_id in enumerate(ids_by_path[path], 1)
    ]
    create_df(spark, LINES_SCHEMA, lines).write.parquet(
        str(tmp_path / "song_lines.parquet")
    )
    patterns = {
        "song-data/B/B/C/one.json": ["S1", "S2"],
        "song-data/*/*/*/t*.json": ["S3"],
    }
    for pattern, expected in patterns.items():
        result_df = queries.scan_catalog_json(spark, str(tmp_path), pattern)
        assert sorted(row.song_id for row in result_df.collect()) == expected


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leaves the root"):
        restore_files(
            create_df(spark, LINES_SCHEMA, [("../out/a.json", 1, "{}")]),
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "out").exists()


def test_validation_accepts_or_rejects_every_line_once(spark, tmp_path, messy_dir):
    lines = extracts.song_lines(spark, messy_dir), extracts.log_lines(spark, messy_dir)
    output = ValidatedFeeds(spark, str(tmp_path))
    validate_feeds(*lines, output)
    rejected_counts = bag(output.quarantine.read(), "feed")
    for feed, feed_lines, table in zip(
        ("catalog", "log"), lines, (output.catalog, output.log)
    ):
        nonblank_count = sum(1 for row in feed_lines.collect() if row.line.strip())
        assert 0 < table.read().count() == nonblank_count - rejected_counts[(feed,)]
    assert (
        output.catalog.read().filter("song_id IS NULL OR artist_id IS NULL").isEmpty()
    )
