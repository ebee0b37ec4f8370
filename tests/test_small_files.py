"""Test per-file overhead in tasks that write many small files. All data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from tunelake.sources import small_files


def create_songs_batch(artists: str) -> pa.RecordBatch:
    return pa.record_batch({"artist": list(artists), "title": ["Song"] * len(artists)})


def test_only_large_files_use_dictionary_encoding(tmp_path):
    batches = [
        create_songs_batch("aab"),
        create_songs_batch("b" * 200),
        create_songs_batch("bc"),
    ]
    [move_batch] = small_files.write_files(str(tmp_path), ["artist"], batches)
    file_metadata = [
        pq.read_metadata(tmp_path / name) for name in move_batch["file"].to_pylist()
    ]
    actual = [
        (meta.num_rows, meta.row_group(0).column(0).has_dictionary_page)
        for meta in file_metadata
    ]
    assert actual == [(2, False), (202, True), (1, False)]


def test_write_files_yields_file_names_incrementally(tmp_path, monkeypatch):
    monkeypatch.setattr(small_files, "_ROWS_PER_BATCH", 2)
    move_batches = list(
        small_files.write_files(
            str(tmp_path), ["artist"], [create_songs_batch("abcde")]
        )
    )
    assert list(map(len, move_batches)) == [2, 2, 1]
    manifest = pa.Table.from_batches(move_batches).to_pydict()
    assert manifest["folder"] == [f"artist={artist}" for artist in "abcde"]
    assert sorted(tmp_path / name for name in manifest["file"]) == sorted(
        tmp_path.glob("*/*")
    )
