"""Test that layout detection cost does not grow with partition count, using synthetic data."""

from unittest.mock import Mock

from tests.builders import create_catalog_df, song
from tests.comparison import bag
from tunelake.plans.refresh import store_catalog
from tunelake.sources.files import FileSystemClient


def test_catalog_read_avoids_full_directory_listing(spark, lake, monkeypatch):
    store_catalog(
        lake, create_catalog_df(spark, *[song(artist_id=artist) for artist in "abc"])
    )
    fs_spy = Mock(wraps=lake.songs._files._system)
    monkeypatch.setattr(lake.songs._files, "_system", fs_spy)
    assert bag(lake.songs.read(), "artist_id") == {("a",): 1, ("b",): 1, ("c",): 1}
    assert not fs_spy.listStatusIterator.called


def test_directory_listing_is_consistent_across_file_systems(
    spark, tmp_path, monkeypatch
):
    directory = tmp_path / "a +b%41"
    visible_names = ["artist_id=%2F", "artist_id=a b", "part-0"]
    for name in [*visible_names, "_pending", ".hidden"]:
        (directory / name).mkdir(parents=True)
    fs = FileSystemClient(spark, str(directory))
    assert (
        sorted(fs.names(str(directory)))
        == sorted(fs.names(f"file://{directory}"))
        == visible_names
    )
    assert not list(fs.names(str(directory / "absent")))
    monkeypatch.setattr(fs, "qualified", lambda path: f"store:{path}")
    assert sorted(fs.names(str(directory))) == visible_names
