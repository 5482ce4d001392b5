"""Names of shared folders as tasks open them."""

from pyarrow import fs

from ledgerstack.llm import storage


def test_folders_of_all_schemes(spark, monkeypatch):
    for name in ("/a/b", "file:/a/b", "file:///a/b"):
        system, path = storage.open_folder(name)
        assert isinstance(system, fs.LocalFileSystem) and path == "/a/b"
    opened = []
    monkeypatch.setattr(storage.fs, "FileSystem", type("Opened", (), {"from_uri": opened.append}))
    for name in ("s3a://bucket/a", "s3://bucket/a", "hdfs://host/a"):
        storage.open_folder(name)
    assert opened == ["s3://bucket/a", "s3://bucket/a", "hdfs://host/a"]
    folder = storage.new_folder(spark, "parts")
    assert folder.startswith("file:/") and f"/{spark.sparkContext.applicationId}/parts-" in folder
