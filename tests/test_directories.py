"""Tests for listing, ingesting and moving files on disk. The corrupt files are synthetic."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_rows_equal, write_files
from weirhouse.sources.csv_folders import CsvFolderFormat
from weirhouse.sources.directories import list_directory, list_files
from weirhouse.sources.locations import resolve_location, mounted
from weirhouse.sources.storage import as_struct

OLD_MTIME = datetime(2024, 5, 1)
CUTOFF_TIME = datetime(2024, 5, 25)
NEW_MTIME = datetime(2024, 5, 29)
TODAY = date(2024, 5, 30)


def read_file_contents(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def make_delete_action():
    return lambda filesystem, path: filesystem.delete_file(path)


def test_listing_includes_hidden_and_empty_entries(spark, tmp_path):
    root = write_files(tmp_path, {"_SUCCESS": b"", "año %20/.hidden": b"abc"})
    (tmp_path / "empty").mkdir()
    root_entries = [
        ("", "_SUCCESS", False, 0),
        ("", "año %20", True, None),
        ("", "empty", True, None),
    ]
    assert_rows_equal(
        list_directory(spark, root, recursive=False).drop("updated_at"), root_entries
    )
    assert_rows_equal(
        list_directory(spark, tmp_path.as_uri()).drop("updated_at"),
        [*root_entries, ("año %20/", ".hidden", False, 3)],
    )
    with pytest.raises(ValueError, match="Not a directory"):
        list_directory(spark, f"{root}/_SUCCESS")


def test_listing_is_complete_when_directory_count_exceeds_per_task_limit(
    spark, tmp_path
):
    files = {
        f"{outer}/{inner}/deep/file": b"x" for outer in range(40) for inner in range(30)
    }
    assert_rows_equal(
        list_files(spark, write_files(tmp_path, files, NEW_MTIME)),
        [(name, 1, NEW_MTIME) for name in files],
    )


def test_large_flat_directory_listing_is_split_across_partitions(spark, tmp_path):
    files = {str(i): b"x" for i in range(3000)}
    listing_df = list_directory(spark, write_files(tmp_path, files), recursive=False)
    assert_rows_equal(
        listing_df.select("entry_name", "size_bytes"), [(name, 1) for name in files]
    )
    assert listing_df.groupBy(spark_partition_id()).count().count() > 2


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./lake", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        with mounted("viewfs", filesystem):
            assert resolve_location(spark, "/lake/raw") == (
                filesystem,
                "cluster/lake/raw",
            )
    finally:
        hadoop_conf.set("fs.defaultFS", original_default_fs)


def test_csv_split_across_tasks_yields_one_validation_result_and_each_record_once(
    spark, tmp_path
):
    content = "\ufeffid,mark\r\n" + "".join(f"{i},ñ\r\n" for i in range(20_000))
    raw_path = write_files(
        tmp_path, {"whole.csv": content.encode(), "spoiled.csv": f"{content}x".encode()}
    )
    csv_format = CsvFolderFormat(
        as_struct("id int, mark string"), raw_path, {"header": "true"}, part_bytes=1000
    )
    validation_df, records_df = csv_format.sift(list_files(spark, raw_path))
    expected = [(None, 20_000, 0), ("Schema does not match", 20_001, 1)]
    assert_rows_equal(validation_df.select("message", "n_records", "n_bad"), expected)
    assert_rows_equal(
        records_df.select("id", "mark"), [(i, "ñ") for i in range(20_000)]
    )
    assert records_df.groupBy(spark_partition_id()).count().count() > 1


def test_multiline_records_are_parsed_across_block_boundaries(spark, tmp_path):
    note = 'a "quoted"\nline\n' * 300
    escaped = note.replace('"', '\\"')
    raw_path = write_files(
        tmp_path,
        {
            "long.csv": "".join(f'{i},"{escaped}"\n' for i in range(500)).encode(
                "utf-16"
            )
        },
    )
    csv_format = CsvFolderFormat(
        as_struct("id int, note string"),
        raw_path,
        {"multiLine": "true", "encoding": "UTF-16"},
    )
    assert_rows_equal(
        csv_format.read_valid(list_files(spark, raw_path)).select("id", "note"),
        [(i, note) for i in range(500)],
    )
