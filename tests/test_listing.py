"""Tests for distributed directory listing. All files are synthetic."""

import os
from datetime import datetime

import pytest

from terraloom.filesystem import StoragePath
from terraloom.sources import listing
from terraloom.sources.files import read_folder
from terraloom.sources.listing import list_folder
from tests.comparing import assert_same_rows
from tests.test_raw_files import write_files

MODIFIED_AT = datetime(2017, 7, 14, 2, 40, 0, 123000)
FILE_TREE = {
    **{f"year={n % 5}/day {n % 12}/{n}.txt": b"x" * n for n in range(60)},
    "a/b/c/deep +é%20.txt": b"deep",
    "_staging/packed.gz": b"not packed",
    ".hidden": b"secret",
    "kept.crc": b"1",
}


@pytest.fixture
def root(tmp_path) -> str:
    folder = tmp_path / "tree +é%41"
    write_files(folder, FILE_TREE | {"a/.gone.crc": b"checksum"})
    (folder / "vacant").mkdir()
    for name in FILE_TREE:
        os.utime(folder / name, ns=(0, 1_500_000_000_123_456_789))
    return str(folder)


@pytest.fixture
def tasks_only(monkeypatch):
    for name in ("files", "read"):
        monkeypatch.delattr(StoragePath, name)


@pytest.mark.parametrize(
    "effort, in_one_task", [(1, False), (listing.TASK_LISTING_BUDGET, True)]
)
def test_tasks_list_each_file_once_regardless_of_partitioning(
    spark, root, tasks_only, effort, in_one_task
):
    listing_df = list_folder(spark, root, effort)
    assert_same_rows(
        listing_df,
        [(name, MODIFIED_AT, len(content)) for name, content in FILE_TREE.items()],
    )
    assert (len(listing_df.inputFiles()) == 1) == in_one_task


def test_tasks_read_raw_content_including_hidden_files(spark, root, tasks_only):
    files_df = read_folder(spark, root).select("file_path", "modified_at", "body")
    assert_same_rows(
        files_df,
        [(name, MODIFIED_AT, content.decode()) for name, content in FILE_TREE.items()],
    )


def test_hadoop_filesystem_fallback_returns_same_files(
    spark, root, monkeypatch, caplog
):
    expected = [
        sorted(read(spark, root).collect()) for read in (list_folder, read_folder)
    ]
    monkeypatch.setitem(listing._ARROW_SCHEMES, "file", "unknown")
    monkeypatch.setattr(listing, "_PAGE_BYTES", 6000)
    assert [
        sorted(read(spark, root).collect()) for read in (list_folder, read_folder)
    ] == expected
    assert "listed without tasks" in caplog.text


def test_empty_and_missing_folders_have_no_files(spark, root):
    assert [
        list_folder(spark, f"{root}/{name}").count() for name in ("vacant", "absent")
    ] == [0, 0]
