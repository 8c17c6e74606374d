"""Distributed recursive file listing, and reading of the files that Spark's readers skip.

Each task lists its assigned folders recursively until its budget is exhausted. Unvisited folders are repartitioned
for the next round, so a small tree needs only one task while a large one fans out.

Tasks access the file system through Arrow, which supports mounted disks, HDFS, S3, GCS and Azure. A folder that only
Hadoop can open is listed on the driver instead, in batches.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from terraloom.filesystem import StoragePath
from terraloom.scratch import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])
log = logging.getLogger("terraloom")

# The budget is measured in directory entries. Each folder needs a separate request, so it costs as much as many entries.
TASK_LISTING_BUDGET = 20_000
_FOLDER_LISTING_COST = 100
# Flush a batch once the buffered files exceed this size.
_PAGE_BYTES = 1 << 25
_LISTED_FILE_BYTES = 256
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes long, content binary"
_ARROW_TYPES = {
    "file_path": pa.string(),
    "modified_at": pa.timestamp("us"),
    "size_bytes": pa.int64(),
    "content": pa.binary(),
}

# Predicate on a file's relative path and size; True includes the file.
FileFilter = Callable[[str, int], bool]


def _is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file because of its name or a parent folder's name."""
    return any(
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (
            name.startswith("_")
            and "=" not in name
            and not name.startswith(("_metadata", "_common_metadata"))
        )
        for name in path.split("/")
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to its Arrow file system and path prefix."""
    scheme, _, rest = uri.partition(":")
    filesystem, path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    return filesystem, path.rstrip("/") + "/"


def _tasks_can_open(folder: StoragePath) -> bool:
    if not folder.exists():
        return False
    try:
        filesystem, base_path = _resolve_filesystem(folder.uri())
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Arrow can't open %s, so it is listed without tasks: %s",
            folder.uri(),
            error,
        )
        return False


def _to_record_batches(files: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Group file rows into Arrow record batches of bounded size. The last batch may be empty."""

    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [
            pa.array([row[i] for row in rows], data_type)
            for i, data_type in enumerate(_ARROW_TYPES.values())
        ]
        return pa.record_batch(arrays, list(_ARROW_TYPES))

    buffer, n_bytes = [], 0
    for file in files:
        buffer.append(file)
        n_bytes += _LISTED_FILE_BYTES + len(file[-1])
        if n_bytes > _PAGE_BYTES:
            yield build_batch(buffer)
            buffer, n_bytes = [], 0
    yield build_batch(buffer)


def _walk(
    uri: str, folders: Iterable[str], is_wanted: FileFilter, effort: int
) -> Iterator[tuple]:
    """Yield the matching files in `folders`, recursing until the `effort` budget is exhausted.

    Unvisited subfolders are yielded with a null size.
    """
    filesystem, base_path = _resolve_filesystem(uri)
    # On a local file system, Hadoop writes a checksum file next to each file and omits it from listings.
    has_checksums = filesystem.type_name == "local"
    for folder in folders:
        pending = [folder]
        while pending:
            entries = filesystem.get_file_info(
                fs.FileSelector(base_path + pending.pop(), allow_not_found=True)
            )
            effort -= _FOLDER_LISTING_COST + len(entries)
            for entry in entries:
                path = entry.path[len(base_path) :]
                is_checksum = (
                    has_checksums
                    and path.endswith(".crc")
                    and entry.base_name.startswith(".")
                )
                if entry.type == fs.FileType.Directory:
                    pending.append(path)
                elif entry.is_file and not is_checksum and is_wanted(path, entry.size):
                    yield path, entry.mtime_ns // 1_000_000 * 1000, entry.size, b""
            while pending and effort <= 0:
                yield pending.pop(), None, None, b""


def _list_files_distributed(
    spark: SparkSession, uri: str, is_wanted: FileFilter, effort: int
) -> tuple[DataFrame, int]:
    """List files on the executors and return the staged listing, with empty `content`, and the total size in bytes."""

    def walk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _walk(
                uri,
                (path for batch in batches for path in batch[0].to_pylist()),
                is_wanted,
                effort,
            )
        )

    is_folder = col("size_bytes").isNull()
    metrics = count_if(is_folder).alias("folders"), zeroifnull(
        F.sum("size_bytes")
    ).alias("bytes")
    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    listings = []
    n_bytes = 0
    while True:
        observation = Observation()
        entries = stage(
            folders.mapInArrow(walk_partition, _SCHEMA).observe(observation, *metrics)
        )
        listings.append(entries.filter(~is_folder))
        n_folders = observation.get["folders"]
        n_bytes = n_bytes + observation.get["bytes"]
        if not n_folders:
            return reduce(DataFrame.union, listings), n_bytes
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            n_folders * _FOLDER_LISTING_COST // effort,
        )
        folders = (
            entries.filter(is_folder)
            .select("file_path")
            .repartition(min(n_tasks, n_folders))
        )


def _list_files_with_hadoop(
    spark: SparkSession, root: str, is_wanted: FileFilter, fetch: bool
) -> DataFrame:
    files = (
        (
            path,
            1000 * mtime_ms,
            size,
            StoragePath(spark, f"{root}/{path}").read() if fetch and size else b"",
        )
        for path, mtime_ms, size in StoragePath(spark, root).files()
        if is_wanted(path, size)
    )
    batch_dfs: list[DataFrame] = []
    for batch in _to_record_batches(files):
        batch_dfs[-1:] = map(stage, batch_dfs[-1:])
        batch_dfs.append(
            spark.createDataFrame(pa.table(batch), StructType.fromDDL(_SCHEMA))
        )
    return reduce(DataFrame.union, batch_dfs)


def list_folder(
    spark: SparkSession, root: str, task_effort: int = TASK_LISTING_BUDGET
) -> DataFrame:
    """List (file_path, modified_at, size_bytes) for every file under `root`, without opening any.

    Paths are relative, timestamps are UTC with millisecond precision, and a missing folder gives an empty result.
    A folder's direct children are listed by a single task. The `task_effort` budget affects performance only.
    """
    folder = StoragePath(spark, root)
    if _tasks_can_open(folder):
        return _list_files_distributed(
            spark, folder.uri(), lambda *_: True, task_effort
        )[0].drop("content")
    return _list_files_with_hadoop(spark, root, lambda *_: True, fetch=False).drop(
        "content"
    )


def read_skipped_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the metadata and `content` of empty or hidden files whose names match `pattern`."""

    def is_wanted(path: str, size: int) -> bool:
        return (size == 0 or _is_hidden(path)) and fnmatchcase(
            path.rpartition("/")[2], pattern
        )

    def fetch_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        filesystem, base_path = _resolve_filesystem(uri)
        for batch in batches:
            for path, modified_at, size, _ in zip(*batch.to_pydict().values()):
                with filesystem.open_input_stream(
                    base_path + path, compression=None
                ) as stream:
                    yield path, modified_at, size, stream.read()

    folder = StoragePath(spark, root)
    if not _tasks_can_open(folder):
        return _list_files_with_hadoop(spark, root, is_wanted, fetch=True)
    uri = folder.uri()
    listing, n_bytes = _list_files_distributed(
        spark, uri, is_wanted, TASK_LISTING_BUDGET
    )
    if not n_bytes:
        return listing
    repartitioned = listing.repartition(
        max(spark.sparkContext.defaultParallelism, n_bytes // _PAGE_BYTES)
    )
    return repartitioned.mapInArrow(
        lambda batches: _to_record_batches(fetch_contents(batches)), _SCHEMA
    )
