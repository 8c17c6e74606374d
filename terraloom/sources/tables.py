"""Folder-based output tables with snapshot reads and atomic writes that can be safely interrupted."""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sort_array,
    substring,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from terraloom.filesystem import StoragePath
from terraloom.operators.joins import skew_safe_join

FILE_COLUMN = "_file"
INDEX_FILE = "_index.json"
# Spark prunes files only if their names are literals in the plan. Above this limit, a join filters them instead.
MOST_NAMED_FILES = 1000
_RETIRED_NAMES_FILE = "_retired.json"
_RETIRED_TABLES_DIR = "_retired"
_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|added|swapped)(?:-(?P<tag>.+))?"
)
_MAX_NAME_BYTES = 64
_UNSAFE_NAME_CHARS = r"[^\p{L}\p{N} ._-]"
# Readers skip Parquet pages using min/max statistics, so clustered tables use small pages.
_CLUSTERED_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def _folder_name(column: str) -> Column:
    """Return the partition value, or a sanitized prefix and hash if it is null, empty, too long or needs escaping."""
    value = col(column).cast("string")
    is_safe = octet_length(value).between(1, _MAX_NAME_BYTES) & ~value.rlike(
        _UNSAFE_NAME_CHARS
    )
    prefix = regexp_replace(substring(value, 1, 12), _UNSAFE_NAME_CHARS, "_")
    return when(is_safe, value).otherwise(
        concat_ws("-", prefix, md5(coalesce(value, lit(""))))
    )


def _file_name(n_levels: int) -> Column:
    return substring_index("_metadata.file_path", "/", -n_levels)


def _collect_names_within_limit(files_df: DataFrame, limit: int) -> list[str] | None:
    names = [
        name
        for (name,) in files_df.select(FILE_COLUMN).limit(max(limit, 0) + 1).collect()
    ]
    return sorted(names) if len(names) <= limit else None


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the rows whose `_file` is listed in the materialized `files_df`."""
    names = _collect_names_within_limit(files_df, MOST_NAMED_FILES)
    if names is None:
        return skew_safe_join(
            df, files_df.select(FILE_COLUMN), [FILE_COLUMN], "left_semi"
        ).select(*df.columns)
    return df.filter(col(FILE_COLUMN).isin(names))


class Table:
    """A table stored as numbered folders, one per write, such as `00000001-full` and `00000002-added`.

    The current snapshot is the latest committed `full` folder plus all later committed folders, excluding files
    retired (replaced) by a `swapped` folder. A folder is committed once it has a `_SUCCESS` marker, so writes are
    atomic and a table can be overwritten by a query that reads from it. Nothing is ever deleted: `superseded()`
    lists the paths that are safe to clean up. Concurrent writers are not supported.

    `split_by` partitions the data into subfolders, listed in each write's `_index.json`; the partition columns are
    also kept in the files. `cluster_by` co-locates equal values without creating a file per value. `sort_by` only
    sorts within each file, which needs no shuffle; readers can then skip pages, but rarely whole files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        *,
        split_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._split_by = split_by
        self._n_levels = len(split_by) + 2
        self._cluster_by = cluster_by
        self.sort_by = sort_by
        self._format = file_format
        self._options = {
            **(_CLUSTERED_OPTIONS if cluster_by or sort_by else {}),
            **(options or {}),
        }

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first."""
        return [f"{self.path}/{write.string}" for write in self._current_writes()]

    def superseded(self) -> list[str]:
        """Return the folders superseded by a later full write and the files retired by swaps."""
        current = self._current_writes()
        older = [
            write.string
            for write in self._writes()
            if current and write.string < current[0].string
        ]
        retired_dfs = self._retired_tables(current).values()
        retired = [
            *self._retired_names(current),
            *(name for df in retired_dfs for (name,) in df.toLocalIterator()),
        ]
        return [f"{self.path}/{name}" for name in [*older, *map(unquote, retired)]]

    def exists(self) -> bool:
        return self._last_write() is not None

    def last_tag(self) -> str | None:
        """Return the tag of the last committed write, so a retried step can detect that it already committed."""
        last_write = self._last_write()
        return last_write["tag"] if last_write else None

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the result."""
        return self.read_with_files().drop(FILE_COLUMN)

    def read_with_files(self) -> DataFrame:
        """Read the current snapshot with a `_file` column that identifies each row's source file for `swap`."""
        writes = self._current_writes()
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"There is no table at {self.path}.")
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return (
                self.spark.range(1)
                .select(*null_columns, lit("").alias(FILE_COLUMN))
                .limit(0)
            )
        reader = self.spark.read.options(recursiveFileLookup=True, **self._options)
        df = reader.load(
            [f"{self.path}/{write.string}" for write in writes],
            self._format,
            self.schema,
        )
        return self._live_rows(df, writes)

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Append `df` and return its row count, creating the table with its declared schema if needed."""
        return self._write(df, "added" if self.exists() else "full", tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table with `df` and return its row count."""
        return self._write(df, "full", tag)

    def swap(self, files_df: DataFrame, df: DataFrame) -> None:
        """Replace the files in `files_df`, a materialized table of distinct `_file` values, with the rows of `df`.

        Other files are left untouched, unless the retired files are too many to prune and outnumber them.
        In that case the table is compacted, so a read never opens more retired files than live ones.
        """
        if not self.exists():
            self.append(df)
            return
        writes = self._current_writes()
        names = _collect_names_within_limit(
            files_df, MOST_NAMED_FILES - len(self._retired_names(writes))
        )
        if names is not None:
            self._write(df, "swapped" if names else "added", None, names)
            return
        retained_df = skew_safe_join(
            self.read_with_files(),
            files_df.select(FILE_COLUMN),
            [FILE_COLUMN],
            "left_anti",
        )
        n_retired = sum(
            retired_df.count()
            for retired_df in [files_df, *self._retired_tables(writes).values()]
        )
        if n_retired > retained_df.select(FILE_COLUMN).distinct().count():
            retained_data_df = retained_df.drop(FILE_COLUMN)
            self.replace(
                retained_data_df.unionByName(df.select(*retained_data_df.columns))
            )
        else:
            self._write(df, "swapped", None, files_df)

    def clear(self) -> None:
        self.replace(self.read().limit(0))

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        retired_files: Sequence[str] | DataFrame = (),
    ) -> int:
        if self.schema is None:
            self.schema = df.schema
        df = self._arranged(
            df.select(*self.schema.names).to(self.schema.toNullable()), kind
        )
        partition_columns = {
            f"by_{name}": _folder_name(name) for name in self._split_by
        }
        metrics = [count("*").alias("rows")]
        if partition_columns:
            string_columns = [
                col(name).cast("string")
                for name in [*self._split_by, *partition_columns]
            ]
            metrics.append(
                to_json(sort_array(collect_set(array(*string_columns)))).alias("places")
            )
        version = max((int(write["number"]) for write in self._writes()), default=0) + 1
        folder = f"{self.path}/" + "-".join(filter(None, [f"{version:08d}", kind, tag]))
        observation = Observation()
        writer = (
            df.withColumns(partition_columns)
            .observe(observation, *metrics)
            .write.format(self._format)
        )
        writer = writer.options(**self._options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        self._save(
            writer.partitionBy(*partition_columns) if partition_columns else writer,
            folder,
            kind,
        )
        if partition_columns:
            StoragePath(self.spark, f"{folder}/{INDEX_FILE}").create(
                self._index(observation.get["places"])
            )
        if isinstance(retired_files, DataFrame):
            retired_files.select(FILE_COLUMN).write.parquet(
                f"{folder}/{_RETIRED_TABLES_DIR}/{self._n_levels}"
            )
        elif retired_files:
            StoragePath(self.spark, f"{folder}/{_RETIRED_NAMES_FILE}").create(
                json.dumps(retired_files)
            )
        StoragePath(self.spark, f"{folder}/_SUCCESS").create("")
        return observation.get["rows"]

    def _arranged(self, df: DataFrame, kind: str) -> DataFrame:
        if shuffle_keys := [*self._split_by, *self._cluster_by]:
            # Rebalancing puts each small key in a single file and splits skewed keys across tasks.
            df = df.hint("rebalance", *shuffle_keys)
        return (
            df.sortWithinPartitions(*shuffle_keys, *self.sort_by)
            if self._cluster_by or self.sort_by
            else df
        )

    def _save(self, writer: DataFrameWriter, folder: str, kind: str) -> None:
        writer.save(folder)

    def _live_rows(self, scan_df: DataFrame, writes: Sequence[re.Match]) -> DataFrame:
        """Filter out rows from retired files and add the `_file` column."""
        retired_names = self._retired_names(writes)
        retired_tables = self._retired_tables(writes)
        for n_slashes in {name.count("/") for name in retired_names}:
            scan_df = scan_df.filter(~_file_name(n_slashes + 1).isin(retired_names))
        path_suffixes = {
            f"{FILE_COLUMN}_{n_levels}": _file_name(n_levels)
            for n_levels in retired_tables
        }
        df = scan_df.withColumns(
            {FILE_COLUMN: _file_name(self._n_levels), **path_suffixes}
        )
        for join_key, retired_df in zip(path_suffixes, retired_tables.values()):
            df = skew_safe_join(
                df, retired_df.toDF(join_key), [join_key], "left_anti"
            ).drop(join_key)
        return df

    def _index(self, partitions_json: str) -> str:
        """Build the JSON index that maps each subfolder to its partition values."""
        index = {}
        for partition in json.loads(partitions_json):
            segments = zip(self._split_by, partition[len(self._split_by) :])
            index["/".join(f"by_{column}={name}" for column, name in segments)] = dict(
                zip(self._split_by, partition)
            )
        return json.dumps(index, indent=1)

    def _in_swaps(self, writes: Sequence[re.Match], name: str) -> list[str]:
        return [
            f"{self.path}/{write.string}/{name}"
            for write in writes
            if write["kind"] == "swapped"
        ]

    def _retired_names(self, writes: Sequence[re.Match]) -> list[str]:
        manifests = (
            StoragePath(self.spark, path)
            for path in self._in_swaps(writes, _RETIRED_NAMES_FILE)
        )
        return [
            name
            for manifest in manifests
            if manifest.exists()
            for name in json.loads(manifest.read())
        ]

    def _retired_tables(self, writes: Sequence[re.Match]) -> dict[int, DataFrame]:
        """Read the retired-file lists too large to inline in the plan, keyed by the number of path segments stored."""
        paths_by_depth = defaultdict(list)
        for folder in self._in_swaps(writes, _RETIRED_TABLES_DIR):
            for n_levels in StoragePath(self.spark, folder).children():
                paths_by_depth[int(n_levels)].append(f"{folder}/{n_levels}")
        return {
            n_levels: self.spark.read.schema(f"{FILE_COLUMN} string").parquet(*paths)
            for n_levels, paths in paths_by_depth.items()
        }

    def _writes(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _WRITE_FOLDER_PATTERN.fullmatch,
                    StoragePath(self.spark, self.path).children(),
                ),
            )
        )

    def _is_complete(self, write: re.Match) -> bool:
        return StoragePath(self.spark, f"{self.path}/{write.string}/_SUCCESS").exists()

    def _last_write(self) -> re.Match | None:
        return next(filter(self._is_complete, reversed(self._writes())), None)

    def _current_writes(self) -> list[re.Match]:
        current = []
        for write in filter(self._is_complete, reversed(self._writes())):
            current.insert(0, write)
            if write["kind"] == "full":
                break
        return current
