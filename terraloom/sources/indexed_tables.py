"""Tables indexed by key and date, so incremental loads can detect new rows without shuffling existing data."""

import copy
import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from terraloom.filesystem import StoragePath
from terraloom.operators.bloom import BloomFilters
from terraloom.operators.dedupe import estimate_sort_tasks
from terraloom.sources.tables import Table

_BUCKET_METADATA_FILE = "_buckets.json"
# Each day's rows are spread across all buckets, so skipping other days requires very small Parquet pages.
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "500"}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class IndexedTable(Table):
    """A `Table` whose writes are bucketed by `key` and sorted by `day`, each with per-day Bloom filters on the key.

    Rows with the same key must have the same day, and neither may be null. A full write uses `n_buckets` (default:
    the session's shuffle partition count), and later writes reuse that count. `replace(read())` can therefore
    rebucket a table that has outgrown its buckets, or index one that was written as a plain `Table`.

    Bloom filters are stored next to the table in `<path>_filters`, in folders named after the corresponding writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        day: str,
        n_buckets: int | None = None,
    ):
        super().__init__(
            spark, path, schema, cluster_by=[day], options=_PARQUET_OPTIONS
        )
        self.key = list(key)
        self.day = day
        self.n_tasks: int | None = None
        self._wanted_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def sized_for(self, n_rows: int) -> "IndexedTable":
        """Return a copy with `n_tasks` sized for writing `n_rows` rows. Each task still writes to a single bucket."""
        sized_table = copy.copy(self)
        sized_table.n_tasks = estimate_sort_tasks(
            n_rows, multiple_of=self._buckets_of_write("added")
        )
        return sized_table

    def n_writers(self, write_kind: str = "added") -> int:
        """Return the next write's task count. Data partitioned by key into this many partitions isn't reshuffled."""
        return self.n_tasks or self._buckets_of_write(write_kind)

    def n_buckets(self) -> int | None:
        """Return the stored bucket count, or None unless all writes are bucketed by this key with the same count."""
        metadata_files = (
            StoragePath(self.spark, f"{folder}/{_BUCKET_METADATA_FILE}")
            for folder in self.folders()
        )
        bucket_specs = (
            json.loads(file.read()) if file.exists() else {} for file in metadata_files
        )
        bucket_counts = {
            spec["n_buckets"] if spec.get("key") == self.key else None
            for spec in bucket_specs
        }
        return bucket_counts.pop() if len(bucket_counts) == 1 else None

    def read_buckets(self) -> DataFrame:
        """Read an indexed table with its bucketing, so joins on the key don't shuffle it.

        Spark only supports bucketing for catalog tables, so this registers an external table with one partition
        per write. It is created from the folders on demand, so the catalog need not persist across sessions.
        """
        writes = self._current_writes()
        table_ddl = (
            f"({self.schema.toDDL()}, _write string) USING parquet PARTITIONED BY (_write) "
            f"CLUSTERED BY ({', '.join(self.key)}) SORTED BY ({self.day}) INTO {self.n_buckets()} BUCKETS "
            f"LOCATION {_quote_sql_string(StoragePath(self.spark, self.path).uri())}"
        )
        table_name = f"terraloom_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        folders = [_quote_sql_string(write.string) for write in writes]
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        partitions = (
            f"PARTITION (_write = {folder}) LOCATION {folder}" for folder in folders
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        df = self.spark.table(table_name).filter(
            col("_write").isin([write.string for write in writes])
        )
        if any(write["kind"] == "swapped" for write in writes):
            df = self._live_rows(df, writes)
        return df.select(*self.schema.names)

    def bloom(self, n_buckets: int) -> BloomFilters:
        return BloomFilters(self.key, [self.day], n_buckets)

    def read_filters(self) -> DataFrame:
        """Read the Bloom filters of all current writes. Deleted keys remain, which only costs an extra exact check."""
        reader = self.spark.read.schema(
            f"{self.day} date, shard bigint, n_words bigint, words array<bigint>"
        )
        return reader.parquet(*map(self._filter_folder, self.folders()))

    def _filter_folder(self, folder: str) -> str:
        return f"{self.path}_filters/{folder.rpartition('/')[2]}"

    def _buckets_of_write(self, write_kind: str) -> int:
        return (write_kind != "full" and self.n_buckets()) or self._wanted_buckets

    def _arranged(self, df: DataFrame, write_kind: str) -> DataFrame:
        return df.repartition(self.n_writers(write_kind), *self.key)

    def _save(self, writer: DataFrameWriter, folder: str, write_kind: str) -> None:
        n_buckets = self._buckets_of_write(write_kind)
        table_name = f"terraloom_{uuid.uuid4().hex}"
        bucketed_writer = writer.bucketBy(n_buckets, *self.key).sortBy(self.day)
        bucketed_writer.saveAsTable(
            table_name, path=StoragePath(self.spark, folder).uri()
        )
        # The table is external, so dropping it doesn't delete the data files.
        self.spark.sql(f"DROP TABLE {table_name}")
        written_df = self.spark.read.schema(self.schema).parquet(folder)
        self.bloom(n_buckets).build(written_df, self.n_tasks).write.mode(
            "append"
        ).parquet(self._filter_folder(folder))
        StoragePath(self.spark, f"{folder}/{_BUCKET_METADATA_FILE}").create(
            json.dumps({"key": self.key, "n_buckets": n_buckets})
        )
