"""Writers for a job's output tables, exports and reports."""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from terraloom.filesystem import StoragePath
from terraloom.functions import ColumnOrName
from terraloom.scratch import scratch_folder
from terraloom.sources.indexed_tables import IndexedTable
from terraloom.sources.tables import Table

log = logging.getLogger("terraloom")

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Outputs:
    """A job's output folder. Defaults to scratch space, which lasts for the lifetime of the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark)

    def table(
        self,
        name: str,
        schema: str | StructType | None = None,
        split_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        path = f"{self.folder}/{name}"
        return Table(
            self.spark,
            path,
            schema,
            split_by=split_by,
            cluster_by=cluster_by,
            sort_by=sort_by,
        )

    def indexed_table(
        self, name: str, schema: str, key_columns: Sequence[str], date_column: str
    ) -> IndexedTable:
        return IndexedTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, date_column
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` and read it back, so that downstream steps don't recompute `df`."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def save_sound(
        self,
        name: str,
        records: DataFrame,
        output_columns: Sequence[ColumnOrName],
        error_columns: Sequence[ColumnOrName],
    ) -> DataFrame:
        """Save `output_columns` of the valid records (null `problem`) and report the rest in `malformed_<name>`.

        Malformed records are counted during the write, so the input is read a second time only if there are any.
        """
        observation = Observation()
        is_valid = col("problem").isNull()
        observed = records.observe(
            observation,
            count_if(is_valid).alias("loaded"),
            F.count("problem").alias("malformed"),
        )
        saved = self.save(name, observed.filter(is_valid).select(*output_columns))
        malformed = records.filter(
            ~is_valid & lit(observation.get["malformed"] > 0)
        ).select(*error_columns)
        self.warn(f"malformed_{name}", malformed, f"records of {name} are malformed")
        self.report(name, **observation.get)
        return saved

    def save_or_reuse(self, name: str, df: DataFrame, reuse: bool) -> DataFrame:
        """Return the table from a previous run if `reuse` is set and it exists; otherwise `save` it."""
        table = self.table(name, df.schema)
        return table.read() if reuse and table.exists() else self.save(name, df)

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        compression: str = "none",
    ) -> int:
        """Overwrite `<name>_csv` with CSV files that include a header. Nested columns are serialized as JSON."""
        nested_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, ArrayType | MapType | StructType)
        ]
        serialized = df.withColumns(
            {column: to_json(column) for column in nested_columns}
        )
        return self._export(
            name, serialized, "csv", split_by, compression=compression, **CSV_OPTIONS
        )

    def export_json(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> int:
        """Overwrite `<name>_json` with JSON Lines files."""
        return self._export(name, df, "json", split_by, ignoreNullFields="false")

    def warn(self, name: str, df: DataFrame, description: str) -> int:
        """Export rows that need review and, if there are any, log a warning with the row count."""
        count = self.export_json(name, df)
        if count:
            log.warning("%d %s; see %s/%s_json", count, description, self.folder, name)
        return count

    def report(self, name: str, **metrics: object) -> None:
        """Log a run's metrics and write them to `reports/<name>-<time>.json`."""
        payload = json.dumps(metrics, default=str)
        log.info("%s: %s", name, payload)
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        StoragePath(
            self.spark, f"{self.folder}/reports/{name}-{timestamp}.json"
        ).create(payload + "\n")

    def _export(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        split_by: Sequence[str],
        **options: str,
    ) -> int:
        path = f"{self.folder}/{name}_{file_format}"
        return Table(
            self.spark,
            path,
            split_by=split_by,
            file_format=file_format,
            options=options,
        ).replace(df)
