"""Test helpers for writing small input tables, running jobs and reading their outputs."""

import csv
import gzip
import inspect
import json
import shutil
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terraloom.jobs import Job, all_jobs
from terraloom.sources.inputs import SCHEMAS


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table([dict(zip(struct_type.names, row)) for row in rows], schema),
        struct_type,
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scan of a simple filtered read."""
    fresh_df = df.select("*")
    fresh_df.collect()
    return (
        fresh_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def reports(out_dir: str, name: str) -> list[dict]:
    """Return the metrics reported by all runs so far, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(Path(out_dir, "reports").glob(f"{name}-*.json"))
    ]


def get_latest_write_dir(out_dir: str, name: str) -> Path:
    return max(Path(out_dir, name).iterdir())


def read_stored_rows(directory: Path) -> list[dict]:
    """Read the rows from a directory of Parquet, JSON or CSV files in file order, without Spark."""
    rows = []
    for path in sorted(directory.rglob("part-*")):
        if path.suffix == ".parquet":
            rows += pq.ParquetFile(path).read().to_pylist()
            continue
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline="", encoding="utf-8"
        ) as file:
            rows += (
                map(json.loads, file)
                if path.suffix == ".json"
                else csv.DictReader(file)
            )
    return rows


def _nulls_last(row: tuple) -> list:
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


@dataclass(frozen=True)
class Run:
    result: pa.Table
    plan: str
    out_dir: str

    @classmethod
    def of(
        cls,
        job: Job,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        **job_kwargs: object,
    ) -> "Run":
        if "out_dir" in inspect.signature(job).parameters:
            job_kwargs["out_dir"] = out_dir
        result_df = job(spark, data_dir, **job_kwargs)
        return cls(result_df.toArrow(), get_executed_plan(result_df), out_dir)

    def values(self, *columns: str, **filters: object) -> list:
        """Return the sorted values of `columns` in rows matching `filters`, as tuples for multiple columns."""
        rows = [
            row for row in self.result.to_pylist() if filters.items() <= row.items()
        ]
        projected = sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_nulls_last
        )
        return projected if len(columns) > 1 else [value for (value,) in projected]

    def output(self, name: str) -> list[dict]:
        return read_stored_rows(get_latest_write_dir(self.out_dir, name))

    def subfolders(self, name: str) -> list[str]:
        return sorted(
            path.name
            for path in get_latest_write_dir(self.out_dir, name).iterdir()
            if path.is_dir()
        )

    def report(self, name: str) -> dict:
        return reports(self.out_dir, name)[-1]


class JobRunCache:
    """Runs each job once on a data directory and caches the result for all tests that use it."""

    def __init__(self, spark: SparkSession, data_dir: str, out_root: Path):
        self.data_dir = data_dir
        self._spark = spark
        self._out_root = out_root
        self._jobs = all_jobs()
        # Small jobs leave most cores idle, so run several concurrently.
        self._pool = ThreadPoolExecutor(max_workers=5)
        self._started: dict[str, Future] = {}

    def start(self, name: str) -> Future:
        if name not in self._started:
            self._started[name] = self._pool.submit(
                self._run, name, str(self._out_root / name)
            )
        return self._started[name]

    def __call__(self, name: str) -> Run:
        return self.start(name).result()

    def repeat(self, name: str, out_dir: str) -> Run:
        """Rerun the job on a copy of the first run's output directory."""
        return self._run(name, shutil.copytree(self(name).out_dir, out_dir))

    def _run(self, name: str, out_dir: str) -> Run:
        return Run.of(self._jobs[name], self._spark, self.data_dir, out_dir)
