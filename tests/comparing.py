"""Test helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from terraloom.plain_sql import plain_sql


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(a: object, b: object) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return _values_match(list(a.items()), list(b.items()))
    return (
        isinstance(a, list | tuple)
        and isinstance(b, list | tuple)
        and len(a) == len(b)
        and all(map(_values_match, a, b))
    )


def assert_same_rows(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = as_tuples(actual)
    expected_rows = list(expected)
    approx_indices = {
        i
        for row in actual_rows
        for i, value in enumerate(row)
        if isinstance(value, float | list | dict)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in approx_indices
        ]
        return exact_values, [
            row[i] if isinstance(row[i], float | int) else -math.inf
            for i in sorted(approx_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: pa.Table | DataFrame, name: str, data_dir: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_duckdb(plain_sql(name), data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, as_tuples(expected))


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float = 0.001
) -> None:
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )
