"""Build tables from spreadsheet cells stored as (book_id, sheet, row_no, col_no, cell) rows.

Sheets are parsed using only aggregations and joins, so even a single very large sheet is distributed across the cluster.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, regexp_extract, when, xxhash64

from terraloom.sources.files import parse_csv_fields, split_csv_records

SHEET_KEY = ["book_id", "sheet"]
SHEET_ROW_KEY = [*SHEET_KEY, "row_no"]
SHEET_COLUMN_KEY = [*SHEET_KEY, "col_no"]


def cells_from_csv(
    files: DataFrame, kind: str, separator: Column | None = None
) -> DataFrame:
    """Parse landed CSV exports into non-empty cells with their `file_path`. Each folder is a workbook, each file a sheet.

    `separator` may depend on the file's path and defaults to a comma.
    """
    folder, sheet_name = (
        regexp_extract("file_path", r"(?s)^(.*/)?([^/]*?)(?:\.csv)?\z", group)
        for group in (1, 2)
    )
    sheet_columns = {
        "book_id": xxhash64(folder),
        "kind": lit(kind),
        "sheet": sheet_name,
    }
    return (
        files.withColumns(sheet_columns)
        .select(
            *sheet_columns,
            "file_path",
            posexplode(split_csv_records("body", separator)).alias("row_no", "record")
        )
        .select(
            *sheet_columns,
            "row_no",
            posexplode(parse_csv_fields("record", separator)).alias("col_no", "cell"),
            "file_path"
        )
        .filter(col("cell") != "")
    )


def drop_null_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(col("cell").isNotNull())


def cell_where(condition: Column) -> Column:
    """Return an aggregate expression for the single cell in a group that matches `condition`, or null if none does."""
    return F.max(when(condition, col("cell")))


def get_header_cells(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Return the `header` of each column."""
    return (
        drop_null_cells(cells)
        .filter(col("row_no") == header_row)
        .select(*SHEET_COLUMN_KEY, col("cell").alias("header"))
    )


def map_headers_to_columns(cells: DataFrame, header_row: int = 0) -> DataFrame:
    """Map each distinct `header` to its column number, using the leftmost column for duplicate headers."""
    return (
        get_header_cells(cells, header_row)
        .groupBy(*SHEET_KEY, "header")
        .agg(F.min("col_no").alias("col_no"))
    )


def get_body_cells(cells: DataFrame, header_row: int = 0) -> DataFrame:
    return drop_null_cells(cells).filter(col("row_no") > header_row)


def records_by_position(
    cells: DataFrame, column_positions: Mapping[str, int]
) -> DataFrame:
    """Pivot the cells below the header into one record per row, for sheets with fixed column positions."""
    fields = (
        cell_where(col("col_no") == position).alias(name)
        for name, position in column_positions.items()
    )
    return get_body_cells(cells).groupBy(*SHEET_ROW_KEY).agg(*fields)
