"""Unpivot and profile uploaded wide tables with one row per country and year columns grouped by prefix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    lit,
    make_date,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from terraloom.functions.numbers import to_number
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.pairs import cross_join_within_groups
from terraloom.operators.reshape import to_wide
from terraloom.scratch import stage
from terraloom.sources.inputs import read_sheet_cells
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import (
    SHEET_KEY,
    SHEET_COLUMN_KEY,
    SHEET_ROW_KEY,
    get_body_cells,
    get_header_cells,
    map_headers_to_columns,
)


def unpivot_year_columns(
    cells: DataFrame, prefixes: Sequence[str], id_headers: Sequence[str]
) -> DataFrame:
    """Unpivot `<prefix>_YYYY` columns into `<prefix>_data`, with one row per sheet row and year in that sheet."""
    prefix, year = (
        regexp_extract("header", r"(?s)^(.*)_(\d{4})\z", group) for group in (1, 2)
    )
    period_start = when(
        prefix.isin(*prefixes), make_date(year.try_cast("int"), lit(1), lit(1))
    )
    columns = stage(
        map_headers_to_columns(cells).withColumns(
            {"prefix": prefix, "period_start": period_start}
        )
    )
    periods = columns.select(*SHEET_KEY, "period_start").dropna().distinct()
    cells_with_headers = get_body_cells(cells).join(columns, SHEET_COLUMN_KEY, "left")
    entities = to_wide(
        cells_with_headers,
        SHEET_ROW_KEY,
        "header",
        "cell",
        {header: header for header in id_headers},
    )
    values = cells_with_headers.filter(col("period_start").isNotNull()).withColumn(
        "figure", to_number("cell")
    )
    value_columns = {name: f"{name}_data" for name in prefixes}
    yearly_values = to_wide(
        values, [*SHEET_ROW_KEY, "period_start"], "prefix", "figure", value_columns
    )
    return cross_join_within_groups(entities, periods, SHEET_KEY).join(
        yearly_values, [*SHEET_ROW_KEY, "period_start"], "left"
    )


@job
def longform_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefixes: Sequence[str] = ("yr", "pop"),
    id_headers: Sequence[str] = ("country", "iso"),
) -> DataFrame:
    """Save the wide tables in long format (one row per entity and year), along with a copy of the originals."""
    outputs = Outputs(spark, out_dir)
    wide_cells = outputs.save("wide_tables", read_sheet_cells(spark, data_dir, "wide"))
    return outputs.save(
        "long_tables", unpivot_year_columns(wide_cells, prefixes, id_headers)
    )


@job
def table_column_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    missing_marker: str = "..",
) -> DataFrame:
    """Profile every column of the uploaded tables, to choose between a numeric and a categorical map style.

    The distinct values of categorical columns are written to the `column_categories` table, one per row.
    """
    cells = read_sheet_cells(spark, data_dir, "wide")
    value_counts = (
        get_body_cells(cells)
        .filter(col("cell") != missing_marker)
        .groupBy(*SHEET_COLUMN_KEY, "cell")
        .agg(count("*").alias("n"), F.min("row_no").alias("first_row"))
    )
    is_numeric = bool_and(col("number").isNotNull())
    column_stats = stage(
        value_counts.withColumn("number", to_number("cell"))
        .groupBy(*SHEET_COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_values"),
            count("*").alias("n_distinct"),
            when(is_numeric, "numeric").otherwise("string").alias("column_type"),
            when(is_numeric, F.min("number")).alias("min_value"),
            when(is_numeric, F.max("number")).alias("max_value"),
        )
    )
    # Collect distinct values for string columns only; numeric columns have much higher cardinality.
    string_values = skew_safe_join(
        value_counts,
        column_stats.filter(col("column_type") == "string"),
        SHEET_COLUMN_KEY,
        "left_semi",
    )
    ordered_values = sort_array(collect_list(struct("first_row", "cell"))).cell.alias(
        "categories"
    )
    categories = (
        Outputs(spark, out_dir)
        .save("column_categories", string_values)
        .groupBy(*SHEET_COLUMN_KEY)
        .agg(ordered_values)
    )
    return (
        get_header_cells(cells)
        .join(column_stats, SHEET_COLUMN_KEY, "left")
        .join(categories, SHEET_COLUMN_KEY, "left")
        .fillna({"n_values": 0, "n_distinct": 0, "column_type": "empty"})
    )
