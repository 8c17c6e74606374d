"""Parse emissions reports: leading notes, a column per country, a row per year, and trailing summaries and totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lower, when

from terraloom.functions.numbers import to_number
from terraloom.functions.text import match_key
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.matching import build_spelling_lookup
from terraloom.operators.pairs import cross_join_within_groups
from terraloom.operators.ranking import top_rows
from terraloom.operators.reshape import to_long, to_wide
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input, read_sheet_cells
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import (
    SHEET_KEY,
    SHEET_COLUMN_KEY,
    SHEET_ROW_KEY,
    get_body_cells,
    get_header_cells,
)

HEADER_ROW = 14
# Number of trailing non-empty rows (summaries) and columns (totals) to exclude.
TRAILING = {"row_no": 2, "col_no": 3}


def _entity_headers(cells: DataFrame) -> DataFrame:
    return (
        get_header_cells(cells, HEADER_ROW)
        .filter(col("col_no") > 0)
        .withColumnRenamed("header", "entity")
    )


def extract_emissions_rows(cells: DataFrame) -> DataFrame:
    """Return one row per numeric cell with a year and an entity, excluding summaries and totals."""
    body_cells = get_body_cells(cells, HEADER_ROW)
    data_cells = body_cells.filter(col("col_no") > 0)
    positions = to_long(
        data_cells, SHEET_KEY, "axis", "position", {axis: axis for axis in TRAILING}
    ).distinct()
    trailing = top_rows(
        positions,
        [desc("position")],
        max(TRAILING.values()),
        "from_end",
        per=[*SHEET_KEY, "axis"],
    )
    data_bounds = trailing.groupBy(*SHEET_KEY).agg(
        *(
            F.max(
                when((col("axis") == axis) & (col("from_end") == n), col("position"))
            ).alias(f"end_{axis}")
            for axis, n in TRAILING.items()
        )
    )
    years = body_cells.filter((col("col_no") == 0) & col("cell").rlike(r"^\d{4}\z"))
    values = data_cells.select(
        *SHEET_ROW_KEY, "col_no", to_number("cell").alias("value")
    ).dropna()
    return (
        skew_safe_join(values, stage(data_bounds), SHEET_KEY)
        .filter(
            (col("row_no") < col("end_row_no")) & (col("col_no") < col("end_col_no"))
        )
        .join(
            years.select(*SHEET_ROW_KEY, col("cell").try_cast("int").alias("obs_year")),
            SHEET_ROW_KEY,
        )
        .join(_entity_headers(cells), SHEET_COLUMN_KEY)
        .select(*SHEET_ROW_KEY, "col_no", "entity", "obs_year", "value")
    )


@job
def emissions_sheet_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert emissions report sheets to long format and export one CSV per sheet name."""
    emissions = stage(
        extract_emissions_rows(read_sheet_cells(spark, data_dir, "emissions"))
    )
    Outputs(spark, out_dir).export_csv("emissions", emissions, split_by=["sheet"])
    return emissions


@job
def emissions_sheet_countries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 1999,
    last_year: int = 2015,
    name_fixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pivot each emissions sheet to one row per country, with its ISO3 code and one column per year.

    `name_fixes` corrects headers that no alias covers. Headers that remain unmatched are reported.
    If a sheet has duplicate years, the maximum value is used.
    """
    emissions = extract_emissions_rows(
        read_sheet_cells(spark, data_dir, "emissions")
    ).replace(dict(name_fixes or {}), subset="entity")
    year_columns = {year: f"yr_{year}" for year in range(first_year, last_year + 1)}
    joined = stage(
        to_wide(
            emissions, [*SHEET_COLUMN_KEY, "entity"], "obs_year", "value", year_columns
        )
        .withColumn("spelling", match_key("entity"))
        .join(
            build_spelling_lookup(read_input(spark, data_dir, "countries")),
            "spelling",
            "left",
        )
    )
    matched = joined.filter(col("iso3").isNotNull()).select(
        *SHEET_COLUMN_KEY, "iso3", "country_name", *year_columns.values()
    )
    unmatched = joined.filter(col("iso3").isNull()).select("entity").distinct()
    outputs = Outputs(spark, out_dir)
    outputs.warn("unknown_emitters", unmatched, "headings name no known country")
    outputs.export_csv("emissions_by_country", matched, split_by=["sheet"])
    return matched


@job
def sheet_entity_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entities present in one sheet of a workbook but missing from another, ignoring case."""
    cells = read_sheet_cells(spark, data_dir, "emissions")
    present = (
        _entity_headers(cells)
        .select(*SHEET_KEY, lower("entity").alias("entity"))
        .distinct()
    )
    # Find the missing entities first so that sheet pairs are only generated where they differ.
    expected = cross_join_within_groups(
        present.drop("sheet").distinct(),
        cells.select(*SHEET_KEY).distinct(),
        ["book_id"],
    )
    missing = expected.join(
        present, [*SHEET_KEY, "entity"], "left_anti"
    ).withColumnRenamed("sheet", "sheet_without")
    differences = present.join(missing, ["book_id", "entity"])
    return differences.selectExpr(
        "book_id", "sheet AS sheet_with", "sheet_without", "entity"
    )
