"""Parse irrigation calendars, one sheet per country. Layouts vary, so blocks are located by their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from terraloom.functions.numbers import round_half_even, to_number
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.scratch import stage
from terraloom.sources.inputs import read_sheet_cells
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import (
    SHEET_KEY,
    SHEET_ROW_KEY,
    cell_where,
    drop_null_cells,
)

# Labels that mark the start of the crop, totals and narrative blocks.
CROPS_LABEL = "Irrigated crops"
TOTALS_LABEL = "Harvested"
NARRATIVE_LABEL = "Narrative"
# The rows of the totals block, from top to bottom.
TOTALS = (
    "harvested_area",
    "irrigated_area",
    "crop_intensity",
    "equipped_area",
    "irrigated_share",
    "equipped_total",
)
# Column offsets relative to the label column.
LABEL_COLUMN = 0
AMOUNT_COLUMN = 1
FIRST_MONTH_COLUMN = 2
LAST_MONTH_COLUMN = 13


def _with_sheet_layout(cells: DataFrame) -> DataFrame:
    """Add each cell's `offset` from the label column, plus its sheet's block start rows, country and year."""
    row, cell = col("row_no"), col("cell")
    offset = col("col_no") - col("label_col")
    is_label = offset == LABEL_COLUMN
    first_match = F.min(struct("row_no", "col_no"))
    anchors = (
        cells.filter(cell == CROPS_LABEL)
        .groupBy(*SHEET_KEY)
        .agg(
            first_match.row_no.alias("crops_row"), first_match.col_no.alias("label_col")
        )
    )
    is_totals_start = (
        is_label & (row > col("crops_row")) & cell.startswith(TOTALS_LABEL)
    )
    layouts = (
        skew_safe_join(drop_null_cells(cells), stage(anchors), SHEET_KEY)
        .groupBy(*anchors.columns)
        .agg(
            F.min(when(is_totals_start, row)).alias("totals_row"),
            F.min(when(is_label & cell.startswith(NARRATIVE_LABEL), row + 1)).alias(
                "narrative_row"
            ),
            cell_where(is_label & (row == 0)).alias("country"),
            cell_where((offset == AMOUNT_COLUMN) & (row == col("crops_row") - 1)).alias(
                "year_text"
            ),
        )
        .filter(col("totals_row").isNotNull())
    )
    return (
        skew_safe_join(drop_null_cells(cells), stage(layouts), SHEET_KEY)
        .filter(offset.between(LABEL_COLUMN, LAST_MONTH_COLUMN))
        .withColumn("offset", offset)
    )


def _monthly_values(row_filter: Column) -> Column:
    """Aggregate a row's twelve monthly values into an array, rounded to whole numbers."""
    entries = collect_list(
        when(row_filter, struct("offset", round_half_even(to_number("cell"))))
    )
    month_offsets = sequence(lit(FIRST_MONTH_COLUMN), lit(LAST_MONTH_COLUMN))
    return transform(
        month_offsets, lambda offset: try_element_at(map_from_entries(entries), offset)
    )


def extract_crop_rows(cells: DataFrame) -> DataFrame:
    offset = col("offset")
    return (
        _with_sheet_layout(cells)
        .filter(col("row_no").between(col("crops_row") + 2, col("totals_row") - 1))
        .groupBy(
            *SHEET_ROW_KEY,
            substring("sheet", 1, 3).alias("iso3"),
            "country",
            "year_text",
        )
        .agg(
            cell_where(offset == LABEL_COLUMN).alias("crop"),
            to_number(cell_where(offset == AMOUNT_COLUMN)).alias("crop_area"),
            _monthly_values(lit(True)).alias("months"),
        )
        .filter(col("crop").isNotNull())
    )


def extract_sheet_summaries(cells: DataFrame) -> DataFrame:
    row_offset = col("row_no") - col("totals_row")
    col_offset = col("offset")
    is_narrative = (col("row_no") == col("narrative_row")) & (
        col_offset == LABEL_COLUMN
    )
    return (
        _with_sheet_layout(cells)
        .filter(row_offset.between(0, len(TOTALS) - 1) | is_narrative)
        .groupBy(*SHEET_KEY, "country")
        .agg(
            *(
                to_number(
                    cell_where((row_offset == i) & (col_offset == AMOUNT_COLUMN))
                ).alias(name)
                for i, name in enumerate(TOTALS)
            ),
            _monthly_values(row_offset == TOTALS.index("irrigated_area")).alias(
                "irrigated_by_month"
            ),
            cell_where(is_narrative).alias("narrative"),
        )
    )


@job
def crop_calendar_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each calendar's crops with their irrigated area and the share of that area in use each month."""
    crops = stage(extract_crop_rows(read_sheet_cells(spark, data_dir, "calendar")))
    Outputs(spark, out_dir).export_csv("crop_calendar", crops)
    return crops


@job
def crop_calendar_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each calendar's national irrigation totals and narrative."""
    summaries = stage(
        extract_sheet_summaries(read_sheet_cells(spark, data_dir, "calendar"))
    )
    Outputs(spark, out_dir).export_csv("irrigation_summaries", summaries)
    return summaries
