"""Match the rows of uploaded country tables to ISO country codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    when,
)

from terraloom.functions.text import match_key
from terraloom.jobs import CheckFailed, job
from terraloom.operators.dedupe import first_per_key
from terraloom.operators.matching import (
    build_spelling_lookup,
    country_spellings,
    substring_join,
)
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

CODE_HEADER, NAME_HEADER = "iso", "country"
LOOKUP_JOIN_KEY = ["matched_by", "lookup_key"]


def find_country_columns(cells: DataFrame) -> DataFrame:
    """Return the column that identifies the country in each sheet, preferring codes over names."""
    matched_by = when(col("header") == CODE_HEADER, "code").otherwise("name")
    candidates = get_header_cells(cells).filter(
        col("header").isin(CODE_HEADER, NAME_HEADER)
    )
    columns = candidates.select(*SHEET_COLUMN_KEY, matched_by.alias("matched_by"))
    return first_per_key(columns, SHEET_KEY, ["matched_by", "col_no"])


def country_lookup(countries: DataFrame) -> DataFrame:
    """Build a lookup table that maps each code and spelling to a single country."""
    codes = countries.selectExpr(
        "'code' AS matched_by", "iso3 AS lookup_key", "iso3", "name AS country_name"
    )
    return codes.union(
        build_spelling_lookup(countries).select(
            lit("name"), "spelling", "iso3", "country_name"
        )
    )


def _keys(cells: DataFrame, country_columns: DataFrame) -> DataFrame:
    return (
        get_body_cells(cells)
        .join(country_columns, SHEET_COLUMN_KEY)
        .selectExpr(*SHEET_ROW_KEY, "matched_by", "cell AS source_key")
    )


def _lookup_key() -> Column:
    return when(col("matched_by") == "code", col("source_key")).otherwise(
        match_key("source_key")
    )


def check_row_counts(before: DataFrame, after: DataFrame) -> None:
    """Raise CheckFailed if the row count of any sheet has changed."""
    deltas = before.select(*SHEET_KEY, lit(-1).alias("change")).union(
        after.select(*SHEET_KEY, lit(1))
    )
    if (
        mismatch := deltas.groupBy(*SHEET_KEY)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .first()
    ):
        raise CheckFailed(f"Georeferencing changed the number of rows: {mismatch}")


@job
def georeference_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the ISO code and standard name to each country table row, matching on exact code or normalized name.

    The saved tables contain every cell along with its row's country. The result has one row per table row.
    """
    cells = read_sheet_cells(spark, data_dir, "wide")
    countries = read_input(spark, data_dir, "countries")
    outputs = Outputs(spark, out_dir)
    codes_by_spelling = (
        country_spellings(countries)
        .groupBy("spelling")
        .agg(sort_array(collect_set("iso3")).alias("iso3"))
    )
    outputs.warn(
        "ambiguous_aliases",
        codes_by_spelling.filter(size("iso3") > 1),
        "aliases point to several countries",
    )

    country_columns = stage(find_country_columns(cells))
    rows = (
        get_body_cells(cells)
        .select(*SHEET_ROW_KEY)
        .distinct()
        .join(country_columns.drop("col_no"), SHEET_KEY)
    )
    matched = stage(
        rows.join(
            _keys(cells, country_columns).drop("matched_by"), SHEET_ROW_KEY, "left"
        )
        .withColumn("lookup_key", _lookup_key())
        .join(country_lookup(countries), LOOKUP_JOIN_KEY, "left")
        .select(*SHEET_ROW_KEY, "matched_by", "source_key", "iso3", "country_name")
    )
    check_row_counts(rows, matched)
    tables = cells.join(country_columns, SHEET_KEY, "left_semi").join(
        matched.drop("source_key"), SHEET_ROW_KEY, "left"
    )
    outputs.table("georeferenced_tables").replace(tables)
    return matched


@job
def georeference_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's unmatched codes and names, and suggest countries whose names they contain as substrings."""
    cells = read_sheet_cells(spark, data_dir, "wide")
    countries = read_input(spark, data_dir, "countries")
    unmatched = stage(
        _keys(cells, find_country_columns(cells))
        .withColumn("lookup_key", _lookup_key())
        .join(country_lookup(countries), LOOKUP_JOIN_KEY, "left_anti")
        .groupBy(*SHEET_KEY, "source_key", "matched_by")
        .agg(count("*").alias("n_rows"))
    )
    normalized_keys = (
        unmatched.select("source_key")
        .distinct()
        .withColumn("text", match_key("source_key"))
    )
    suggestions = (
        substring_join(
            normalized_keys,
            "text",
            country_spellings(countries).filter(col("spelling") != ""),
            "spelling",
        )
        .groupBy("source_key")
        .agg(sort_array(collect_set("iso3")).alias("suggestions"))
    )
    return unmatched.join(suggestions, "source_key", "left").select(
        *unmatched.columns, coalesce("suggestions", array()).alias("suggestions")
    )
