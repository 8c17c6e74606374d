"""Ingest, aggregate and rank project-level development finance data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage
from terraloom.sources.inputs import read_landed_csv_records, read_input
from terraloom.sources.outputs import Outputs

PROJECT_FIELDS = {
    "project_id": "string",
    "recipient_iso3": "string",
    "recipient": "string",
    "title": "string",
    "flow": "string",
    "obs_year": "int",
    "usd_current": "double",
}
POSITION_COLUMNS = ["file_path", "record_no"]


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_csv_records(spark, data_dir, "investments", PROJECT_FIELDS)


def _is_well_formed() -> Column:
    return col("n_fields") == len(PROJECT_FIELDS)


def _select_valid_projects(records: DataFrame) -> DataFrame:
    return records.filter(_is_well_formed()).select(*POSITION_COLUMNS, *PROJECT_FIELDS)


@job
def investment_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the projects enriched with country names, and return total funding per recipient and year."""
    outputs = Outputs(spark, out_dir)
    records = _read_records(spark, data_dir)
    malformed = records.filter(~_is_well_formed()).select(*POSITION_COLUMNS, "record")
    outputs.warn(
        "malformed_projects",
        malformed,
        "project records have the wrong number of fields",
    )
    countries = (
        read_input(spark, data_dir, "countries")
        .select("iso3", "name")
        .toDF("recipient_iso3", "country_name")
    )
    return (
        outputs.save(
            "projects",
            _select_valid_projects(records).join(countries, "recipient_iso3", "left"),
        )
        .dropna(subset=["recipient_iso3", "obs_year"])
        .groupBy("recipient_iso3", "obs_year", "country_name")
        .agg(count("*").alias("n_projects"), F.sum("usd_current").alias("total_usd"))
    )


@job
def investment_ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to projects by the recipient's project count, recipient name and year, all descending."""
    projects = stage(
        _select_valid_projects(_read_records(spark, data_dir)).filter(
            col("recipient_iso3").isNotNull()
        )
    )
    counts = stage(
        projects.groupBy("recipient_iso3").agg(
            count("project_id").alias("recipient_projects")
        )
    )
    projects_with_counts = skew_safe_join(projects, counts, ["recipient_iso3"])
    sort_cols = ["recipient_projects", "recipient", "obs_year"]
    ranked = add_row_numbers(
        projects_with_counts,
        [*map(desc_nulls_last, sort_cols), *POSITION_COLUMNS],
        "list_no",
    )
    return ranked.select(
        "list_no", "recipient_iso3", *sort_cols, "title", "flow", "usd_current"
    )
