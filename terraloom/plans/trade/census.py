"""Parse fixed-width census samples (one person per line) and estimate employment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    map_from_entries,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from terraloom.jobs import job
from terraloom.operators.reshape import cross_join_axis
from terraloom.sources.files import split_fixed_width_fields
from terraloom.sources.inputs import read_code_list, read_landed_lines
from terraloom.sources.outputs import Outputs

FIELD_WIDTHS = {"country_code": 3, "census_year": 4, "region": 9, "industry_code": 3}
RECORD_WIDTH = sum(FIELD_WIDTHS.values())
# The census data is a 1% sample of the population.
SAMPLE_WEIGHT = 100


def decode_census(
    lines: DataFrame, countries: DataFrame, industries: DataFrame
) -> DataFrame:
    """Return one row per distinct record with its parsed fields, `iso3`, `n_persons` and `problem` (null if valid).

    Each region has only a few industries, so identical lines are common and are aggregated before parsing.
    """
    records = (
        lines.groupBy(substring("line", 1, RECORD_WIDTH).alias("record"))
        .agg(count("*").alias("n_persons"))
        .withColumns(split_fixed_width_fields("record", FIELD_WIDTHS))
    )
    known_countries = countries.select(
        col("code").alias("known_country"), col("label").alias("iso3")
    )
    known_industries = industries.select(col("code").alias("known_industry"))
    problem = (
        when(length("record") < RECORD_WIDTH, "short line")
        .when(col("record").rlike("[^0-9]"), "not digits")
        .when(col("known_country").isNull(), "unknown country")
        .when(col("known_industry").isNull(), "unknown industry")
    )
    return (
        records.join(
            known_countries, col("country_code") == col("known_country"), "left"
        )
        .join(known_industries, col("industry_code") == col("known_industry"), "left")
        .withColumns(
            {"census_year": col("census_year").try_cast("int"), "problem": problem}
        )
        .drop("known_country", "known_industry")
    )


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    code_lists = (
        read_code_list(spark, data_dir, name)
        for name in ("census_country", "census_industry")
    )
    return decode_census(read_landed_lines(spark, data_dir, "census"), *code_lists)


def employment(
    records: DataFrame, industries: DataFrame, sample_weight: int = SAMPLE_WEIGHT
) -> DataFrame:
    """Estimate employment in every listed industry, for each region and year with at least one valid record."""
    group_cols = ["country_code", "region", "census_year", "iso3"]
    samples = (
        records.filter(col("problem").isNull())
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct("industry_code", "n_persons"))).alias(
                "by_industry"
            ),
            F.sum("n_persons").alias("sample_size"),
        )
    )
    employed = sample_weight * zeroifnull(
        try_element_at("by_industry", col("industry_code"))
    )
    industry_labels = industries.select("code", "label").toDF(
        "industry_code", "industry"
    )
    return cross_join_axis(samples, industry_labels).select(
        *group_cols[:3],
        "industry_code",
        "iso3",
        "industry",
        employed.alias("employed"),
        "sample_size",
    )


@job
def census_employment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sample_weight: int = SAMPLE_WEIGHT,
    reuse_records: bool = False,
) -> DataFrame:
    """Estimate employment per region, year and industry from the census samples.

    Set `reuse_records` to resume from the parsed records saved by a previous run.
    """
    outputs = Outputs(spark, out_dir)
    records = outputs.save_or_reuse(
        "census_records", read_census(spark, data_dir), reuse_records
    )
    rejected = records.filter(col("problem").isNotNull()).select(
        "record", "problem", "n_persons"
    )
    outputs.warn(
        "rejected_census_lines",
        rejected,
        "distinct census lines are short or have unknown codes",
    )
    industries = read_code_list(spark, data_dir, "census_industry")
    return outputs.save("employment", employment(records, industries, sample_weight))
