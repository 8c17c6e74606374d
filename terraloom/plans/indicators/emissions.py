"""Measure the decoupling of GDP growth from emissions growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    try_divide,
    when,
)

from terraloom.functions.numbers import relative_change
from terraloom.jobs import job
from terraloom.operators.reshape import to_long, to_wide
from terraloom.operators.series import fill_years, with_yearly_changes
from terraloom.plans.indicators.records import (
    COUNTRY_KEY,
    INDICATOR_KEY,
    SERIES_KEY,
    read_country_records,
)
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs

GDP = "gdp"
TERRITORIAL = "co2_territorial"
CONSUMPTION = "co2_consumption"
# Study period. Consumption-based emissions are published a year later than the other indicators.
FIRST_YEAR, LAST_YEAR = 2000, 2015


def divergence(co2_change: Column, gdp_change: Column) -> Column:
    """Compute the divergence index, which is 1 when neither changes and rises as GDP grows and emissions fall."""
    return (1 - co2_change) * (1 + gdp_change) - co2_change + gdp_change


def _last_year() -> Column:
    return when(col("indicator") == CONSUMPTION, LAST_YEAR - 1).otherwise(LAST_YEAR)


def _read_study_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_country_records(spark, data_dir).filter(
        col("indicator").isin(GDP, TERRITORIAL, CONSUMPTION)
    )


def yearly_changes(records: DataFrame) -> DataFrame:
    """Return `value`, `abs_change` and `pct_change` for each series and year in the study period.

    The result is partitioned by country, so a country's three series can be compared without another shuffle.
    """
    published = records.filter(col("obs_year") <= _last_year())
    filled = fill_years(
        published,
        SERIES_KEY,
        "obs_year",
        "value",
        FIRST_YEAR - 1,
        LAST_YEAR,
        together=COUNTRY_KEY,
    )
    changes = with_yearly_changes(filled, SERIES_KEY, "obs_year", "value")
    return changes.filter(col("obs_year").between(FIRST_YEAR, _last_year()))


@job
def emissions_gdp_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export levels and year-over-year changes of emissions and GDP for countries that report emissions."""
    reports_emissions = bool_or(col("indicator") == TERRITORIAL).over(
        Window.partitionBy(*COUNTRY_KEY)
    )
    changes = yearly_changes(_read_study_indicators(spark, data_dir))
    combined = stage(
        changes.withColumn("kept", reports_emissions).filter("kept").drop("kept")
    )
    measures = {name: name for name in ("value", "abs_change", "pct_change")}
    ranges = (
        to_long(combined, ["indicator"], "measure", "amount", measures)
        .groupBy("indicator", "measure")
        .agg(F.min("amount").alias("minimum"), F.max("amount").alias("maximum"))
    )
    outputs = Outputs(spark, out_dir)
    outputs.export_csv("emissions_and_gdp", combined)
    outputs.export_json("emissions_and_gdp_ranges", ranges)
    return combined


@job
def emissions_gdp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's change in emissions and GDP over the study period, and the range across countries.

    Countries whose GDP series starts late or ends early override the default start and end years.
    """
    year_overrides = read_input(spark, data_dir, "countries").select(
        "iso3", "gdp_start_year", "gdp_end_year"
    )

    def resolve_summary_year(override_col: str, default: Column) -> Column:
        return coalesce(when(col("indicator") == GDP, col(override_col)), default)

    start_value, end_value = (
        F.max(when(col("obs_year") == col(year_col), col("value")))
        for year_col in ("start", "end")
    )
    # Each window partition holds only one row per listed country.
    indicator_window = Window.partitionBy(*INDICATOR_KEY)
    return (
        _read_study_indicators(spark, data_dir)
        .join(year_overrides, "iso3")
        .withColumn("start", resolve_summary_year("gdp_start_year", lit(FIRST_YEAR)))
        .withColumn("end", resolve_summary_year("gdp_end_year", _last_year()))
        .groupBy(*SERIES_KEY, concat_ws("-", "start", "end").alias("summary_years"))
        .agg(
            (end_value - start_value).alias("abs_change"),
            relative_change(end_value, start_value).alias("pct_change"),
        )
        .withColumn("min_pct_change", F.min("pct_change").over(indicator_window))
        .withColumn("max_pct_change", F.max("pct_change").over(indicator_window))
    )


@job
def divergence_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the yearly GDP-emissions divergence index for territorial and consumption-based emissions."""
    is_gdp = col("indicator") == GDP
    gdp_change = F.max(when(is_gdp, col("pct_change"))).over(
        Window.partitionBy(*COUNTRY_KEY, "obs_year")
    )
    index = stage(
        yearly_changes(_read_study_indicators(spark, data_dir))
        .withColumn("gdp_change", gdp_change)
        .filter(~is_gdp)
        .selectExpr(
            *COUNTRY_KEY,
            "indicator AS basis",
            "obs_year",
            "pct_change AS co2_change",
            "gdp_change"
        )
        .dropna()
        .withColumn("divergence", divergence(col("co2_change"), col("gdp_change")))
    )
    Outputs(spark, out_dir).export_csv("divergence_index", index, split_by=["basis"])
    return index


@job
def emissions_ratio_by_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratio of territorial to consumption-based emissions for each country and year."""
    pivot_columns = {TERRITORIAL: "territorial", CONSUMPTION: "consumption"}
    records = read_country_records(spark, data_dir).filter(
        col("indicator").isin(*pivot_columns) & (col("obs_year") >= FIRST_YEAR)
    )
    pivoted = to_wide(
        records,
        [*COUNTRY_KEY, "obs_year", "country"],
        "indicator",
        "value",
        pivot_columns,
    )
    ratios = stage(
        pivoted.withColumn("ratio", try_divide("territorial", "consumption"))
    )
    Outputs(spark, out_dir).export_csv("emissions_ratios", ratios)
    return ratios
