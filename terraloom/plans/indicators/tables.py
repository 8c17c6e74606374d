"""Build the portal's country indicator tables: long format, wide format, panel and map classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    lit,
    make_date,
    max_by,
    min_by,
    percentile,
    sort_array,
    when,
)

from terraloom.functions.classes import (
    classify_by_breaks,
    equal_interval_class,
    fixed_width_class,
)
from terraloom.functions.dates import timestamp_to_date, parse_iso_seconds
from terraloom.functions.numbers import finite_or_null
from terraloom.jobs import job
from terraloom.operators.reshape import to_wide
from terraloom.operators.series import fill_years, with_yearly_changes
from terraloom.plans.indicators.records import (
    COUNTRY_KEY,
    INDICATOR_KEY,
    SERIES_KEY,
    max_value_per_year,
    parse_four_digit_year,
    read_country_records,
)
from terraloom.scratch import stage
from terraloom.sources.inputs import read_code_list, read_input
from terraloom.sources.outputs import Outputs

LONG_SCHEMA = """
    edition_id bigint, indicator string, iso3 string, year_start timestamp_ntz, country string, value double,
    units string"""
LEVEL_INDICATORS = ("gdp", "net_migration", "electricity_share", "internet_share")
CHANGE_INDICATORS = ("renewable_share", "imports", "industry_value")
N_CLASSES = 5


@job
def indicator_connector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each listed indicator's long table and CSV, adding country codes and units and excluding aggregates."""
    units = (
        read_code_list(spark, data_dir, "indicator")
        .select("code", "label")
        .toDF("indicator", "units")
    )
    aggregates = read_code_list(spark, data_dir, "aggregate").select(
        col("code").alias("country")
    )
    records = (
        read_country_records(spark, data_dir)
        .join(aggregates, "country", "left_anti")
        .groupBy(*INDICATOR_KEY, "iso3", "country", "obs_year")
        .agg(F.max("value").alias("value"))
        .join(units, "indicator")
        .withColumn(
            "year_start", make_date("obs_year", lit(1), lit(1)).cast("timestamp_ntz")
        )
    )
    outputs = Outputs(spark, out_dir)
    table = outputs.table("indicators", LONG_SCHEMA, split_by=["indicator"])
    table.replace(records)
    outputs.export_csv("indicators", table.read(), split_by=["indicator"])
    return table.read()


@job
def indicator_wide_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 1999,
    last_year: int = 2016,
) -> DataFrame:
    """Pivot country indicators to one column per year and save the result."""
    records = read_country_records(spark, data_dir).filter(
        col("obs_year").between(first_year, last_year)
    )
    pivot_columns = {year: f"yr_{year}" for year in range(first_year, last_year + 1)}
    pivoted = to_wide(
        records, [*INDICATOR_KEY, "iso3", "country"], "obs_year", "value", pivot_columns
    )
    return Outputs(spark, out_dir).save("indicators_wide", pivoted)


@job
def indicator_scaffold(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 1999,
    last_year: int = 2016,
    levels: Sequence[str] = LEVEL_INDICATORS,
    changes: Sequence[str] = CHANGE_INDICATORS,
) -> DataFrame:
    """Build a country-year panel with one column per indicator, as a level or a year-over-year relative change."""
    records = read_country_records(spark, data_dir)
    filled = fill_years(
        records,
        SERIES_KEY,
        "obs_year",
        "value",
        first_year,
        last_year,
        together=COUNTRY_KEY,
    )
    panel_value = when(col("indicator").isin(*changes), col("pct_change")).otherwise(
        col("value")
    )
    series = with_yearly_changes(filled, SERIES_KEY, "obs_year", "value").withColumn(
        "shown", panel_value
    )
    pivot_columns = {name: name for name in levels} | {
        name: f"{name}_change" for name in changes
    }
    return to_wide(
        series, [*COUNTRY_KEY, "obs_year"], "indicator", "shown", pivot_columns
    )


@job
def indicator_period_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2000,
    last_year: int = 2015,
    changes: Sequence[str] = CHANGE_INDICATORS,
) -> DataFrame:
    """Summarise each country and indicator over a period as either its latest level or its absolute change.

    Changes are measured between the first and last years with data in the period; `years` records the years used.
    """
    min_year = F.min("obs_year")
    max_year = F.max("obs_year")
    start_value = min_by("value", "obs_year")
    end_value = max_by("value", "obs_year")
    is_change = col("indicator").isin(*changes)
    return (
        max_value_per_year(read_country_records(spark, data_dir))
        .filter(col("obs_year").between(first_year, last_year))
        .groupBy(*SERIES_KEY)
        .agg(
            when(is_change, "change").otherwise("level").alias("measure"),
            concat_ws("-", when(is_change, min_year), max_year).alias("years"),
            when(~is_change, end_value)
            .when(min_year < max_year, end_value - start_value)
            .alias("value"),
        )
    )


@job
def indicator_year_coverage(
    spark: SparkSession, data_dir: str, *, first_year: int = 2000, last_year: int = 2015
) -> DataFrame:
    """Report each indicator's year coverage, entity count and value range, and whether it covers both given years."""
    records = read_input(spark, data_dir, "indicator_records")
    years = sort_array(
        collect_set(
            coalesce(
                parse_four_digit_year(),
                F.year(timestamp_to_date(parse_iso_seconds("date_text"))),
            )
        )
    )
    # `date_text` has low cardinality, so pre-aggregate by it before parsing.
    ranges_by_date = records.groupBy(*INDICATOR_KEY, "date_text").agg(
        F.min(finite_or_null("value")).alias("lowest"),
        F.max(finite_or_null("value")).alias("highest"),
    )
    entity_counts = records.groupBy(*INDICATOR_KEY).agg(
        count_distinct("country.value").alias("n_entities")
    )
    has_both_years = array_contains("years_covered", first_year) & array_contains(
        "years_covered", last_year
    )
    return (
        ranges_by_date.groupBy(*INDICATOR_KEY)
        .agg(
            years.alias("years_covered"),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
        )
        .join(entity_counts, INDICATOR_KEY)
        .withColumn("analysis_possible", has_both_years)
        .select(
            *INDICATOR_KEY,
            "years_covered",
            "analysis_possible",
            "n_entities",
            "min_value",
            "max_value",
        )
    )


@job
def indicator_map_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fixed_width: float = 20.0,
) -> DataFrame:
    """Bin values into quintile, equal-interval and fixed-width colour classes, and save the legends."""
    yearly_values = stage(max_value_per_year(read_country_records(spark, data_dir)))
    # An indicator has at most one value per listed country and year, few enough for an exact `percentile`.
    quintiles = percentile("value", [i / N_CLASSES for i in range(1, N_CLASSES)])
    legends = yearly_values.groupBy(*INDICATOR_KEY).agg(
        F.min("value").alias("min_value"),
        quintiles.alias("breaks"),
        F.max("value").alias("max_value"),
    )
    return yearly_values.join(
        Outputs(spark, out_dir).save("indicator_legends", legends), INDICATOR_KEY
    ).select(
        *yearly_values.columns,
        classify_by_breaks(
            "value", [col("breaks")[i] for i in range(N_CLASSES - 1)]
        ).alias("quintile_class"),
        equal_interval_class("value", "min_value", "max_value", N_CLASSES).alias(
            "interval_class"
        ),
        fixed_width_class("value", fixed_width, N_CLASSES).alias("fixed_class"),
    )
