"""Allocate national totals to regions in proportion to their share of each sector's employment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from terraloom.functions.numbers import is_finite, relative_change
from terraloom.jobs import CheckFailed, job
from terraloom.operators.reshape import cross_join_axis, to_wide
from terraloom.plans.trade.census import SAMPLE_WEIGHT, read_census
from terraloom.plans.trade.flows import is_co2, is_trade, sum_value_where
from terraloom.scratch import stage
from terraloom.sources.inputs import read_code_list, read_input
from terraloom.sources.outputs import Outputs

REGION_YEAR_KEY = ["iso3", "region", "census_year"]
NATIONAL_SECTOR_KEY = ["iso3", "census_year", "sector"]
MEASURES = ("trade_value", "co2")
# Sentinel for the relative change from a zero baseline.
INFINITE_CHANGE = 9999.0


def sector_shares(
    records: DataFrame, industries: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute each region's `workers` per sector and its `share` of that sector's national employment.

    Workers in a census industry are split equally across the trade sectors it maps to (`targets`), if any.
    """
    crosswalk = industries.withColumn("targets", array_compact("targets")).select(
        col("code").alias("industry_code"),
        size("targets").alias("n_targets"),
        explode("targets").alias("sector"),
    )
    # Use struct keys for null-safe joins: iso3 is null when a country code has no label.
    valid_records = stage(
        records.filter(col("problem").isNull() & col("census_year").isin(*years))
    ).withColumns(
        {"place": struct(*REGION_YEAR_KEY), "nation": struct("iso3", "census_year")}
    )
    sector_records = valid_records.join(crosswalk, "industry_code")
    workers = F.sum(col("n_persons") * SAMPLE_WEIGHT / col("n_targets"))
    return (
        cross_join_axis(
            valid_records.select("place", "nation").distinct(),
            crosswalk.select("sector").distinct(),
        )
        .join(
            sector_records.groupBy("place", "sector").agg(workers.alias("workers")),
            ["place", "sector"],
            "left",
        )
        .join(
            sector_records.groupBy("nation", "sector").agg(workers.alias("nationwide")),
            ["nation", "sector"],
            "left",
        )
        .select(
            "place.*",
            "sector",
            zeroifnull("workers").alias("workers"),
            zeroifnull(try_divide("workers", "nationwide")).alias("share"),
        )
    )


def national_totals(flows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sum inbound trade value and CO2 emissions per country, year and sector."""
    return (
        flows.filter(col("flow_year").isin(*years) & is_finite("value"))
        .groupBy("dst_country", "flow_year", "dst_industry")
        .agg(sum_value_where(is_trade()), sum_value_where(is_co2()))
        .toDF(*NATIONAL_SECTOR_KEY, *MEASURES)
    )


def downscale(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Allocate the national totals to regions according to their shares."""
    allocations = (
        (col("share") * zeroifnull(measure)).alias(measure) for measure in MEASURES
    )
    return shares.join(totals, NATIONAL_SECTOR_KEY, "left").select(
        *shares.columns, *allocations
    )


def check_totals(
    regional: DataFrame, totals: DataFrame, tolerance: float = 1e-6
) -> None:
    """Raise CheckFailed if regional sums don't reconcile with national totals in a sector with workers."""
    sums = (
        regional.filter(col("workers") > 0).groupBy(*NATIONAL_SECTOR_KEY).sum(*MEASURES)
    )
    exceeds_tolerance = (
        F.abs(col(f"sum({name})") - col(name)) > tolerance * F.abs(name)
        for name in MEASURES
    )
    if (
        mismatch := sums.join(totals, NATIONAL_SECTOR_KEY)
        .filter(greatest(*exceeds_tolerance))
        .first()
    ):
        raise CheckFailed(
            f"Regional figures don't add up to the national totals: {mismatch}"
        )


def read_shares_and_totals(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    shares = sector_shares(
        read_census(spark, data_dir),
        read_code_list(spark, data_dir, "census_industry"),
        years,
    )
    return shares, national_totals(read_input(spark, data_dir, "trade_flows"), years)


@job
def trade_downscaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Sequence[int] = (1990, 2000),
) -> DataFrame:
    """Allocate each sector's national trade value and CO2 to census regions by employment share."""
    shares, totals = read_shares_and_totals(spark, data_dir, years)
    regional = stage(downscale(shares, totals))
    check_totals(regional, totals)
    return Outputs(spark, out_dir).save("regional_trade", regional)


@job
def downscaled_change(
    spark: SparkSession, data_dir: str, *, first_year: int = 1990, last_year: int = 2000
) -> DataFrame:
    """Compare each region's downscaled trade value between two census years.

    The relative change is reported as 9999 for growth from zero, and as -1 when both years are zero.
    """
    regional = downscale(
        *read_shares_and_totals(spark, data_dir, [first_year, last_year])
    )
    before_col = f"value_{first_year}"
    after_col = f"value_{last_year}"
    zero_baseline_change = when(col(after_col) == 0, -1.0).otherwise(INFINITE_CHANGE)
    year_columns = {first_year: before_col, last_year: after_col}
    return (
        to_wide(
            regional,
            ["iso3", "region", "sector"],
            "census_year",
            "trade_value",
            year_columns,
        )
        .fillna(0.0)
        .withColumn(
            "relative_change",
            coalesce(relative_change(after_col, before_col), zero_baseline_change),
        )
    )
