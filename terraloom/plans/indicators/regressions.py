"""Cross-country regressions between indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    least,
    lit,
    size,
    stddev_pop,
    try_divide,
    when,
)

from terraloom.jobs import job
from terraloom.operators.pairs import pairs_within_groups
from terraloom.operators.regression import holdout_scores, rank_fits
from terraloom.operators.reshape import to_wide
from terraloom.plans.indicators.emissions import (
    FIRST_YEAR,
    GDP,
    LAST_YEAR,
    TERRITORIAL,
    divergence,
)
from terraloom.plans.indicators.records import (
    COUNTRY_KEY,
    INDICATOR_KEY,
    SERIES_KEY,
    max_value_per_year,
    read_country_records,
)
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs


@job
def indicator_pair_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-country R-squared for each indicator pair and year."""
    yearly_values = stage(max_value_per_year(read_country_records(spark, data_dir)))
    x, y = col("a.value"), col("b.value")
    # Merging partial variances can give a tiny nonzero result for constant values, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    return (
        pairs_within_groups(
            yearly_values, [*COUNTRY_KEY, "obs_year"], "indicator", with_self=True
        )
        .withColumns(
            {"indicator_x": col("a.indicator"), "indicator_y": col("b.indicator")}
        )
        .groupBy("edition_id", "obs_year", "indicator_x", "indicator_y")
        .agg(
            count("*").alias("n_countries"),
            # Floating-point error can push a perfect fit slightly above 1.
            when(correlation.isNotNull(), least(correlation**2, lit(1.0))).alias(
                "r_squared"
            ),
        )
    )


@job
def divergence_driver_regressions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_size: int = 30,
    max_skipped: int = 39
) -> DataFrame:
    """Rank indicators by how well a country's long-run divergence of GDP and emissions predicts their change."""
    boundary_years = {FIRST_YEAR: "first", LAST_YEAR: "last"}
    records = read_country_records(spark, data_dir).filter(
        col("obs_year").isin(*boundary_years)
    )
    ratios = stage(
        to_wide(records, SERIES_KEY, "obs_year", "value", boundary_years).select(
            *SERIES_KEY, try_divide("last", "first").alias("y")
        )
    )
    predictors = (
        to_wide(ratios, COUNTRY_KEY, "indicator", "y", {GDP: "gdp", TERRITORIAL: "co2"})
        .select(*COUNTRY_KEY, divergence(col("co2") - 1, col("gdp") - 1).alias("x"))
        .filter(col("x").isNotNull())
    )
    target_indicators = (
        read_input(spark, data_dir, "indicator_records")
        .filter(~col("indicator").isin(GDP, TERRITORIAL))
        .select(*INDICATOR_KEY)
        .distinct()
    )
    samples = target_indicators.join(predictors, "edition_id", "left").join(
        ratios, SERIES_KEY, "left"
    )
    fits = rank_fits(
        holdout_scores(samples, INDICATOR_KEY, "iso3", test_size),
        ["edition_id"],
        ["indicator"],
        max_skipped,
    )
    Outputs(spark, out_dir).export_json(
        "divergence_skipped_countries", fits.select(*INDICATOR_KEY, "skipped")
    )
    return fits.select(
        *INDICATOR_KEY,
        col("n_used").alias("n_countries"),
        size("skipped").cast("bigint").alias("n_skipped"),
        col("tested").alias("test_countries"),
        "r_squared",
        "fit_rank",
    )
