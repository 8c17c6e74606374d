"""Price models per market and commodity: a linear trend plus an intercept for each calendar month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    make_date,
    size,
    sqrt,
)

from terraloom.functions.numbers import is_finite
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.regression import seasonal_residual, fit_seasonal_trends
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs

SERIES_KEY = ["mkt_name", "cm_name"]
MONTHS = range(1, 13)
EPOCH_DATE = date(2000, 1, 1)
# Below this RMSE, the residuals are too small to use for outlier detection.
MIN_RMSE = 1e-6
MIN_INLIERS_PER_MONTH = 3


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a series key, a valid year and month, and a finite price; add `day` (days since EPOCH_DATE)."""
    return (
        prices.dropna(subset=SERIES_KEY)
        .filter(
            col("mp_year").between(1, 9999)
            & col("mp_month").between(1, 12)
            & is_finite("mp_price")
        )
        .withColumn(
            "day", datediff(make_date("mp_year", "mp_month", lit(1)), lit(EPOCH_DATE))
        )
    )


def fit(prices: DataFrame) -> DataFrame:
    return fit_seasonal_trends(prices, SERIES_KEY, "day", "mp_month", "mp_price")


def residual() -> Column:
    return seasonal_residual("day", "mp_month", "mp_price")


def filter_inliers(prices: DataFrame, models: DataFrame) -> DataFrame:
    """Keep prices whose absolute residual is below their model's RMSE."""
    prices_with_models = skew_safe_join(
        prices, models.filter(col("rmse") > MIN_RMSE), SERIES_KEY
    )
    return prices_with_models.filter(F.abs(residual()) < col("rmse")).select(
        *prices.columns
    )


def find_well_covered_series(inlier_prices: DataFrame) -> DataFrame:
    """Return the keys of series with at least MIN_INLIERS_PER_MONTH inliers in every calendar month."""
    min_monthly_count = least(*(count_if(col("mp_month") == month) for month in MONTHS))
    coverage = inlier_prices.groupBy(*SERIES_KEY).agg(
        min_monthly_count.alias("thinnest")
    )
    return coverage.filter(col("thinnest") >= MIN_INLIERS_PER_MONTH).select(*SERIES_KEY)


def refit_on_inliers(prices: DataFrame) -> DataFrame:
    """Refit each model on the inliers of an initial fit and compute its RMSE over all prices in the series."""
    covers_all_months = (size("levels") == len(MONTHS)) & (
        col("fewest_rows") >= MIN_INLIERS_PER_MONTH
    )
    models = (
        fit(filter_inliers(prices, fit(prices)))
        .filter(covers_all_months & col("has_trend"))
        .select(*SERIES_KEY, col("n_rows").alias("n_inliers"), "trend", "levels")
    )
    error_metrics = (
        skew_safe_join(prices, models, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_rows"), sqrt(avg(residual() ** 2)).alias("rmse"))
    )
    return models.join(error_metrics, SERIES_KEY).select(
        *SERIES_KEY,
        "n_rows",
        "n_inliers",
        col("trend").alias("daily_trend"),
        array(*(col("levels")[month] for month in MONTHS)).alias("month_levels"),
        "rmse",
    )


@job
def price_inlier_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an outlier-robust seasonal price model per market and commodity."""
    prices = filter_valid_prices(read_input(spark, data_dir, "market_prices"))
    return Outputs(spark, out_dir).save("price_models", refit_on_inliers(prices))
