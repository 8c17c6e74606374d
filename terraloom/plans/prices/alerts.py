"""Alerts for food prices that exceed their market's seasonal trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, nullifzero, try_divide

from terraloom.functions.classes import label_by_breaks
from terraloom.functions.numbers import is_finite
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.plans.prices.models import (
    SERIES_KEY,
    fit,
    filter_inliers,
    residual,
    filter_valid_prices,
    find_well_covered_series,
)
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input, read_vector_layer
from terraloom.sources.outputs import Outputs

# Alert levels in order of severity, and the deviation threshold for each level after the first.
ALERT_LEVELS = ("white", "yellow", "orange", "red")
ALERT_THRESHOLDS = (0.25, 1.0, 2.0)


def fit_and_validate_models(prices: DataFrame) -> DataFrame:
    """Fit and stage one model per series, flagging it as `reliable` if the series has enough inliers."""
    models = fit(prices)
    reliable_series = find_well_covered_series(
        filter_inliers(prices, models)
    ).withColumn("reliable", lit(True))
    return stage(
        models.join(reliable_series, SERIES_KEY, "left").fillna({"reliable": False})
    )


def rate_prices(prices: DataFrame, models: DataFrame) -> DataFrame:
    """Add `deviation` (residual / RMSE) and `alert` to each price. Both are null if the series has no reliable model."""
    return (
        skew_safe_join(prices, models.filter("reliable"), SERIES_KEY, "left")
        .select(*prices.columns, try_divide(residual(), "rmse").alias("deviation"))
        .withColumn(
            "alert", label_by_breaks("deviation", ALERT_THRESHOLDS, ALERT_LEVELS)
        )
    )


@job
def food_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each monthly price an alert level, white to red, based on its deviation from the seasonal trend."""
    outputs = Outputs(spark, out_dir)
    prices = filter_valid_prices(read_input(spark, data_dir, "market_prices"))
    models = fit_and_validate_models(prices)
    skipped_series = models.filter(~col("reliable")).select(*SERIES_KEY, "n_rows")
    outputs.warn(
        "skipped_price_series",
        skipped_series,
        "price series have too little data to be rated",
    )
    rated_prices = outputs.save("rated_prices", rate_prices(prices, models))
    return rated_prices.select(
        "line_id", *SERIES_KEY, "mp_year", "mp_month", "mp_price", "deviation", "alert"
    )


def summarise_alerts(rated_prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Count alerts per market and year (null if zero), joined by market name to each distinct location."""
    market_year_key = ["adm0_name", "adm1_name", "mkt_name", "mp_year"]
    alert_counts = (
        nullifzero(count_if(col("alert") == level)).alias(level)
        for level in ALERT_LEVELS
    )
    market_locations = (
        markets.filter(is_finite("longitude", "latitude"))
        .select(col("props.name").alias("mkt_name"), "longitude", "latitude")
        .distinct()
    )
    return (
        rated_prices.dropna(subset=[*market_year_key, "deviation"])
        .groupBy(*market_year_key)
        .agg(*alert_counts)
        .join(market_locations, "mkt_name")
        .select(*market_year_key, "longitude", "latitude", *ALERT_LEVELS)
    )


@job
def market_alert_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rated_dir: str | None = None
) -> DataFrame:
    """Export each market's yearly price alert counts and coordinates as compressed CSV.

    Pass the output directory of `food_price_alerts` as `rated_dir` to reuse its ratings instead of refitting.
    """
    if rated_dir:
        rated_prices = Outputs(spark, rated_dir).table("rated_prices").read()
    else:
        prices = filter_valid_prices(read_input(spark, data_dir, "market_prices"))
        rated_prices = rate_prices(prices, fit_and_validate_models(prices))
    summary = stage(
        summarise_alerts(rated_prices, read_vector_layer(spark, data_dir, "market"))
    )
    Outputs(spark, out_dir).export_csv("market_alerts", summary, compression="gzip")
    return summary
