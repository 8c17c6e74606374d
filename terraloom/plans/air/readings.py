"""Shared validation, deduplication, outlier and coverage rules for the air-quality jobs."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, trunc

from terraloom.functions.dates import timestamp_to_date
from terraloom.functions.numbers import is_finite
from terraloom.operators.dedupe import first_per_key_auto_partitioned
from terraloom.operators.windows import flag_window_outliers
from terraloom.sources.inputs import read_input

STATION_KEY = ["location", "city", "country"]
OBSERVATION_KEY = [*STATION_KEY, "parameter", "utc"]
SERIES_KEY = ["location", "parameter"]
SERIES_DAY_KEY = [*SERIES_KEY, "obs_date"]
ARRIVAL_ORDER = ["file_date", "line_id"]
DELIVERY_COLUMNS = [*ARRIVAL_ORDER, *SERIES_KEY, "utc", "value"]
DAY_KEY = ["obs_date"]


@dataclass(frozen=True)
class QualityRules:
    window_radius: timedelta = timedelta(hours=12)
    outlier_deviations: float = 3.0
    min_day_readings: int = 3
    min_day_span: timedelta = timedelta(hours=10)
    min_month_days: int = 15


DEFAULT_RULES = QualityRules()


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "air_readings")


def is_valid_measurement() -> Column:
    """Return a predicate for readings with a non-null series key and timestamp and a finite value."""
    return (
        isnotnull("location")
        & isnotnull("parameter")
        & isnotnull("utc")
        & is_finite("value")
    )


def filter_valid_measurements(readings: DataFrame) -> DataFrame:
    return readings.filter(is_valid_measurement())


def filter_valid_coordinates(readings: DataFrame) -> DataFrame:
    """Keep readings with finite coordinates and replace null strings with empty strings."""
    return readings.filter(is_finite("latitude", "longitude")).fillna("")


def dated(readings: DataFrame) -> DataFrame:
    """Add `obs_date`, the calendar day of the reading."""
    return readings.withColumn("obs_date", timestamp_to_date("utc"))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate valid readings by series key and timestamp, keeping the first to arrive."""
    return first_per_key_auto_partitioned(
        filter_valid_measurements(readings).select(*DELIVERY_COLUMNS),
        [*SERIES_KEY, "utc"],
        ARRIVAL_ORDER,
    )


def daily_coverage(
    readings: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `n_readings`, `first_utc`, `last_utc` and an `accepted` flag per series and day. Supports streaming."""
    has_sufficient_coverage = (col("n_readings") >= rules.min_day_readings) & (
        col("last_utc") - col("first_utc") >= lit(rules.min_day_span)
    )
    return (
        readings.groupBy(*SERIES_KEY, timestamp_to_date("utc").alias("obs_date"))
        .agg(
            count("*").alias("n_readings"),
            F.min("utc").alias("first_utc"),
            F.max("utc").alias("last_utc"),
        )
        .withColumn("accepted", has_sufficient_coverage)
    )


def coverage_flags(
    readings: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return `n_readings` and coverage flags per series and day.

    `poor_day` marks days with insufficient coverage. `poor_station` is set if the month has too few accepted days.
    """
    month_window = Window.partitionBy(*SERIES_KEY, trunc("obs_date", "month"))
    return daily_coverage(readings, rules).select(
        *SERIES_DAY_KEY,
        "n_readings",
        (~col("accepted")).alias("poor_day"),
        (count_if("accepted").over(month_window) < rules.min_month_days).alias(
            "poor_station"
        ),
    )


def flag_outliers(
    readings: DataFrame, daily_counts: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add an `outlier` flag to valid readings. `daily_counts` must hold their `n_readings` per series and day."""
    counts = daily_counts.withColumnRenamed("n_readings", "count")
    return flag_window_outliers(
        readings,
        SERIES_KEY,
        "utc",
        "value",
        counts,
        radius=rules.window_radius,
        deviations=rules.outlier_deviations,
    )
