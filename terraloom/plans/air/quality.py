"""Quality control of air-quality readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from terraloom.functions.dates import timestamp_to_date
from terraloom.functions.numbers import finite_or_null
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import add_row_numbers
from terraloom.operators.windows import add_row_window_aggregates
from terraloom.plans.air.readings import (
    ARRIVAL_ORDER,
    DEFAULT_RULES,
    OBSERVATION_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    QualityRules,
    coverage_flags,
    flag_outliers,
    filter_valid_measurements,
    read_readings,
    deduplicate_readings,
)
from terraloom.scratch import stage
from terraloom.sources.outputs import Outputs


def flag_readings(
    readings_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return all valid measurements with `outlier`, `poor_day` and `poor_station` flags."""
    columns = ["line_id", *SERIES_KEY, "utc", "value"]
    valid_df = filter_valid_measurements(readings_df).select(*columns)
    coverage_df = stage(coverage_flags(valid_df, rules))
    low_coverage_df = coverage_df.filter(col("poor_day") | col("poor_station"))
    return (
        flag_outliers(valid_df, coverage_df, rules)
        .withColumn("obs_date", timestamp_to_date("utc"))
        .join(low_coverage_df, SERIES_DAY_KEY, "left")
        .select(*columns, "outlier", "poor_day", "poor_station")
        .fillna(False)
    )


def clean_daily_means(
    readings_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily means excluding outliers, for days and series with sufficient coverage."""
    deduped_df = stage(
        deduplicate_readings(readings_df).select(*SERIES_KEY, "utc", "value")
    )
    coverage_df = stage(coverage_flags(deduped_df, rules))
    is_outlier = col("outlier")
    return (
        flag_outliers(deduped_df, coverage_df, rules)
        .groupBy(*SERIES_KEY, timestamp_to_date("utc").alias("obs_date"))
        .agg(
            count_if(~is_outlier).alias("n_kept"),
            count_if(is_outlier).alias("n_outliers"),
            avg(when(~is_outlier, col("value"))).alias("mean_value"),
        )
        .join(
            coverage_df.filter(col("poor_day") | col("poor_station")),
            SERIES_DAY_KEY,
            "left_anti",
        )
    )


@job
def air_quality_flags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Flag readings that are outliers or come from a day or station with low coverage.

    By default, an outlier is more than three standard deviations from the mean of any 24-hour window containing it.
    A day needs three readings spanning ten hours, and a series needs 15 such days in the month.
    """
    return Outputs(spark, out_dir).save(
        "flagged_readings", flag_readings(read_readings(spark, data_dir), rules)
    )


@job
def air_clean_daily_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate raw readings into daily means per station, excluding duplicates, outliers and low-coverage data."""
    return Outputs(spark, out_dir).save(
        "daily_means", clean_daily_means(read_readings(spark, data_dir), rules)
    )


@job
def air_count_window_stats(
    spark: SparkSession, data_dir: str, *, before: int = 4, after: int = 3
) -> DataFrame:
    """Compute the rolling mean and standard deviation over a row-based window around each reading in its series."""
    aggregates = {
        "n_window": count("*"),
        "window_mean": avg("value"),
        "window_sd": stddev_pop("value"),
    }
    valid_df = filter_valid_measurements(read_readings(spark, data_dir)).select(
        "line_id", *SERIES_KEY, "utc", "value"
    )
    rolling_df = add_row_window_aggregates(
        valid_df, SERIES_KEY, ["utc", "line_id"], aggregates, before=before, after=after
    )
    return rolling_df.select(
        "line_id", col("n_window").cast("int"), "window_mean", "window_sd"
    )


@job
def air_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record of each duplicated observation and flag whether their values conflict."""
    readings_df = (
        read_readings(spark, data_dir).filter(col("utc").isNotNull()).fillna("")
    )
    value = finite_or_null("value")
    duplicate_keys_df = stage(
        readings_df.groupBy(
            xxhash64(*OBSERVATION_KEY).alias("sort_first"), *OBSERVATION_KEY
        )
        .agg(
            min_by("line_id", struct(*ARRIVAL_ORDER)).alias("first_line_id"),
            count("*").alias("n_copies"),
            coalesce(F.min(value) < F.max(value), lit(False)).alias("conflicting"),
        )
        .filter(col("n_copies") > 1)
        .drop("sort_first")
    )
    duplicates_df = skew_safe_join(
        readings_df.select(*OBSERVATION_KEY, *ARRIVAL_ORDER),
        duplicate_keys_df,
        OBSERVATION_KEY,
    ).drop(*OBSERVATION_KEY)
    numbered_df = add_row_numbers(
        duplicates_df, ARRIVAL_ORDER, "copy_no", per=["first_line_id"]
    )
    return numbered_df.select(
        "line_id",
        "first_line_id",
        col("copy_no").cast("int"),
        "n_copies",
        "conflicting",
    )
