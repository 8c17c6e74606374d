"""Small summaries used to decide what to fetch and to label the live maps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    sequence,
    when,
)

from terraloom.functions.dates import timestamp_to_date
from terraloom.functions.numbers import is_finite
from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.ranking import top_rows
from terraloom.plans.air.readings import read_readings

QUINTILES = {"q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}


@job
def air_missing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    n_days: int = 10,
) -> DataFrame:
    """List each station's dates with no readings in the `n_days` days before `run_date`."""
    start_date = lit(run_date - timedelta(days=n_days))
    end_date = lit(run_date - timedelta(days=1))
    obs_date = timestamp_to_date("utc")
    return (
        read_readings(spark, data_dir)
        .filter(col("location").isNotNull())
        .groupBy("location")
        .agg(
            collect_set(when(obs_date.between(start_date, end_date), obs_date)).alias(
                "present"
            )
        )
        .select(
            "location",
            explode(array_except(sequence(start_date, end_date), "present")).alias(
                "missing_date"
            ),
        )
    )


@job
def air_recent_days(
    spark: SparkSession, data_dir: str, *, n_days: int = 5
) -> DataFrame:
    """Find the most recent days with data per country and parameter, to label rolling map layers."""
    layer_key = ["country", "parameter"]
    daily_stats_df = (
        read_readings(spark, data_dir)
        .dropna(subset=[*layer_key, "utc"])
        .groupBy(*layer_key, timestamp_to_date("utc").alias("obs_date"))
        .agg(
            F.min("utc").alias("first_utc"),
            F.max("utc").alias("last_utc"),
            count("*").alias("n_rows"),
        )
    )
    recent_df = top_rows(
        daily_stats_df, [desc("obs_date")], n_days, "recency", per=layer_key
    )
    return recent_df.select(
        *layer_key, "recency", "obs_date", "first_utc", "last_utc", "n_rows"
    )


@job
def approx_air_class_breaks(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the quintile breaks of each parameter's daily map, with a relative rank error of 1 / accuracy."""
    return (
        read_readings(spark, data_dir)
        .dropna(subset=["parameter", "utc"])
        .filter(is_finite("value"))
        .groupBy("parameter", timestamp_to_date("utc").alias("obs_date"))
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *(
                percentile_approx("value", list(QUINTILES.values()), accuracy)[i].alias(
                    name
                )
                for i, name in enumerate(QUINTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )
