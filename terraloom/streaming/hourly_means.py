"""Hourly national means from a stream with duplicates and late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, make_dt_interval

from terraloom.jobs import job
from terraloom.operators.loading import insert_new, build_date_filter_from
from terraloom.plans.air.readings import (
    ARRIVAL_ORDER,
    DAY_KEY,
    dated,
    is_valid_measurement,
)
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import DAYS_PER_BATCH, is_on_time
from terraloom.streaming.follower import StreamConsumer
from terraloom.streaming.keyed_table import KeyedTable

READING_KEY = ["country", "location", "parameter", "utc"]
HOUR_KEY = ["country", "parameter", "hour_start"]
COUNTED_SCHEMA = """
    country string, location string, parameter string, utc timestamp_ntz, value double, obs_date date,
    batch_id bigint"""
MEANS_SCHEMA = """
    country string, parameter string, hour_start timestamp_ntz, n_readings bigint, mean_value double,
    max_value double"""


def _hour_start() -> Column:
    return col("obs_date").cast("timestamp_ntz") + make_dt_interval(hours=hour("utc"))


class HourlyMeans(StreamConsumer):
    """Stores deduplicated readings and recomputes the aggregates for hours that receive new ones."""

    name = "hourly_means"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.counted = outputs.table(
            "hourly_readings", COUNTED_SCHEMA, cluster_by=DAY_KEY
        )
        self.means = KeyedTable(outputs, self.name, MEANS_SCHEMA, HOUR_KEY)

    def accepts(self) -> Column:
        return is_valid_measurement() & is_on_time() & col("country").isNotNull()

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return dated(
            readings_df.filter(self.accepts()).select(
                *ARRIVAL_ORDER, *READING_KEY, "value"
            )
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_new(
            self.counted,
            batch_df.withColumn("batch_id", lit(batch_id)),
            READING_KEY,
            ARRIVAL_ORDER,
            day="obs_date",
        )
        hourly_df = (
            self.counted.read()
            .filter(build_date_filter_from(batch_df, "obs_date"))
            .groupBy("country", "parameter", _hour_start().alias("hour_start"))
            .agg(
                count("*").alias("n_readings"),
                avg("value").alias("mean_value"),
                F.max("value").alias("max_value"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        self.means.apply(hourly_df.filter(col("batch_id") == batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.means.read()


@job
def stream_hourly_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH
) -> DataFrame:
    """Maintain the hourly mean and maximum per country and pollutant over deduplicated readings."""
    return HourlyMeans(Outputs(spark, out_dir)).replay(data_dir, days_per_batch)
