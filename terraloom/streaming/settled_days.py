"""Finalized daily aggregates, each emitted once, from a stream with bounded state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    timestamp_micros,
    unix_micros,
    window,
)

from terraloom.functions.dates import timestamp_to_date, epoch_micros, to_micros
from terraloom.functions.numbers import floor_div
from terraloom.jobs import job
from terraloom.plans.air.readings import SERIES_KEY, is_valid_measurement
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import DAYS_PER_BATCH, MAX_DELAY_DAYS, is_on_time
from terraloom.streaming.follower import StreamConsumer
from terraloom.streaming.keyed_table import KeyedTable

FINALIZED_DAYS_SCHEMA = """
    location string, parameter string, obs_date date, n_readings bigint, min_value double, max_value double"""
# The initial watermark is 1970 and would drop older rows, so event times are measured from year 1 instead.
_EPOCH_OFFSET_MICROS = to_micros(date(1970, 1, 1) - date.min)


class FinalizedDays(StreamConsumer):
    """Uses a watermark to finalize each day and evict its state once no more on-time readings can arrive.

    Readings dated after their file date are rejected, since a single one would close daily windows too early.
    """

    name = "settled_days"
    output_mode = "append"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.days = KeyedTable(
            outputs, self.name, FINALIZED_DAYS_SCHEMA, [*SERIES_KEY, "obs_date"]
        )

    def accepts(self) -> Column:
        return (
            is_valid_measurement()
            & is_on_time()
            & (timestamp_to_date("utc") <= col("file_date"))
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        epoch_day = floor_div(
            unix_micros("window.start") - _EPOCH_OFFSET_MICROS,
            to_micros(timedelta(days=1)),
        )
        return (
            readings.filter(self.accepts())
            .withColumn(
                "event_time",
                timestamp_micros(epoch_micros("utc") + _EPOCH_OFFSET_MICROS),
            )
            .withWatermark("event_time", f"{MAX_DELAY_DAYS + 1} days")
            .groupBy(*SERIES_KEY, window("event_time", "1 day"))
            .agg(
                count("*").alias("n_readings"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
            .withColumn("obs_date", date_from_unix_date(epoch_day))
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.days.apply(batch, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


@job
def stream_settled_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Emit each series' daily count, minimum and maximum once, when late readings can no longer change them."""
    return FinalizedDays(Outputs(spark, out_dir)).replay(data_dir, days_per_batch)
