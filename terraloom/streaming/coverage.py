"""Streaming aggregation of daily reporting coverage."""

from pyspark.sql import Column, DataFrame, SparkSession

from terraloom.jobs import job
from terraloom.plans.air.readings import (
    SERIES_DAY_KEY,
    daily_coverage,
    is_valid_measurement,
)
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import DAYS_PER_BATCH
from terraloom.streaming.follower import StreamConsumer
from terraloom.streaming.keyed_table import KeyedTable

COVERAGE_SCHEMA = """
    location string, parameter string, obs_date date, n_readings bigint, first_utc timestamp_ntz,
    last_utc timestamp_ntz, accepted boolean"""


class Coverage(StreamConsumer):
    """Aggregates daily coverage. Late rows always count, so state (three values per series and day) never expires."""

    name = "daily_coverage"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.days = KeyedTable(outputs, self.name, COVERAGE_SCHEMA, SERIES_DAY_KEY)

    def accepts(self) -> Column:
        return is_valid_measurement()

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return daily_coverage(readings_df.filter(self.accepts()))

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


@job
def stream_daily_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH
) -> DataFrame:
    """Maintain the daily reading count and time range of each series as files arrive."""
    return Coverage(Outputs(spark, out_dir)).replay(data_dir, days_per_batch)
