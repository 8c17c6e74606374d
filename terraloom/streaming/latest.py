"""The most recent observations of each series, for live maps and charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from terraloom.jobs import job
from terraloom.operators.ranking import top_rows
from terraloom.plans.air.readings import (
    ARRIVAL_ORDER,
    SERIES_KEY,
    is_valid_measurement,
    deduplicate_readings,
)
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import DAYS_PER_BATCH
from terraloom.streaming.follower import StreamConsumer

QUEUE_SCHEMA = """
    location string, parameter string, recency int, utc timestamp_ntz, value double, file_date date,
    line_id bigint"""


class LatestObservations(StreamConsumer):
    """Keeps the latest readings per series. The queue is the only state, as evicted readings are too old to re-enter it."""

    name = "latest_observations"

    def __init__(self, outputs: Outputs, queue_length: int):
        super().__init__(outputs)
        self.queue_length = queue_length
        self.queue = outputs.table(self.name, QUEUE_SCHEMA)

    def accepts(self) -> Column:
        return is_valid_measurement()

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.filter(self.accepts()).select(
            *ARRIVAL_ORDER, *SERIES_KEY, "utc", "value"
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = deduplicate_readings(
            self.queue.read().drop("recency").unionByName(batch_df)
        )
        self.queue.replace(
            top_rows(
                candidates_df,
                [desc("utc")],
                self.queue_length,
                "recency",
                per=SERIES_KEY,
            )
        )

    def result(self) -> DataFrame:
        return self.queue.read().drop(*ARRIVAL_ORDER)


@job
def stream_latest_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    queue_length: int = 24,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Maintain a queue of the latest observations per series, where corrections never overwrite a value."""
    return LatestObservations(Outputs(spark, out_dir), queue_length).replay(
        data_dir, days_per_batch
    )
