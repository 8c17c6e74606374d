"""Streaming ingestion into the history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, when

from terraloom.functions.dates import timestamp_to_date
from terraloom.functions.numbers import is_finite
from terraloom.jobs import job
from terraloom.operators.dedupe import is_skewed, key_hash_bucket
from terraloom.operators.loading import insert_new, build_date_filter
from terraloom.plans.air.history import clean_for_storage
from terraloom.plans.air.readings import ARRIVAL_ORDER, DAY_KEY, OBSERVATION_KEY
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import DAYS_PER_BATCH, is_on_time
from terraloom.streaming.follower import StreamConsumer

LIVE_HISTORY_SCHEMA = """
    location string, city string, country string, parameter string, utc timestamp_ntz, value double,
    latitude double, longitude double, file_date date, obs_date date"""
# The date is derived from the timestamp. Adding it to the key lets the deduplication sort also order the output files.
DATED_OBSERVATION_KEY = [*DAY_KEY, *OBSERVATION_KEY]
COORDINATE_COLUMNS = ["latitude", "longitude"]


def _compute_batch_stats(batch_df: DataFrame) -> tuple[dict[int, int], int, bool]:
    """Compute accepted row counts per epoch day, the rejected row count and whether the key is skewed, in one pass."""
    accepted_day = when(col("accepted"), unix_date(timestamp_to_date("utc")))
    bucketed_df = batch_df.select(
        accepted_day.alias("day"), key_hash_bucket(OBSERVATION_KEY).alias("slot")
    )
    counts = (
        bucketed_df.groupingSets([["day"], ["slot"]], "day", "slot").count().collect()
    )
    counts_by_day = {day: count for day, bucket, count in counts if bucket is None}
    n_rejected = counts_by_day.pop(None, 0)
    return (
        counts_by_day,
        n_rejected,
        is_skewed([count for _, bucket, count in counts if bucket is not None]),
    )


class Ingest(StreamConsumer):
    name = "live_history"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.history = outputs.table(self.name, LIVE_HISTORY_SCHEMA, sort_by=DAY_KEY)

    def accepts(self) -> Column:
        return is_on_time() & is_finite(*COORDINATE_COLUMNS)

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        # Spark can't prune columns based on what `handle_batch` uses, so every selected column is read and cached.
        return readings_df.select(
            *ARRIVAL_ORDER,
            *OBSERVATION_KEY,
            "value",
            *COORDINATE_COLUMNS,
            self.accepts().alias("accepted")
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_by_day, n_rejected, skewed = _compute_batch_stats(batch_df)
        n_accepted = sum(counts_by_day.values())
        date_filter = build_date_filter(counts_by_day, "obs_date")
        accepted_df = clean_for_storage(batch_df.filter("accepted")).select(
            "line_id", *self.history.schema.names
        )
        n_unskewed = None if skewed else n_accepted
        n_inserted = insert_new(
            self.history,
            accepted_df,
            DATED_OBSERVATION_KEY,
            ARRIVAL_ORDER,
            day=date_filter,
            n_unskewed=n_unskewed,
        )
        self.outputs.report(
            self.name,
            batch=batch_id,
            accepted=n_accepted,
            refused=n_rejected,
            new=n_inserted,
        )

    def result(self) -> DataFrame:
        return self.history.read().drop("obs_date")


@job
def stream_air_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH
) -> DataFrame:
    """Stream readings that have coordinates into a history table, dropping late rows and duplicates."""
    return Ingest(Outputs(spark, out_dir)).replay(data_dir, days_per_batch)
