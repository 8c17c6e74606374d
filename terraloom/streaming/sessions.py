"""Sessionize each station's readings into continuous reporting periods."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from terraloom.filesystem import StoragePath
from terraloom.functions.dates import epoch_micros, timestamp_from_micros, to_micros
from terraloom.functions.numbers import floor_div
from terraloom.jobs import job
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import (
    DAYS_PER_BATCH,
    LATE_FILE_DAYS,
    MAX_DELAY_DAYS,
    is_on_time,
)
from terraloom.streaming.follower import StreamConsumer, apply_keyed_state
from terraloom.streaming.keyed_state import SessionTracker, collapse_slots
from terraloom.streaming.keyed_table import KeyedTable

SESSION_SCHEMA = (
    "location string, first_utc timestamp_ntz, last_utc timestamp_ntz, n_rows bigint"
)
SLOT_SCHEMA = "location string, file_date date, time_min bigint, time_max bigint, time_count bigint"
# Each state key has milliseconds of fixed overhead, so stations are grouped into shards. This ratio avoids task skew.
SHARDS_PER_PARTITION = 32


class Sessions(StreamConsumer):
    """Keeps each station's recent sessions in the state store. A late row may extend a session or merge two.

    Spark's `session_window` is unsuitable here: it only emits closed sessions, and a single reading with an
    incorrect future timestamp would advance the watermark and close them all.
    """

    name = "reporting_sessions"

    def __init__(
        self, outputs: Outputs, max_gap: timedelta, late_file_days: int = LATE_FILE_DAYS
    ):
        super().__init__(outputs)
        self.late_file_days = late_file_days
        self.tracker = SessionTracker(
            to_micros(max_gap), to_micros(timedelta(days=MAX_DELAY_DAYS))
        )
        self.sessions = KeyedTable(
            outputs, self.name, SESSION_SCHEMA, ["location", "first_utc"]
        )

    def _n_shards(self) -> int:
        """Return the number of state keys. Like the state partition count, it is fixed by the first run's config."""
        spark = self.outputs.spark
        marker_dir = f"{self.outputs.folder}/checkpoints/{self.name}_shards"
        if markers := StoragePath(spark, marker_dir).children():
            return int(markers[0])
        n_shards = SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        StoragePath(spark, f"{marker_dir}/{n_shards}").create("")
        return n_shards

    def accepts(self) -> Column:
        return is_on_time() & col("location").isNotNull()

    def prepare(self, readings: DataFrame) -> DataFrame:
        event_times = readings.filter(self.accepts()).select(
            "location", "file_date", epoch_micros("utc").alias("time")
        )
        # A gap-sized slot cannot contain a session break, so even the busiest station pre-aggregates to a few rows.
        slots = event_times.withColumn(
            "slot", floor_div("time", self.tracker.gap)
        ).mapInArrow(collapse_slots, SLOT_SCHEMA)
        sharded = slots.withColumn(
            "shard", pmod(xxhash64("location"), self._n_shards())
        )
        changes = apply_keyed_state(
            sharded, ["shard"], self.tracker, self.late_file_days
        )
        return changes.withColumns(
            {
                "first_utc": timestamp_from_micros("first"),
                "last_utc": timestamp_from_micros("last"),
            }
        )

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.apply(batch, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


@job
def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_gap_hours: float = 12.0,
    days_per_batch: int = DAYS_PER_BATCH,
    late_file_days: int = LATE_FILE_DAYS,
) -> DataFrame:
    """Incrementally update each station's reporting sessions. Gaps between sessions indicate outages.

    A file more than `late_file_days` older than one already processed is dropped and reported as late.
    """
    sessions = Sessions(
        Outputs(spark, out_dir), timedelta(hours=max_gap_hours), late_file_days
    )
    return sessions.replay(data_dir, days_per_batch)
