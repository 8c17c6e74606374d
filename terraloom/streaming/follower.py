"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit, timestamp_seconds, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from terraloom.filesystem import StoragePath
from terraloom.operators import sliding
from terraloom.scratch import scratch_scope
from terraloom.sources.outputs import Outputs
from terraloom.streaming import keyed_state
from terraloom.streaming.daily_files import DailyFileSource, replay_archived_batches
from terraloom.streaming.reports import BatchProgressReporter

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(keyed_state)
cloudpickle.register_pickle_by_value(sliding)

# The range of epoch days that both watermarks and pandas support. File dates are clamped to it.
_CLOCK_DAYS = (1, 100_000)


def apply_keyed_state(
    df: DataFrame,
    key_columns: Sequence[str],
    processor: keyed_state.SessionTracker | keyed_state.OutlierDetector,
    late_file_days: int,
) -> DataFrame:
    """Apply a stateful processor per key, with event-time timeouts driven by a watermark on `file_date`."""
    epoch_day = least(
        greatest(unix_date("file_date"), lit(_CLOCK_DAYS[0])), lit(_CLOCK_DAYS[1])
    )
    timestamped_df = df.withColumn(
        "arrived", timestamp_seconds(epoch_day.cast("bigint") * 86_400)
    ).drop("file_date")
    grouped = timestamped_df.withWatermark(
        "arrived", f"{late_file_days + 1} days"
    ).groupBy(*key_columns)
    timeout_conf = GroupStateTimeout.EventTimeTimeout
    return grouped.applyInPandasWithState(
        processor.update,
        processor.output_schema,
        processor.state_schema,
        "update",
        timeout_conf,
    )


class StreamConsumer(ABC):
    """Base class for jobs that incrementally update a stored result from a stream of readings.

    The checkpoint is stored in the output folder next to the tables, and they must be kept together. After a
    restart, Spark replays the unfinished batch, so `handle_batch` must be idempotent.
    """

    name: str
    output_mode = "update"

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.reports: BatchProgressReporter | None = None

    @abstractmethod
    def accepts(self) -> Column:
        """Return the predicate for accepted readings. Rejected readings are counted in the reports."""

    @abstractmethod
    def prepare(self, readings_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `handle_batch`."""

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def follow(self, source: DailyFileSource) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Cache the batch so that multiple actions don't re-read its files, recount its rows or repeat state updates.
            batch_df.persist()
            try:
                with scratch_scope():
                    self.handle_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        spark, self.reports = self.outputs.spark, BatchProgressReporter(
            self.outputs, self.name
        )
        writer = (
            self.prepare(self.reports.tallied(source.stream(spark), self.accepts()))
            .writeStream.queryName(self.reports.query_name)
            .outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**source.trigger())
            .option(
                "checkpointLocation", f"{self.outputs.folder}/checkpoints/{self.name}"
            )
        )
        spark.streams.addListener(self.reports)
        return writer.start()

    def catch_up(self, source: DailyFileSource) -> None:
        """Process the available files, blocking until all batches are written and reported."""
        self.follow(source).awaitTermination()
        self.reports.wait()

    def replay(self, data_dir: str, days_per_batch: int) -> DataFrame:
        """Replay the archived readings not processed by an earlier run, oldest first, and return the result."""
        spark = self.outputs.spark
        offsets_dir = f"{self.outputs.folder}/checkpoints/{self.name}_replayed"
        last_offset = max(StoragePath(spark, offsets_dir).children(), default="")
        for offset, source in replay_archived_batches(
            self.outputs, data_dir, days_per_batch, after=last_offset
        ):
            self.catch_up(source)
            StoragePath(spark, f"{offsets_dir}/{offset}").create("")
        return self.result()
