"""Streaming source for the folder of daily files."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, datediff, lit

from terraloom.filesystem import StoragePath
from terraloom.functions.dates import timestamp_to_date
from terraloom.operators.loading import compute_daily_digests, build_date_filter_from
from terraloom.plans.air.readings import ARRIVAL_ORDER, read_readings
from terraloom.sources.inputs import SCHEMAS
from terraloom.sources.outputs import Outputs

MAX_DELAY_DAYS = 10
DAYS_PER_BATCH = 31
# Allowed lateness for streams with keyed state, relative to the latest file date they have read.
LATE_FILE_DAYS = 31
# Spark ignores files more than `maxFileAge` older than the newest it has seen, which would drop backfills.
_NO_AGE_LIMIT = "10000000d"


def is_on_time() -> Column:
    """Check that the reading has a timestamp and that its file is dated at most ten days later."""
    return coalesce(
        datediff("file_date", timestamp_to_date("utc")) <= MAX_DELAY_DAYS, lit(False)
    )


@dataclass(frozen=True)
class DailyFileSource:
    """A landing folder, or glob of folders, that receives Parquet files of readings, oldest first.

    Without `interval`, a query processes the available files and stops; a later run resumes from its
    checkpoint. With an interval such as '5 minutes', it keeps polling for new files.
    """

    folder: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS["air_readings"]).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxFileAge", _NO_AGE_LIMIT)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def replay_archived_batches(
    outputs: Outputs, data_dir: str, days_per_batch: int, after: str = ""
) -> Iterator[tuple[str, DailyFileSource]]:
    """Yield `(offset, source)` pairs that replay the archive as daily files, in batches of whole days, oldest first.

    Files written together can't be ordered by modification time, so each source lists its date partitions
    explicitly. Offsets increase monotonically; passing one as `after` skips that batch and all earlier ones.
    Each row is staged once per output folder and shared by all streams; a later run appends newly archived
    rows, regardless of their date.
    """
    archive = outputs.table(
        "daily_files", SCHEMAS["air_readings"], split_by=["file_date"]
    )
    readings_df = read_readings(outputs.spark, data_dir)
    if archive.exists():
        source_digests_df, stored_digests_df = (
            compute_daily_digests(df, "file_date", "line_id")
            for df in (readings_df, archive.read())
        )
        is_changed_date = build_date_filter_from(
            source_digests_df.subtract(stored_digests_df), "file_date"
        )
        readings_df = readings_df.filter(is_changed_date).join(
            archive.read().filter(is_changed_date), ARRIVAL_ORDER, "left_anti"
        )
    archive.append(readings_df)
    for folder in archive.folders():
        write_name = folder.rpartition("/")[2]
        partitions = [
            name
            for name in StoragePath(outputs.spark, folder).children()
            if "=" in name and write_name + name > after
        ]
        for start in range(0, len(partitions), days_per_batch):
            batch_partitions = partitions[start : start + days_per_batch]
            yield write_name + batch_partitions[-1], DailyFileSource(
                folder + "/{" + ",".join(batch_partitions) + "}"
            )
