"""Streaming outlier detection that re-evaluates readings as their neighbours arrive."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from terraloom.functions.dates import epoch_micros, timestamp_from_micros, to_micros
from terraloom.functions.numbers import floor_div
from terraloom.jobs import job
from terraloom.operators.loading import build_date_filter_from
from terraloom.operators.windows import TOLERANCE, flag_window_outliers
from terraloom.plans.air.readings import (
    DAY_KEY,
    DEFAULT_RULES,
    SERIES_KEY,
    QualityRules,
    dated,
    is_valid_measurement,
)
from terraloom.scratch import stage
from terraloom.sources.outputs import Outputs
from terraloom.streaming.daily_files import (
    DAYS_PER_BATCH,
    LATE_FILE_DAYS,
    MAX_DELAY_DAYS,
    is_on_time,
)
from terraloom.streaming.follower import StreamConsumer, apply_keyed_state
from terraloom.streaming.keyed_state import PASSED_ON, WITHDRAWN, OutlierDetector
from terraloom.streaming.keyed_table import KeyedTable, batch_tag

READING_SCHEMA = """
    line_id bigint, location string, parameter string, utc timestamp_ntz, value double, obs_date date, block bigint"""
BLOCK = [*SERIES_KEY, "block"]
# An outlier flag depends on the readings within two window radii, so blocks of this size overlap by an eighth.
RADII_PER_BLOCK = 32
# At 29 bytes per reading, this caps each key's state at a few megabytes. It only affects performance.
MAX_STATE_ROWS = 200_000
# Each state key adds milliseconds of overhead regardless of size, so series are hashed into this many shards per block.
# The value must not change for an existing checkpoint.
N_SHARDS = 1024


class Outliers(StreamConsumer):
    """Buffers each series' recent readings in the state store by time block and writes changes to their outlier flags.

    A series block too large for its key's state spills to a table, where the batch operator evaluates it in parallel.
    """

    name = "live_outliers"

    def __init__(
        self,
        outputs: Outputs,
        rules: QualityRules = DEFAULT_RULES,
        late_file_days: int = LATE_FILE_DAYS,
        most_state_rows: int = MAX_STATE_ROWS,
    ):
        super().__init__(outputs)
        self.rules = rules
        self.late_file_days = late_file_days
        radius = to_micros(rules.window_radius)
        delay = to_micros(timedelta(days=MAX_DELAY_DAYS))
        block_length = RADII_PER_BLOCK * radius
        self.judge = OutlierDetector(
            radius,
            rules.outlier_deviations,
            TOLERANCE,
            block_length,
            delay,
            most_state_rows,
        )
        self.busy = outputs.table("busy_readings", READING_SCHEMA, cluster_by=DAY_KEY)
        self.outliers = KeyedTable(
            outputs, self.name, READING_SCHEMA, ["obs_date", "line_id"]
        )

    def _block_at(self, time_micros: Column) -> Column:
        return floor_div(time_micros, self.judge.block_length)

    def accepts(self) -> Column:
        return is_valid_measurement() & is_on_time()

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        time_micros = epoch_micros("utc")
        margin = 2 * self.judge.radius
        blocks = explode(
            sequence(
                self._block_at(time_micros - margin),
                self._block_at(time_micros + margin),
            )
        ).alias("block")
        accepted_df = readings_df.filter(self.accepts())
        shard = pmod(xxhash64(*SERIES_KEY), N_SHARDS).alias("shard")
        sharded_df = accepted_df.select(
            shard,
            blocks,
            *SERIES_KEY,
            "file_date",
            "line_id",
            time_micros.alias("time"),
            "value",
        )
        events_df = apply_keyed_state(
            sharded_df, ["shard", "block"], self.judge, self.late_file_days
        )
        return dated(events_df.withColumn("utc", timestamp_from_micros("time"))).drop(
            "time"
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_type = col("event")
        changes_df = (
            batch_df.filter(event_type != PASSED_ON)
            .withColumn("removed", event_type == WITHDRAWN)
            .drop("event")
        )
        spilled_df = batch_df.filter(event_type == PASSED_ON)
        if spilled_df.count():
            if self.busy.last_tag() != batch_tag(batch_id):
                self.busy.append(spilled_df, batch_tag(batch_id))
            changes_df = self._busy_changes(spilled_df).unionByName(changes_df)
        self.outliers.apply(changes_df, batch_id)

    def _busy_changes(self, spilled_df: DataFrame) -> DataFrame:
        """Re-evaluate the spilled blocks that have new readings and return the differences from the stored outliers."""
        radius = self.rules.window_radius
        deviations = self.rules.outlier_deviations
        date_filter = build_date_filter_from(
            spilled_df,
            "obs_date",
            margin=math.ceil((RADII_PER_BLOCK + 4) * radius / timedelta(days=1)),
        )
        affected_blocks_df = stage(spilled_df.select(*BLOCK).distinct())
        readings_df = (
            self.busy.read()
            .filter(date_filter)
            .join(affected_blocks_df, BLOCK, "left_semi")
        )
        counts_df = readings_df.groupBy(*BLOCK, "obs_date").count()
        flagged_df = flag_window_outliers(
            readings_df,
            BLOCK,
            "utc",
            "value",
            counts_df,
            radius=radius,
            deviations=deviations,
        )
        outliers_df = flagged_df.filter(
            col("outlier") & (col("block") == self._block_at(epoch_micros("utc")))
        )
        stored_df = (
            self.outliers.read(date_filter)
            .join(affected_blocks_df, BLOCK, "left_semi")
            .withColumn("stored", lit(True))
        )
        return (
            outliers_df.join(stored_df, readings_df.columns, "full")
            .filter(col("outlier").isNull() | col("stored").isNull())
            .select(*readings_df.columns, col("outlier").isNull().alias("removed"))
        )

    def result(self) -> DataFrame:
        return self.outliers.read().drop("obs_date", "block")


@job
def stream_window_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_per_batch: int = DAYS_PER_BATCH,
    late_file_days: int = LATE_FILE_DAYS,
) -> DataFrame:
    """Maintain a table of outliers, retracting those that no longer qualify as more readings arrive.

    A file more than `late_file_days` older than one already read is dropped as late and reported.
    """
    return Outliers(Outputs(spark, out_dir), late_file_days=late_file_days).replay(
        data_dir, days_per_batch
    )
