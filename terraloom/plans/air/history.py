"""History tables for readings and stations. Deduplication keeps the first record received for each observation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    lit,
    posexplode,
    replace,
    zeroifnull,
)

from terraloom.functions import ColumnOrName
from terraloom.functions.dates import (
    epoch_millis,
    parse_iso_millis,
    format_iso_timestamp,
)
from terraloom.functions.numbers import finite_or_null, is_finite
from terraloom.functions.text import make_uid
from terraloom.jobs import job
from terraloom.operators.loading import insert_new, build_date_filter_from, upsert
from terraloom.plans.air.readings import (
    ARRIVAL_ORDER,
    DAY_KEY,
    OBSERVATION_KEY,
    STATION_KEY,
    dated,
    filter_valid_coordinates,
    read_readings,
)
from terraloom.scratch import stage
from terraloom.sources.files import (
    FILE_METADATA_COLUMNS,
    parse_json_documents,
    unreadable,
)
from terraloom.sources.inputs import SCHEMAS, read_landed_files
from terraloom.sources.outputs import Outputs
from terraloom.sources.tables import Table

HISTORY_SCHEMA = """
    unique_id string, utc timestamp_ntz, value double, parameter string, location string, city string,
    country string, unit string, latitude double, longitude double, obs_date date"""
BACKFILL_SCHEMA = f"{SCHEMAS['air_readings']}, obs_date date"
STATION_SCHEMA = "unique_id string, location string, city string, country string, latitude double, longitude double"
LATEST_SCHEMA = """
    location string, city string, country string, parameter string, utc timestamp_ntz, value double,
    unit string, latitude double, longitude double, obs_date date"""
PAGE_SCHEMA = """
    struct<results: array<struct<
        location: string, city: string, country: string,
        coordinates: struct<latitude: double, longitude: double>,
        measurements: array<struct<parameter: string, value: double, lastUpdated: string, unit: string>>>>>"""
PAGE_SORT_COLUMNS = ["modified_at", "file_path", "result_no", "entry_no"]


def _unique_id(*parts: ColumnOrName) -> Column:
    """Build a unique ID, escaping apostrophes as '&#8217' to match the published IDs."""
    return replace(make_uid(*parts), lit("'"), lit("&#8217"))


def clean_for_storage(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a timestamp and valid coordinates, replacing non-finite values with null."""
    return (
        dated(filter_valid_coordinates(readings_df))
        .filter(col("utc").isNotNull())
        .withColumn("value", finite_or_null("value"))
    )


def history_table(outputs: Outputs) -> Table:
    return outputs.indexed_table(
        "air_history", HISTORY_SCHEMA, ["unique_id"], "obs_date"
    )


def load_history(readings_df: DataFrame, target_table: Table) -> int:
    """Insert observations not already in `target_table` and return the number of rows inserted."""
    unique_id = _unique_id(
        *STATION_KEY, "parameter", format_iso_timestamp("utc", millis=True)
    )
    observations_df = clean_for_storage(readings_df).withColumn("unique_id", unique_id)
    id_parts = [*STATION_KEY, "parameter", epoch_millis("utc")]
    return insert_new(
        target_table,
        observations_df,
        ["unique_id"],
        ARRIVAL_ORDER,
        day="obs_date",
        key_parts=id_parts,
    )


@job
def air_history_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load readings with valid coordinates into the history table, skipping duplicate observations."""
    outputs = Outputs(spark, out_dir)
    target_table = history_table(outputs)
    outputs.report(
        "air_history", new=load_history(read_readings(spark, data_dir), target_table)
    )
    return target_table.read().drop("obs_date")


@job
def air_station_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each new station using the first valid coordinates received for it."""
    coord_cols = ["latitude", "longitude"]
    # Hash-aggregate to one row per station, position and file first, so only those few rows need sorting.
    positions_df = (
        filter_valid_coordinates(read_readings(spark, data_dir))
        .groupBy(*STATION_KEY, *coord_cols, "file_date")
        .agg(F.min("line_id").alias("line_id"))
        .withColumns(
            {
                "unique_id": _unique_id(*STATION_KEY),
                **{name: bround(name, 6) for name in coord_cols},
            }
        )
    )
    outputs = Outputs(spark, out_dir)
    stations_table = outputs.table("air_stations", STATION_SCHEMA)
    outputs.report(
        "air_stations",
        new=insert_new(stations_table, positions_df, ["unique_id"], ARRIVAL_ORDER),
    )
    return stations_table.read()


@job
def air_backfill_tally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_file: date | None = None,
    last_file: date | None = None,
) -> DataFrame:
    """Backfill a history table from a range of daily files and report row counts for each file loaded so far.

    The counts are derived from the source file recorded with each observation. The job is therefore idempotent:
    a run interrupted at any point can be retried, or resumed with later files, with the same result.
    """
    readings_df = read_readings(spark, data_dir)
    if first_file:
        readings_df = readings_df.filter(col("file_date") >= lit(first_file))
    if last_file:
        readings_df = readings_df.filter(col("file_date") <= lit(last_file))
    outputs = Outputs(spark, out_dir)
    backfill_table = outputs.indexed_table(
        "air_backfill", BACKFILL_SCHEMA, OBSERVATION_KEY, "obs_date"
    )
    insert_new(
        backfill_table,
        clean_for_storage(readings_df),
        OBSERVATION_KEY,
        ARRIVAL_ORDER,
        day="obs_date",
    )

    n_accepted = count_if(col("utc").isNotNull() & is_finite("latitude", "longitude"))
    file_counts_df = readings_df.groupBy("file_date").agg(
        count("*").alias("n_rows"), n_accepted.alias("n_accepted")
    )
    files_table = outputs.table("air_backfill_files", file_counts_df.schema)
    upsert(files_table, file_counts_df, ["file_date"])

    n_new = zeroifnull("count")
    load_stats_df = stage(
        files_table.read()
        .join(backfill_table.read().groupBy("file_date").count(), "file_date", "left")
        .select(
            "file_date",
            "n_rows",
            (col("n_rows") - col("n_accepted")).alias("n_rejected"),
            n_new.alias("n_new"),
            (col("n_accepted") - n_new).alias("n_known"),
            # An unpartitioned window is safe here: there is only one row per calendar day.
            (F.sum(n_new).over(Window.orderBy("file_date")) - n_new).alias(
                "n_previous"
            ),
        )
    )
    outputs.export_json("air_backfill_tally", load_stats_df)
    return load_stats_df


def parse_page_measurements(pages_df: DataFrame) -> DataFrame:
    """Flatten the results array in `content` into measurements with a timestamp and finite coordinates."""
    return (
        pages_df.select(
            *FILE_METADATA_COLUMNS, posexplode("content").alias("result_no", "result")
        )
        .select(
            *FILE_METADATA_COLUMNS,
            "result_no",
            "result.*",
            posexplode("result.measurements").alias("entry_no", "entry"),
        )
        .select(
            *FILE_METADATA_COLUMNS,
            "result_no",
            "entry_no",
            *STATION_KEY,
            "coordinates.*",
            "entry.*",
        )
        .withColumn("utc", parse_iso_millis("lastUpdated"))
        .filter(col("utc").isNotNull() & is_finite("latitude", "longitude"))
        .fillna("", subset=[*STATION_KEY, "parameter"])
    )


@job
def air_latest_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert measurements from the latest-reading pages that are not yet in the daily dumps."""
    outputs = Outputs(spark, out_dir)
    pages_df = parse_json_documents(
        read_landed_files(spark, data_dir, "latest"), PAGE_SCHEMA
    )
    pages_df = pages_df.withColumn("content", col("content.results"))
    outputs.warn(
        "unreadable_pages",
        unreadable(pages_df),
        "latest-reading pages could not be read",
    )

    candidates_df = stage(dated(parse_page_measurements(pages_df)))
    # Semi-join against the small candidate set first to avoid shuffling the dumps.
    dumps_df = clean_for_storage(read_readings(spark, data_dir)).filter(
        build_date_filter_from(candidates_df, "obs_date")
    )
    existing_keys_df = (
        dumps_df.join(candidates_df, OBSERVATION_KEY, "left_semi")
        .select(*OBSERVATION_KEY)
        .distinct()
    )
    latest_table = outputs.table("air_latest", LATEST_SCHEMA, cluster_by=DAY_KEY)
    unmatched_df = candidates_df.join(existing_keys_df, OBSERVATION_KEY, "left_anti")
    outputs.report(
        "air_latest",
        new=insert_new(
            latest_table,
            unmatched_df,
            OBSERVATION_KEY,
            PAGE_SORT_COLUMNS,
            day="obs_date",
        ),
    )
    return latest_table.read().drop("obs_date")
