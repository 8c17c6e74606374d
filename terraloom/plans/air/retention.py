"""Retention jobs for recent readings, with a row limit per parameter. The first run backfills from the dumps."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.loading import (
    RetentionPolicy,
    compute_daily_digests,
    prefilter_by_keys,
    load_and_prune,
    filter_new_rows,
    build_date_filter_from,
)
from terraloom.plans.air.readings import (
    DAY_KEY,
    DELIVERY_COLUMNS,
    SERIES_KEY,
    dated,
    read_readings,
    deduplicate_readings,
)
from terraloom.scratch import stage
from terraloom.sources.outputs import Outputs
from terraloom.sources.tables import Table

RECENT_SCHEMA = """
    line_id bigint, parameter string, location string, utc timestamp_ntz, value double, file_date date,
    obs_date date"""


def _select_new_readings(
    readings: DataFrame, is_candidate: Column, target_table: Table
) -> DataFrame:
    """Return candidate readings missing from the target table.

    Duplicates of readings in earlier dumps are excluded, even if the originals have since been pruned.
    """
    join_key = [*SERIES_KEY, "utc"]
    candidate_keys = stage(readings.filter(is_candidate).select(*join_key).distinct())
    matching_readings = stage(
        skew_safe_join(
            prefilter_by_keys(readings.select(*DELIVERY_COLUMNS), candidate_keys),
            candidate_keys,
            join_key,
            "left_semi",
        )
    )
    return filter_new_rows(
        dated(deduplicate_readings(matching_readings).filter(is_candidate)),
        target_table,
        join_key,
    )


@job
def air_history_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    max_age_days: int = 45,
    max_rows: int = 10_000,
) -> DataFrame:
    """Delete readings older than `max_age_days`, then keep the latest `max_rows` per parameter.

    The same write ingests readings from dumps that are new or have grown since the last run.
    """
    readings = read_readings(spark, data_dir)
    dump_digests = stage(compute_daily_digests(readings, "file_date", "line_id"))
    outputs = Outputs(spark, out_dir)
    target_table = outputs.table("air_recent", RECENT_SCHEMA, split_by=DAY_KEY)
    digest_table = outputs.table("air_recent_dumps", dump_digests.schema)
    changed_dumps = dump_digests.subtract(digest_table.read())
    new_rows = None
    if not target_table.exists():
        target_table.append(dated(deduplicate_readings(readings)))
    elif not changed_dumps.isEmpty():
        new_rows = _select_new_readings(
            readings, build_date_filter_from(changed_dumps, "file_date"), target_table
        )
    cutoff_date = run_date - timedelta(days=max_age_days)
    retention = RetentionPolicy(
        "utc", max_rows, cutoff_date, ties=["line_id"], per=["parameter"]
    )
    outputs.report(
        "air_recent", **asdict(load_and_prune(target_table, new_rows, retention))
    )
    digest_table.replace(dump_digests)
    return target_table.read().drop("file_date", "obs_date")


@job
def air_make_room(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_rows: int = 10_000,
) -> DataFrame:
    """Load the latest dump, evicting the oldest stored readings to stay within `max_rows` per parameter.

    Earlier dumps that are unprocessed or have grown are also ingested, but without retention priority.
    """
    readings = read_readings(spark, data_dir)
    dump_digests = stage(compute_daily_digests(readings, "file_date", "line_id"))
    is_latest_dump = col("file_date") == lit(
        dump_digests.agg(F.max("file_date")).first()[0]
    )
    outputs = Outputs(spark, out_dir)
    target_table = outputs.table("air_limited", RECENT_SCHEMA, split_by=DAY_KEY)
    digest_table = outputs.table("air_limited_dumps", dump_digests.schema)
    is_candidate = is_latest_dump
    if target_table.exists():
        is_candidate |= build_date_filter_from(
            dump_digests.subtract(digest_table.read()), "file_date"
        )
    else:
        target_table.append(
            dated(deduplicate_readings(readings.filter(~is_latest_dump)))
        )
    new_rows = _select_new_readings(readings, is_candidate, target_table)
    retention = RetentionPolicy(
        "utc", max_rows, ties=["line_id"], per=["parameter"], preferred=is_latest_dump
    )
    outputs.report(
        "air_limited", **asdict(load_and_prune(target_table, new_rows, retention))
    )
    digest_table.replace(dump_digests)
    return target_table.read().select(
        "line_id", "parameter", "location", "utc", is_latest_dump.alias("is_new")
    )
