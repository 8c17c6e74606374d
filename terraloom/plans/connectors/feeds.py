"""Ingest plain-text time series feeds, where each version is published as a full snapshot."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count_if,
    get,
    lit,
    min_by,
    size,
    split,
    when,
)

from terraloom.functions.dates import timestamp_to_date, try_make_timestamp
from terraloom.functions.text import make_uid
from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.loading import RetentionPolicy, load_and_prune, filter_new_rows
from terraloom.sources.files import explode_lines, split_fields
from terraloom.sources.inputs import read_landed_files
from terraloom.sources.outputs import Outputs

LINE_FIELDS = {"year": "int", "month": "int", "day": "int", "value": "double"}
FEED_SCHEMA = "feed string, obs_date date, uid string, value double, file_name string"


def parse_feed_observations(files: DataFrame) -> DataFrame:
    """Parse files into (file_path, obs_date, value), keeping the first well-formed line per file and date."""
    data_lines = (
        explode_lines(files)
        .filter(~col("line").startswith("HDR"))
        .withColumn("line", btrim("line", lit(" \t")))
    )
    return (
        split_fields(data_lines, "[ \t]+", LINE_FIELDS)
        .withColumn(
            "obs_date", timestamp_to_date(try_make_timestamp("year", "month", "day"))
        )
        .filter((col("n_fields") == len(LINE_FIELDS)) & col("obs_date").isNotNull())
        .groupBy("file_path", "obs_date")
        .agg(min_by("value", "line_no").alias("value"))
    )


@job
def text_feed_connector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: str = "V4",
    run_date: date = DEFAULT_RUN_DATE,
    max_age_days: int = 150 * 365,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Load new dates from each feed's latest matching file, then apply the age and row limits per feed."""
    path_parts = split("file_path", "/")
    feed = get(path_parts, 1)
    file_name = get(path_parts, 2)
    files = read_landed_files(spark, data_dir, "feeds").filter(size(path_parts) == 3)
    is_match = file_name.endswith(".txt") & file_name.contains(version)
    latest_files = files.groupBy(feed.alias("feed")).agg(
        count_if(is_match).alias("n_matching"),
        F.max(when(is_match, col("file_path"))).alias("file_path"),
    )
    outputs = Outputs(spark, out_dir)
    outputs.warn(
        "unclear_feeds",
        latest_files.filter(col("n_matching") != 1),
        "feeds have no or several matching files",
    )

    observations = parse_feed_observations(
        files.join(latest_files, "file_path", "left_semi")
    ).withColumns(
        {"feed": feed, "file_name": file_name, "uid": make_uid(feed, "obs_date")}
    )
    table = outputs.table("text_feeds", FEED_SCHEMA)
    retention = RetentionPolicy(
        "obs_date", max_rows, run_date - timedelta(days=max_age_days), per=["feed"]
    )
    new_rows = filter_new_rows(observations, table, ["uid"])
    outputs.report("text_feeds", **asdict(load_and_prune(table, new_rows, retention)))
    return table.read()
