"""Ingest the catalog of historical tsunamis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from terraloom.functions.dates import try_make_timestamp
from terraloom.functions.numbers import to_integer, to_number
from terraloom.jobs import job
from terraloom.sources.files import explode_lines, split_fields
from terraloom.sources.inputs import read_landed_files
from terraloom.sources.outputs import Outputs

# Read month through second as strings: empty values get a default, but unparseable values must not.
EVENT_FIELDS = {
    "event_id": "bigint",
    "year": "int",
    "month": "string",
    "day": "string",
    "hour": "string",
    "minute": "string",
    "second": "string",
    "country": "string",
    "max_height": "double",
}


def tsunami_events(files: DataFrame) -> DataFrame:
    """Parse one row per event line. `event_time` is a string because many tools can't represent timestamps this old."""

    def default_to_one(part: str) -> Column:
        return coalesce(part, lit("1"))

    integer_parts = (
        to_integer(default_to_one(part)) for part in ("month", "day", "hour", "minute")
    )
    event_time = try_make_timestamp(
        "year", *integer_parts, to_number(default_to_one("second")).try_cast("int")
    )
    event_lines = explode_lines(files).filter(
        (col("line_no") > 1) & (col("line") != "")
    )
    return split_fields(event_lines, "\t", EVENT_FIELDS).select(
        "file_path",
        "line_no",
        "event_id",
        event_time.cast("string").alias("event_time"),
        "country",
        "max_height",
    )


@job
def tsunami_event_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tsunami catalog, allowing ragged rows. Missing timestamp parts other than the year default to 1."""
    outputs = Outputs(spark, out_dir)
    events = outputs.save(
        "tsunami_events", tsunami_events(read_landed_files(spark, data_dir, "tsunami"))
    )
    outputs.warn(
        "undated_tsunamis",
        events.filter(col("event_time").isNull()),
        "events have no usable time",
    )
    return events
