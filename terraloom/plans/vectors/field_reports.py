"""Parse report dates and times from free text, or from separate fields in the reporter's local time zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, trim, when

from terraloom.functions.dates import (
    format_iso_timestamp,
    try_make_timestamp,
    zone_offset,
)
from terraloom.jobs import job
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.date_guessing import guess_dates
from terraloom.sources.inputs import read_input

PLAUSIBLE_YEARS = (1000, 2999)
# IANA names missing from Java's available zone IDs, mapped to available zones with the same offsets.
_UNLISTED_ZONES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "ROC": "Asia/Taipei",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
}


def resolve_time_zone(spark: SparkSession, tz_name: Column) -> Column:
    """Resolve an exact IANA name to a zone ID. Return null otherwise, even for offsets that Spark would accept."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone = when(
        tz_name.isin([zone for zone in zone_ids if not zone.startswith("SystemV/")]),
        tz_name,
    )
    for alias, equivalent_zone in _UNLISTED_ZONES.items():
        zone = zone.when(tz_name == alias, equivalent_zone)
    return zone


@job
def local_times_to_utc(
    spark: SparkSession, data_dir: str, *, default_year: int = 1990
) -> DataFrame:
    """Build each report's timestamp from its fields and time zone, and return it in UTC with the zone offset.

    Missing fields default to those of January 1, 00:00:00 in `default_year`, and a missing zone defaults to UTC.
    An unknown zone, out-of-range year or invalid timestamp yields nulls.
    """
    defaults = {
        "year": default_year,
        "month": 1,
        "day": 1,
        "hour": 0,
        "minute": 0,
        "second": 0,
    }
    parts = [
        coalesce(f"parts.{name}", lit(default)) for name, default in defaults.items()
    ]
    reports = with_columns_evaluated_once(
        read_input(spark, data_dir, "field_reports").filter(col("parts").isNotNull()),
        local=when(parts[0].between(*PLAUSIBLE_YEARS), try_make_timestamp(*parts)),
        zone=resolve_time_zone(spark, coalesce("tz_name", lit("UTC"))),
    )
    utc = col("local") - col("offset_seconds") * expr("INTERVAL 1 SECOND")
    with_offsets = with_columns_evaluated_once(
        reports, offset_seconds=zone_offset(col("local"), col("zone")).cast("int")
    )
    return with_offsets.select(
        "report_id", format_iso_timestamp(utc).alias("utc_text"), "offset_seconds"
    )


@job
def field_report_dates(
    spark: SparkSession, data_dir: str, *, southern: bool = False
) -> DataFrame:
    """Infer the date from each report's free text, along with its precision and whether it is ambiguous.

    Seasons refer to the northern hemisphere unless `southern` is set. Text without a year yields no date.
    """
    reports = read_input(spark, data_dir, "field_reports").filter(
        trim("date_text") != ""
    )
    return guess_dates(
        reports.select("report_id", "date_text"), "date_text", [], lit(southern)
    )
