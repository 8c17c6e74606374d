"""Clean and deduplicate raw statistics service records to one value per edition, indicator, country and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from terraloom.functions.numbers import is_finite
from terraloom.sources.inputs import read_input

INDICATOR_KEY = ["edition_id", "indicator"]
COUNTRY_KEY = ["edition_id", "iso3"]
SERIES_KEY = [*COUNTRY_KEY, "indicator"]


def parse_four_digit_year() -> Column:
    """Parse `date_text` as a four-digit year, returning null for other formats such as quarters and timestamps."""
    return when(col("date_text").rlike(r"^\d{4}\z"), col("date_text").try_cast("int"))


def country_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return (edition_id, indicator, iso3, country, obs_year, value) for yearly records with an exact country match.

    The source contains duplicate and revised values, and the maximum takes precedence. Jobs that pivot on year
    or indicator take the maximum during the pivot; the others deduplicate with `max_value_per_year`.
    """
    return (
        records.filter(is_finite("value"))
        .select(
            *INDICATOR_KEY,
            col("country.value").alias("country"),
            parse_four_digit_year().alias("obs_year"),
            "value"
        )
        .filter(col("obs_year").isNotNull())
        .join(countries.select("iso3", col("name").alias("country")), "country")
    )


def read_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_records(
        read_input(spark, data_dir, "indicator_records"),
        read_input(spark, data_dir, "countries"),
    )


def max_value_per_year(records: DataFrame) -> DataFrame:
    """Deduplicate `country_records` output to the maximum `value` per (edition_id, indicator, iso3, obs_year)."""
    return records.groupBy(*INDICATOR_KEY, "iso3", "obs_year").agg(
        F.max("value").alias("value")
    )
