"""Jobs for flood, fire and news stories, whose date formats vary by source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, coalesce, col, lit, trim

from terraloom.functions.dates import (
    epoch_millis,
    format_iso_timestamp,
    parse_iso_date_prefix,
    parse_short_english_date,
    parse_timestamp,
)
from terraloom.functions.geometry import is_valid_coordinate
from terraloom.functions.projections import web_mercator
from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.date_guessing import guess_dates
from terraloom.sources.inputs import read_vector_layer
from terraloom.sources.outputs import Outputs


@job
def recent_story_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kind: str = "flood",
    run_date: date = DEFAULT_RUN_DATE,
    n_years: int = 3,
) -> DataFrame:
    """Select stories of the given `kind` from the last `n_years` years and project them to Web Mercator."""
    date_text = trim("props.date_text")
    x, y = web_mercator("longitude", "latitude")
    stories = read_vector_layer(spark, data_dir, "story").filter(
        (col("props.kind") == kind) & is_valid_coordinate("longitude", "latitude")
    )
    points = (
        with_columns_evaluated_once(
            stories,
            story_date=coalesce(
                parse_iso_date_prefix(date_text), parse_short_english_date(date_text)
            ),
        )
        .filter(col("story_date") > add_months(lit(run_date), -12 * n_years))
        .select(
            "feature_id", "story_date", x.alias("mercator_x"), y.alias("mercator_y")
        )
    )
    outputs = Outputs(spark, out_dir)
    table = outputs.table("recent_stories")
    outputs.report("recent_stories", selected=table.replace(points))
    return table.read()


@job
def story_date_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each story's date to a UTC string and epoch milliseconds. Unsupported formats yield null."""
    stories = with_columns_evaluated_once(
        read_vector_layer(spark, data_dir, "story"),
        instant=parse_timestamp("props.date_text"),
    )
    return stories.select(
        "feature_id",
        format_iso_timestamp("instant").alias("utc_text"),
        epoch_millis("instant").alias("epoch_ms"),
    )


@job
def free_text_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a date and its confidence for each story whose date text matches no supported format.

    The day/month order of ambiguous dates such as 3/4/2015 is inferred from unambiguous stories of the same kind.
    """
    stories = read_vector_layer(spark, data_dir, "story").select(
        "feature_id", "latitude", "props.kind", "props.date_text"
    )
    parsed = with_columns_evaluated_once(
        stories.filter(trim("date_text") != ""), instant=parse_timestamp("date_text")
    )
    inferred = guess_dates(
        parsed.filter(col("instant").isNull()),
        "date_text",
        ["kind"],
        southern=col("latitude") < 0,
    )
    return inferred.drop("latitude", "kind", "instant")
