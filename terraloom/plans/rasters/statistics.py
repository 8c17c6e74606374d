"""Raster statistics for quality checks before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    posexplode,
    when,
    zeroifnull,
)

from terraloom.functions.grids import mask_implausible
from terraloom.functions.numbers import is_finite
from terraloom.jobs import job
from terraloom.operators.quantiles import exact_quantiles, value_counts
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input

BAND_KEY = ["layer", "band"]


@job
def raster_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's pixel counts and the minimum, mean, exact median and maximum of its valid values."""
    pixels = read_input(spark, data_dir, "raster_pixels").withColumn(
        "value", mask_implausible()
    )
    histogram = stage(value_counts(pixels, BAND_KEY))
    n_valid = F.sum(when(col("value").isNotNull(), col("n")))
    totals = histogram.groupBy(*BAND_KEY).agg(
        F.sum("n").alias("n_pixels"),
        zeroifnull(n_valid).alias("n_valid"),
        (F.sum(col("value") * col("n")) / n_valid).alias("mean_value"),
    )
    minimum, median, maximum = (col("quantiles")[i] for i in range(3))
    return totals.join(
        exact_quantiles(histogram, BAND_KEY, parts=2), BAND_KEY, "left"
    ).select(
        *BAND_KEY,
        "n_pixels",
        "n_valid",
        minimum.alias("min_value"),
        "mean_value",
        median.alias("median_value"),
        maximum.alias("max_value"),
    )


@job
def raster_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pixels per band and distinct value to help detect undeclared nodata values."""
    pixels = read_input(spark, data_dir, "raster_pixels").filter(is_finite("value"))
    return value_counts(pixels, BAND_KEY).withColumnRenamed("n", "n_pixels")


@job
def approx_raster_deciles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each layer's deciles across all its bands in one pass, with a relative rank error of 1 / accuracy."""
    deciles = percentile_approx(
        "value", [decile / 10 for decile in range(1, 10)], accuracy
    )
    return (
        read_input(spark, data_dir, "raster_pixels")
        .filter(mask_implausible().isNotNull())
        .groupBy("layer")
        .agg(count("*").alias("n_valid"), deciles.alias("deciles"))
        .select(
            "layer", "n_valid", posexplode("deciles").alias("position", "approx_value")
        )
        .select(
            "layer", (col("position") + 1).alias("decile"), "n_valid", "approx_value"
        )
    )
