"""Aggregate raster data to country-level statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from terraloom.functions.grids import COMMON_GRID, mask_implausible
from terraloom.jobs import job
from terraloom.operators.coverage import compute_coverage_runs
from terraloom.operators.rasterize import join_runs
from terraloom.sources.inputs import read_input, read_vector_layer
from terraloom.sources.outputs import Outputs

MEASURED_LAYERS = ("temperature", "sea_ice", "wind", "sea_level")


@job
def country_area_weighted_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layers: Sequence[str] = MEASURED_LAYERS
) -> DataFrame:
    """Average each raster band per country, weighting pixels by their area within the country's districts.

    Pixel area decreases toward the poles. Border pixels are weighted by their exact coverage fraction, so splitting
    a district does not affect the result. `covered_km2` is the area of the country covered by valid pixels.
    """
    districts = (
        read_vector_layer(spark, data_dir, "district")
        .select("feature_id", "props.iso3", "rings")
        .dropna()
    )
    runs = (
        compute_coverage_runs(districts, ["feature_id", "iso3"], COMMON_GRID)
        .groupBy("iso3", "px_row", "first_col", "last_col")
        .agg((F.sum("fraction") * COMMON_GRID.cell_area_km2("px_row")).alias("km2"))
    )
    pixels = read_input(spark, data_dir, "raster_pixels").filter(
        col("layer").isin(*layers)
    )
    total_area = F.sum("km2")
    weighted_sum = F.sum(col("km2") * col("value"))
    means = (
        join_runs(pixels.filter(mask_implausible().isNotNull()), runs)
        .groupBy("iso3", "layer", "band")
        .agg(
            total_area.alias("covered_km2"),
            (weighted_sum / total_area).alias("weighted_mean"),
        )
    )
    return Outputs(spark, out_dir).save("national_means", means)
