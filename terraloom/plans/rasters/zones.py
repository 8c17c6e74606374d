"""Zonal statistics, masking and clipping of rasters by district and study area."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, zeroifnull

from terraloom.functions.geometry import (
    boxes_intersect,
    edges_bounding_box,
    extract_edges,
    clean_rings,
)
from terraloom.functions.grids import COMMON_GRID, mask_nodata
from terraloom.jobs import job
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.quantiles import exact_quantiles, value_counts
from terraloom.operators.rasterize import join_runs, rasterize_to_runs
from terraloom.scratch import stage
from terraloom.sources.inputs import read_raster_layer, read_vector_layer
from terraloom.sources.outputs import Outputs


@job
def zonal_deciles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layer: str = "wind",
    band: int = 1,
) -> DataFrame:
    """Write each district with the minimum, deciles and maximum of all pixels it touches."""
    districts = read_vector_layer(spark, data_dir, "district").selectExpr(
        "feature_id", "props.name AS district", "rings"
    )
    pixels = read_raster_layer(spark, data_dir, layer).filter(
        (col("band") == band) & mask_nodata().isNotNull()
    )
    district_pixels = join_runs(
        pixels,
        stage(
            rasterize_to_runs(districts, "feature_id", COMMON_GRID, all_touched=True)
        ),
    )
    deciles = exact_quantiles(
        value_counts(district_pixels, ["feature_id"]), ["feature_id"], parts=10
    )
    district_stats = districts.join(deciles, "feature_id", "left").select(
        *districts.columns,
        zeroifnull("n_values").alias("n_pixels"),
        col("quantiles").alias("deciles"),
    )
    return (
        Outputs(spark, out_dir).save("district_deciles", district_stats).drop("rings")
    )


@job
def raster_land_mask(
    spark: SparkSession, data_dir: str, *, layer: str = "temperature"
) -> DataFrame:
    """Mask out land, keeping only pixels whose centre is outside every district."""
    land_runs = stage(
        rasterize_to_runs(
            read_vector_layer(spark, data_dir, "district"),
            "feature_id",
            COMMON_GRID,
            all_touched=False,
        )
    )
    pixels = read_raster_layer(spark, data_dir, layer).select(
        "band", "px_row", "px_col", mask_nodata().alias("value")
    )
    return join_runs(pixels, land_runs, "left_anti")


@job
def study_area_package(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    west: float = 0.0,
    south: float = 0.0,
    east: float = 180.0,
    north: float = 180.0,
    land_class: int = 4,
) -> DataFrame:
    """Write a study area's pixels of one land-cover class and the districts whose bounding boxes intersect it.

    Returns a manifest of the pixels and districts written.
    """
    grid = COMMON_GRID

    def centre_index_range(start: float, end: float) -> tuple[int, int]:
        return math.ceil(start / grid.cell - 0.5), math.floor(end / grid.cell - 0.5)

    pixels = read_raster_layer(spark, data_dir, "land_cover").filter(
        (col("band") == 1)
        & (col("value") == land_class)
        & col("px_row").between(
            *centre_index_range(grid.north - north, grid.north - south)
        )
        & col("px_col").between(*centre_index_range(west - grid.west, east - grid.west))
    )
    bounds = {"west": west, "south": south, "east": east, "north": north}
    study_bbox = struct(*(lit(bound).alias(name) for name, bound in bounds.items()))
    districts_with_bbox = with_columns_evaluated_once(
        read_vector_layer(spark, data_dir, "district"),
        box=edges_bounding_box(extract_edges(clean_rings("rings"))),
    )
    outputs = Outputs(spark, out_dir)
    pixels = outputs.save("study_area_pixels", pixels)
    districts = outputs.save(
        "study_area_districts",
        districts_with_bbox.filter(boxes_intersect(col("box"), study_bbox)).drop("box"),
    )
    return pixels.selectExpr("'pixel' AS item_kind", "px_row", "px_col").unionByName(
        districts.selectExpr("'district' AS item_kind", "feature_id"),
        allowMissingColumns=True,
    )
