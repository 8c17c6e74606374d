"""Resample and reproject rasters onto other grids."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, when

from terraloom.functions.grids import COMMON_GRID, Grid, mask_nodata
from terraloom.functions.numbers import floor_div, is_finite
from terraloom.functions.projections import (
    ANTARCTIC,
    ARCTIC,
    WGS84_RADIUS,
    Geographic,
    Mollweide,
    Projection,
)
from terraloom.jobs import job
from terraloom.operators.columns import (
    with_columns_evaluated_once,
    ensure_min_parallelism,
)
from terraloom.operators.loading import upsert
from terraloom.operators.resample import (
    Resampling,
    merge_samples,
    pixels_as_tiles,
    regrid_nearest,
    sample_tiles,
)
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs

BAND_KEY = ["layer", "band"]


def _centred_grid(height: float) -> Grid:
    """Return a grid with the shape of COMMON_GRID and the given height in map units, centred on the origin."""
    cell_size = height / COMMON_GRID.n_rows
    return Grid(
        -cell_size * COMMON_GRID.n_cols / 2,
        height / 2,
        cell_size,
        COMMON_GRID.n_rows,
        COMMON_GRID.n_cols,
    )


# Projection and default grid per CRS. Each grid covers the globe, or a polar cap to about 45 degrees latitude.
SOURCE_MAPS: dict[str, tuple[Projection, Grid]] = {
    "ESRI:54009": (Mollweide(), _centred_grid(2 * math.sqrt(2) * WGS84_RADIUS)),
    "EPSG:3411": (ARCTIC, _centred_grid(10_000_000.0)),
    "EPSG:3412": (ANTARCTIC, _centred_grid(10_000_000.0)),
    "EPSG:4326": (Geographic(), COMMON_GRID),
}
# Tile coordinates are in metres, so tiles can't use a geographic CRS.
TILE_MAPS = ("ESRI:54009", "EPSG:3411", "EPSG:3412")


def _read_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raster_pixels").select(
        *BAND_KEY, "px_row", "px_col", mask_nodata().alias("value")
    )


@job
def raster_regrid_nearest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    degrees: float = 0.1,
) -> DataFrame:
    """Write all rasters on a global grid of the given cell size, using nearest-neighbour resampling."""
    resampled = regrid_nearest(
        _read_pixels(spark, data_dir), COMMON_GRID, Grid.world(degrees)
    )
    return Outputs(spark, out_dir).save(
        "resampled_grids", resampled.select(*BAND_KEY, "out_row", "out_col", "value")
    )


def _tile_validation_error(known_crs: Sequence[str]) -> Column:
    """Return the reason a tile can't be georeferenced, or null for a valid tile."""
    has_grid = (
        is_finite("origin_x", "origin_y", "cell_size")
        & (F.col("cell_size") > 0)
        & (F.col("width") > 0)
    )
    has_known_crs = F.col("crs").isin(*known_crs)
    return (
        when(has_known_crs & has_grid, None)
        .when(has_known_crs, "no position or size")
        .otherwise("unknown projection")
    )


def unplaced_pixels(tiles: DataFrame, known_crs: Sequence[str]) -> DataFrame:
    """Summarize pixels that can't be georeferenced as (layer, crs, reason, n_pixels, first_tile_id)."""

    def count_out_of_bounds(projection: Projection) -> Column:
        def is_out_of_bounds(_: Column, index: Column) -> Column:
            row = F.col("top_row") + floor_div(index, F.col("width"))
            col = F.col("left_col") + index % F.col("width")
            size = F.col("cell_size")
            return ~projection.shows(
                F.col("origin_x") + size * (col + 0.5),
                F.col("origin_y") - size * (row + 0.5),
            )

        return F.size(F.filter("pixels", is_out_of_bounds))

    n_unplaced = when(
        _tile_validation_error(known_crs).isNotNull(), array_size("pixels")
    )
    for crs in known_crs:
        n_unplaced = n_unplaced.when(
            F.col("crs") == crs, count_out_of_bounds(SOURCE_MAPS[crs][0])
        )
    return (
        with_columns_evaluated_once(
            tiles,
            reason=coalesce(
                _tile_validation_error(known_crs), lit("beyond the map's rim")
            ),
            n_unplaced=n_unplaced,
        )
        .filter(F.col("n_unplaced") > 0)
        .groupBy("layer", "crs", "reason")
        .agg(
            F.sum("n_unplaced").alias("n_pixels"),
            F.min("tile_id").alias("first_tile_id"),
        )
    )


@job
def raster_projection_warp(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resampling: Resampling = "nearest",
    degrees: float = COMMON_GRID.cell,
    pixels_crs: (
        Literal["ESRI:54009", "EPSG:3411", "EPSG:3412", "EPSG:4326"] | None
    ) = None,
    pixels_grid: Grid | None = None,
) -> DataFrame:
    """Warp projected tiles onto the global longitude-latitude grid so they can be stacked.

    Each covered cell of a layer gets the valid pixel from the latest tile and records that `tile_id`. Grids are
    upserted by layer, and pixels that can't be georeferenced are reported with the reason.
    If `pixels_crs` is set, the bands of the pixel table are warped instead. Its row and column indices then refer
    to `pixels_grid`, or to the default grid for that CRS if none is given.
    """
    if pixels_crs:
        table_name = "warped_bands"
        key_cols = BAND_KEY
        known_crs = [pixels_crs]
        tiles = pixels_as_tiles(
            _read_pixels(spark, data_dir),
            BAND_KEY,
            pixels_grid or SOURCE_MAPS[pixels_crs][1],
        )
        tiles = tiles.withColumn("crs", lit(pixels_crs))
    else:
        table_name = "warped_grids"
        key_cols = ["layer"]
        known_crs = TILE_MAPS
        tiles = read_input(spark, data_dir, "projected_tiles").withColumns(
            {"top_row": lit(0), "left_col": lit(0)}
        )
    outputs = Outputs(spark, out_dir)
    outputs.warn(
        "unplaced_pixels",
        unplaced_pixels(tiles, known_crs),
        "groups of pixels have no place on the world grid",
    )
    valid_tiles = tiles.filter(
        _tile_validation_error(known_crs).isNull() & (F.size("pixels") > 0)
    )
    target_grid = Grid.world(degrees)
    crs_in_use = [
        crs for (crs,) in valid_tiles.select("crs").distinct().collect()
    ] or known_crs[:1]
    samples = (
        sample_tiles(
            ensure_min_parallelism(valid_tiles.filter(F.col("crs") == crs)),
            SOURCE_MAPS[crs][0],
            target_grid,
            resampling,
        )
        for crs in crs_in_use
    )
    merged = merge_samples(
        reduce(DataFrame.union, samples), key_cols, resampling, maps=["crs"]
    )
    warped = merged.withColumnsRenamed({"out_row": "px_row", "out_col": "px_col"})
    table = outputs.table(table_name, warped.schema, split_by=["layer"])
    upsert(table, stage(warped) if table.exists() else warped, ["layer"])
    return table.read()
