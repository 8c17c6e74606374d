"""Build raster mosaics and overview pyramids for publishing."""

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
)

from terraloom.functions.grids import COMMON_GRID, Grid, mask_nodata
from terraloom.functions.numbers import floor_div
from terraloom.jobs import job
from terraloom.operators.loading import upsert
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs

MOSAIC_SCHEMA = (
    "layer string, px_row int, px_col int, value double, tile_id bigint, n_tiles bigint"
)
PYRAMID_SCHEMA = "layer string, band int, level int, out_row int, out_col int, value double, n_valid bigint"


def merge_tiles(tiles: DataFrame, grid: Grid = COMMON_GRID) -> DataFrame:
    """Return one row per layer and covered cell, using the valid pixel with the greatest (file_name, tile_id).

    Pixels outside the grid are dropped. Overlapping tiles are partially aggregated map-side before the shuffle.
    """
    index = F.col("place").cast("bigint")
    row = F.col("top_row") + floor_div(index, F.col("width"))
    col = F.col("left_col") + index % F.col("width")
    candidate = when(
        F.col("value").isNotNull(), struct("file_name", "tile_id", "value")
    )
    return (
        tiles.filter(F.col("width") > 0)
        .select("*", posexplode("pixels").alias("place", "value"))
        .filter(row.between(0, grid.n_rows - 1) & col.between(0, grid.n_cols - 1))
        .withColumn("value", mask_nodata())
        .groupBy(
            "layer", row.cast("int").alias("px_row"), col.cast("int").alias("px_col")
        )
        .agg(F.max(candidate).alias("winner"), count("*").alias("n_tiles"))
        .select(
            "layer", "px_row", "px_col", "winner.value", "winner.tile_id", "n_tiles"
        )
    )


@job
def raster_mosaic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each layer's overlapping tiles into a mosaic, replacing any stored mosaic for that layer."""
    tiles = read_input(spark, data_dir, "raster_tiles")
    mosaics = Outputs(spark, out_dir).table(
        "mosaics", MOSAIC_SCHEMA, split_by=["layer"]
    )
    upsert(mosaics, merge_tiles(tiles), ["layer"])
    return mosaics.read().join(tiles.select("layer").distinct(), "layer", "left_semi")


def downsample_by_mode(cells: DataFrame) -> DataFrame:
    """Build the next overview level from the mode of each 2x2 block, breaking ties by the smallest value."""
    index_cols = ("out_row", "out_col")

    def child_value(*offsets: int) -> Column:
        row_matches, col_matches = (
            pmod(name, 2) == offset for name, offset in zip(index_cols, offsets)
        )
        return F.max(when(row_matches & col_matches, F.col("value")))

    def mode_sort_key(value: Column) -> Column:
        frequency = reduce(
            add, (value.eqNullSafe(other).cast("int") for other in child_values)
        )
        return when(
            value.isNotNull(), struct((-frequency).alias("rank"), value.alias("value"))
        )

    child_values = [child_value(*offsets) for offsets in product(range(2), repeat=2)]
    parent_indices = (shiftright(name, 1).alias(name) for name in index_cols)
    return cells.groupBy(
        "layer", "band", (F.col("level") + 1).alias("level"), *parent_indices
    ).agg(
        least(*map(mode_sort_key, child_values)).value.alias("value"),
        F.sum("n_valid").alias("n_valid"),
    )


@job
def raster_overview_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n_levels: int = 6
) -> DataFrame:
    """Build and upsert the overview levels of every raster band, partitioned by layer and level.

    Resampling uses the mode, not the mean, to preserve categorical values. `n_valid` counts a cell's valid pixels.
    """
    pixels = read_input(spark, data_dir, "raster_pixels")
    base_columns = {
        "level": lit(0),
        "value": mask_nodata(),
        "n_valid": mask_nodata().isNotNull().cast("int"),
    }
    cells = pixels.withColumns(base_columns).withColumnsRenamed(
        {"px_row": "out_row", "px_col": "out_col"}
    )
    levels = [cells := stage(downsample_by_mode(cells)) for _ in range(n_levels)]
    pyramids = Outputs(spark, out_dir).table(
        "pyramids", PYRAMID_SCHEMA, split_by=["layer", "level"]
    )
    upsert(pyramids, overviews := reduce(DataFrame.union, levels), ["layer", "level"])
    return overviews
