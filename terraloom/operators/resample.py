"""Resampling and reprojection of pixels and tiles between grids."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    rint,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from terraloom.functions.grids import Grid, mask_nodata
from terraloom.functions.numbers import floor_div
from terraloom.functions.projections import Bounds, Projection
from terraloom.operators.columns import with_columns_evaluated_once

Resampling = Literal["nearest", "bilinear"]
OUT_CELL_KEY = ["out_row", "out_col"]


def _explode_range(first: Column, last: Column) -> Column:
    return explode(when(first <= last, sequence(first, last)))


def regrid_nearest(pixels: DataFrame, source: Grid, target: Grid) -> DataFrame:
    """Map each pixel to the (out_row, out_col) of every target cell whose centre it contains, without a shuffle.

    The grids must share their north-west corner. Integer arithmetic prevents rounding errors from placing a
    centre on the wrong side of a pixel edge.
    """
    if (source.west, source.north) != (target.west, target.north):
        raise ValueError("The grids start at different corners; use `warp` for them.")
    ratio = Fraction(str(source.cell)) / Fraction(str(target.cell))

    def get_first_target_index(edge: Column) -> Column:
        return -floor_div(
            ratio.denominator - 2 * ratio.numerator * edge, 2 * ratio.denominator
        ).cast("int")

    for source_index, target_index in (("px_row", "out_row"), ("px_col", "out_col")):
        edge = F.col(source_index).cast("bigint")
        pixels = pixels.withColumn(
            target_index,
            _explode_range(
                get_first_target_index(edge), get_first_target_index(edge + 1) - 1
            ),
        )
    return pixels


def _pixel_at(row: Column, col: Column) -> tuple[Column, Column]:
    """Return whether the tile contains the pixel at (row, col), relative to its origin, and its value if valid."""
    row = row - F.col("top_row")
    col = col - F.col("left_col")
    flat_index = row * F.col("width") + col
    in_bounds = (
        (row >= 0) & col.between(0, F.col("width") - 1) & (flat_index < size("pixels"))
    )
    return in_bounds, when(
        in_bounds, mask_nodata(get("pixels", flat_index.try_cast("int")))
    )


def _corner(steps: tuple[int, int]) -> Column:
    """Return the bilinear `weight` and `value` of one of the four pixels around a cell centre, or null if invalid."""
    positions = [F.col("_row_at") - 0.5, F.col("_col_at") - 0.5]
    row, col = (floor(position) + step for position, step in zip(positions, steps))
    weight = (1 - F.abs(positions[0] - row)) * (1 - F.abs(positions[1] - col))
    value = _pixel_at(row, col)[1]
    return when(value.isNotNull(), struct(weight.alias("weight"), value.alias("value")))


def sample_tiles(
    tiles: DataFrame, projection: Projection, target: Grid, resampling: Resampling
) -> DataFrame:
    """Return a `_sample` row for each tile and each global grid cell (out_row, out_col) that it contributes to.

    A tile has row-major `pixels`, a `width` and a `nodata` value. Its first pixel is offset from (origin_x, origin_y)
    by `top_row` rows and `left_col` columns of `cell_size`. Only cells around the tile's footprint are evaluated, and
    the projection is solved once per output row, so the cost scales with the pixel count and no join is needed.
    """
    origin_x, origin_y, cell_size = map(F.col, ("origin_x", "origin_y", "cell_size"))
    margin = 0.5 if resampling == "bilinear" else 0.0
    top = F.col("top_row") - margin
    left = F.col("left_col") - margin
    bottom = top + ceil(size("pixels") / F.col("width")) + 2 * margin
    right = left + F.col("width") + 2 * margin
    bbox = Bounds(
        origin_x + cell_size * left,
        origin_y - cell_size * bottom,
        origin_x + cell_size * right,
        origin_y - cell_size * top,
    )
    bbox_cols = {f"_{side}": edge for side, edge in bbox._asdict().items()}
    footprint = projection.footprint(Bounds(*map(F.col, bbox_cols)))
    n_global_cols = round(360 / target.cell)
    tile_extents = with_columns_evaluated_once(
        with_columns_evaluated_once(tiles, **bbox_cols),
        _first_row=greatest(floor(target.row_at(footprint.north)), lit(0)),
        _last_row=least(floor(target.row_at(footprint.south)), lit(target.n_rows - 1)),
        _first_col=floor(target.col_at(footprint.west)),
        _last_col=floor(target.col_at(least(footprint.east, footprint.west + 360))),
    )
    scanlines = tile_extents.withColumn(
        "out_row", _explode_range(F.col("_first_row"), F.col("_last_row"))
    )
    cells = (
        with_columns_evaluated_once(
            scanlines, _parallel=projection.parallel(target.y(F.col("out_row") + 0.5))
        )
        .withColumn("_col", _explode_range(F.col("_first_col"), F.col("_last_col")))
        .filter(F.col("_col") - F.col("_first_col") < n_global_cols)
        .withColumns(
            {
                "out_row": F.col("out_row").cast("int"),
                "out_col": pmod("_col", n_global_cols).cast("int"),
            }
        )
        .filter(F.col("out_col") < target.n_cols)
    )
    centre = projection.along(F.col("_parallel"), target.x(F.col("out_col") + 0.5))
    projected = with_columns_evaluated_once(
        cells,
        _row_at=(origin_y - centre.y) / cell_size,
        _col_at=(centre.x - origin_x) / cell_size,
    )

    is_covered, value = _pixel_at(floor("_row_at"), floor("_col_at"))
    sample = {"covered": is_covered, "value": value}
    if resampling == "bilinear":
        # Tiles aligned to a millionth of a pixel are treated as part of the same source grid.
        grid_offsets = (
            pmod(rint(origin / cell_size * 1e6), 1e6) for origin in (origin_x, origin_y)
        )
        sample |= {
            "lattice": array(cell_size, *grid_offsets),
            "corners": array(*map(_corner, product(range(2), repeat=2))),
        }
    metadata_cols = [name for name in tiles.columns if name != "pixels"]
    return projected.select(
        *metadata_cols,
        *OUT_CELL_KEY,
        struct(*(field.alias(name) for name, field in sample.items())).alias("_sample"),
    ).filter(F.col("_sample.covered") | lit(resampling == "bilinear"))


def merge_samples(
    samples: DataFrame,
    band_cols: Sequence[str],
    resampling: Resampling,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Merge samples into (band_cols, out_row, out_col, value, tile_id) for each cell whose centre falls on a pixel.

    'nearest' uses that pixel's value; where tiles overlap, it uses the valid value with the highest `tile_id`.
    'bilinear' interpolates the four surrounding pixels in that tile's source grid, across tile boundaries. Each of
    the four is first resolved by the same rule, so no pixel is blended with its replacement, and nulls are excluded.
    Both return null if no pixel at the centre is valid. The `maps` columns identify the source projection.
    """
    cell_key = [*band_cols, *OUT_CELL_KEY]
    sample = F.col("_sample")

    def get_latest_valid(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), F.col("tile_id")))

    def merge_by_key(
        df: DataFrame,
        key_cols: Sequence[str],
        is_covered: Column,
        centre_value: Column,
        value: Column,
    ) -> DataFrame:
        latest_tile_id = F.max(when(centre_value.isNotNull(), F.col("tile_id")))
        aggs = when(latest_tile_id.isNotNull(), value).alias(
            "value"
        ), latest_tile_id.alias("tile_id")
        return (
            df.groupBy(*key_cols)
            .agg(*aggs, bool_or(is_covered).alias("_covered"))
            .filter("_covered")
            .drop("_covered")
        )

    if resampling == "nearest":
        return merge_by_key(
            samples,
            cell_key,
            sample.covered,
            sample.value,
            get_latest_valid(sample.value),
        )
    corners = [
        (
            get_latest_valid(sample.corners[i].weight),
            get_latest_valid(sample.corners[i].value),
        )
        for i in range(4)
    ]
    weighted_sum = sum(zeroifnull(weight * value) for weight, value in corners)
    interpolated = try_divide(
        weighted_sum, sum(zeroifnull(weight) for weight, _ in corners)
    )
    by_grid = merge_by_key(
        samples,
        [*cell_key, *maps, "_sample.lattice"],
        sample.covered,
        sample.value,
        interpolated,
    )
    return merge_by_key(
        by_grid, cell_key, lit(True), F.col("value"), get_latest_valid(F.col("value"))
    )


def pixels_as_tiles(
    pixels: DataFrame, band_cols: Sequence[str], source: Grid
) -> DataFrame:
    """Convert each (band_cols, px_row, px_col, value) row to a single-pixel tile."""
    constants = {
        "tile_id": 0,
        "origin_x": source.west,
        "origin_y": source.north,
        "cell_size": source.cell,
        "width": 1,
    }
    return pixels.select(
        *band_cols,
        *(lit(constant).alias(name) for name, constant in constants.items()),
        F.col("px_row").alias("top_row"),
        F.col("px_col").alias("left_col"),
        lit(None).cast("double").alias("nodata"),
        array("value").alias("pixels"),
    )


def warp(
    pixels: DataFrame,
    band_cols: Sequence[str],
    source: Grid,
    projection: Projection,
    target: Grid,
    resampling: Resampling = "nearest",
) -> DataFrame:
    """Resample (band_cols, px_row, px_col, value) from a projected grid to a global grid. See `merge_samples`."""
    samples = sample_tiles(
        pixels_as_tiles(pixels, band_cols, source), projection, target, resampling
    )
    return merge_samples(samples, band_cols, resampling).drop("tile_id")
