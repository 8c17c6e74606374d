"""Scanline rasterization of polygons.

Each polygon is encoded as runs of columns per pixel row, so the cost scales with its perimeter, not its area.
Matching a pixel then takes only an equi-join and a range check, with no geometry operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from terraloom.functions.geometry import extract_edges, clean_rings
from terraloom.functions.grids import Grid
from terraloom.functions.numbers import floor_div
from terraloom.operators.intervals import merge_intervals
from terraloom.scratch import stage

_BLOCK_COLUMNS = 64


def _clamp_index(index: Column, low: int, high: int) -> Column:
    return greatest(least(index, lit(high)), lit(low)).cast("int")


def rasterize_to_runs(
    polygons: DataFrame, key_col: str, grid: Grid, *, all_touched: bool
) -> DataFrame:
    """Rasterize each polygon into disjoint pixel runs (key_col, px_row, first_col, last_col).

    A pixel is included if its centre is inside the polygon or, with `all_touched`, if any part of it is.
    Boundaries count as inside.
    """
    # Start and end of the tested region within a pixel, as fractions of the pixel size.
    start_offset, end_offset = (0.0, 1.0) if all_touched else (0.5, 0.5)
    x1, y1, x2, y2, row = map(col, ("x1", "y1", "x2", "y2", "px_row"))
    top = grid.y(row + start_offset)
    middle = grid.y(row + 0.5)
    bottom = grid.y(row + end_offset)

    def interpolate_x(y: Column) -> Column:
        return x1 + try_divide((y - y1) * (x2 - x1), y2 - y1)

    def build_span(west: Column, east: Column) -> Column:
        return struct(west.alias("west"), east.alias("east"))

    def build_interior_spans(crossings: Column) -> Column:
        return array_compact(
            transform(
                crossings,
                lambda x, i: when(i % 2 == 1, build_span(get(crossings, i - 1), x)),
            )
        )

    row_bounds = (
        _clamp_index(floor(grid.row_at(y)) + margin, 0, grid.n_rows - 1)
        for y, margin in ((y2, -1), (y1, 1))
    )
    clipped_xs = when(y1 >= bottom, x1).otherwise(interpolate_x(bottom)), when(
        y2 <= top, x2
    ).otherwise(interpolate_x(top))
    spans = (
        polygons.select(key_col, inline_outer(extract_edges(clean_rings("rings"))))
        .filter(x1.isNotNull())
        .withColumn("px_row", explode(sequence(*row_bounds)))
        .filter((y1 <= top) & (y2 >= bottom))
        .groupBy(key_col, "px_row")
        .agg(
            sort_array(
                collect_list(
                    when((y1 <= middle) & (middle < y2), interpolate_x(middle))
                )
            ).alias("crossings"),
            collect_list(build_span(least(*clipped_xs), greatest(*clipped_xs))).alias(
                "outline"
            ),
        )
        .select(
            key_col,
            "px_row",
            inline(concat(build_interior_spans(col("crossings")), "outline")),
        )
    )
    # Division only finds the nearest column; comparing with the grid's own coordinates decides whether to include it.
    west_col = rint(grid.col_at("west") - end_offset)
    east_col = rint(grid.col_at("east") - start_offset)
    first_col = when(grid.x(west_col + end_offset) >= col("west"), west_col).otherwise(
        west_col + 1
    )
    last_col = when(grid.x(east_col + start_offset) <= col("east"), east_col).otherwise(
        east_col - 1
    )
    runs = spans.select(
        key_col,
        "px_row",
        _clamp_index(first_col, 0, grid.n_cols).alias("first_col"),
        _clamp_index(last_col, -1, grid.n_cols - 1).alias("last_col"),
    ).filter(col("first_col") <= col("last_col"))
    return merge_intervals(runs, [key_col, "px_row"], "first_col", "last_col", gap=1)


def join_runs(pixels: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join pixels to the runs from `rasterize_to_runs` that contain them.

    Use 'left_semi' to clip to the polygons, or 'left_anti' to mask them out.
    """
    block_ids = sequence(
        floor_div("first_col", _BLOCK_COLUMNS), floor_div("last_col", _BLOCK_COLUMNS)
    )
    # Stage after the explode so that the runs are only broadcast if their actual size allows it.
    runs_by_block = stage(
        runs.withColumnRenamed("px_row", "_run_row").withColumn(
            "_block", explode(block_ids)
        )
    )
    join_condition = (
        (col("px_row") == col("_run_row"))
        & (floor_div("px_col", _BLOCK_COLUMNS) == col("_block"))
        & col("px_col").between(col("first_col"), col("last_col"))
    )
    return pixels.join(runs_by_block, join_condition, how).drop(
        "_run_row", "_block", "first_col", "last_col"
    )
