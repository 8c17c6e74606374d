"""Exact fractional pixel coverage of polygons.

Within each pixel row, a polygon is split into slabs at the y coordinates of its vertices. The edges in a slab,
paired from west to east, bound trapezoids. Only pixels crossed by a trapezoid's sides need an area calculation;
the interior pixels form a single run. The cost therefore scales with the perimeter rather than the area.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_union,
    ceil,
    coalesce,
    collect_list,
    concat,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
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
from terraloom.functions.numbers import round_half_even
from terraloom.functions.shapes import make_vertex
from terraloom.operators.columns import with_columns_evaluated_once, spread

# Snap vertices within this distance (in pixels) to the pixel boundary, so rounding errors don't create false overlaps.
_SNAP_TOLERANCE = 1e-9


def _snap_to_integer(position: Column) -> Column:
    return when(
        F.abs(position - rint(position)) < _SNAP_TOLERANCE, round_half_even(position)
    ).otherwise(position)


def _clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def _cell_range(start: Column, end: Column, n_cells: int) -> Column:
    """Return the cell indices in [start, end), clipped to the grid."""
    start, end = (_clamp(bound, 0, n_cells).cast("int") for bound in (start, end))
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def _edges_by_row(polygons: DataFrame, key_cols: list[str], grid: Grid) -> DataFrame:
    """Return (*key_cols, px_row, edge, cuts) per edge and pixel row, in pixels. `cuts` holds the slab boundaries."""

    def to_pixel_coords(ring: Column) -> Column:
        return transform(
            ring,
            lambda point: make_vertex(
                _snap_to_integer(grid.col_at(point.x)),
                _snap_to_integer(grid.row_at(point.y)),
            ),
        )

    def with_cuts(segment: Column) -> Column:
        first, last = (
            array_position("levels", _clamp(y, row, row + 1)).cast("int")
            for y in (segment.y1, segment.y2)
        )
        return struct(
            segment.alias("edge"),
            F.slice("levels", first, last - first + 1).alias("cuts"),
        )

    edge, row = F.col("edge"), F.col("px_row")
    edges = (
        polygons.select(
            *key_cols,
            explode_outer(
                extract_edges(transform(clean_rings("rings"), to_pixel_coords))
            ).alias("edge")
        )
        .filter(edge.y1 < edge.y2)
        .withColumn(
            "px_row", explode(_cell_range(floor(edge.y1), ceil(edge.y2), grid.n_rows))
        )
    )
    row_edges = (
        spread(edges, *key_cols, row)
        .groupBy(*key_cols, row)
        .agg(collect_list("edge").alias("edges"))
    )
    y_coords = transform(
        concat("edges.y1", "edges.y2"), lambda y: _clamp(y, row, row + 1)
    )
    levels_df = with_columns_evaluated_once(
        row_edges, levels=sort_array(array_distinct(y_coords))
    )
    return levels_df.select(*key_cols, row, inline(transform("edges", with_cuts)))


def _decompose_into_trapezoids(
    polygons: DataFrame, key_cols: list[str], grid: Grid
) -> DataFrame:
    """Return trapezoids as (*key_cols, px_row, height, west, east) in pixels. Sides span `low` to `high` in x."""
    edge, top, bottom = map(F.col, ("edge", "top", "bottom"))
    x_coords = [
        edge.x1 + (edge.x2 - edge.x1) * try_divide(y - edge.y1, edge.y2 - edge.y1)
        for y in (top, bottom)
    ]
    side = struct(
        sum(x_coords).alias("order"),
        least(*x_coords).alias("low"),
        greatest(*x_coords).alias("high"),
    )
    return (
        _edges_by_row(polygons, key_cols, grid)
        .select("*", posexplode("cuts").alias("cut_no", "top"))
        .withColumn("bottom", get("cuts", F.col("cut_no") + 1))
        .filter(bottom > top)
        .groupBy(*key_cols, "px_row", top, (bottom - top).alias("height"))
        .agg(sort_array(collect_list(side)).alias("sides"))
        .select("*", posexplode("sides").alias("side_no", "west"))
        .filter(F.col("side_no") % 2 == 0)
        .select(
            *key_cols,
            "px_row",
            "height",
            "west",
            get("sides", F.col("side_no") + 1).alias("east")
        )
    )


def _fraction_west_of(side: Column, px_col: Column) -> Column:
    """Return the fraction of a slab's area within a pixel column that lies west of `side`."""
    low, high = side.low - px_col, side.high - px_col
    x_min = _clamp(low, 0, 1)
    x_max = _clamp(high, 0, 1)
    east_extent = greatest(high - greatest(low, lit(1)), lit(0))
    return coalesce(
        try_divide((x_max - x_min) * (x_max + x_min) / 2 + east_extent, high - low),
        x_min,
    )


def compute_coverage_runs(
    polygons: DataFrame, key_cols: list[str], grid: Grid
) -> DataFrame:
    """Return pixel coverage as (*key_cols, px_row, first_col, last_col, fraction) runs.

    A polygon's coverage of a pixel is the sum of `fraction` over the runs containing that pixel. `key_cols` must
    uniquely identify a polygon. The interior follows the even-odd rule, regardless of winding order, and fractions
    are exact unless edges cross each other. Pixels that only touch the polygon are excluded.
    """
    west, east = F.col("west"), F.col("east")

    def make_run(
        first_col: Column, last_col: Column, slab_fraction: Column | int
    ) -> Column:
        fraction = F.col("height") * slab_fraction
        return struct(
            first_col.alias("first_col"),
            last_col.alias("last_col"),
            fraction.alias("fraction"),
        )

    boundary_cols = array_union(
        *(
            _cell_range(floor(side.low), ceil(side.high), grid.n_cols)
            for side in (west, east)
        )
    )
    boundary_runs = transform(
        boundary_cols,
        lambda col: make_run(
            col, col, _fraction_west_of(east, col) - _fraction_west_of(west, col)
        ),
    )
    start, end = (
        _clamp(bound, 0, grid.n_cols).cast("int")
        for bound in (ceil(west.high), floor(east.low))
    )
    exploded_runs = inline(array_append(boundary_runs, make_run(start, end - 1, 1)))
    runs = _decompose_into_trapezoids(polygons, key_cols, grid).select(
        *key_cols, "px_row", exploded_runs
    )
    return runs.filter(
        (F.col("first_col") <= F.col("last_col"))
        & (F.col("fraction") > _SNAP_TOLERANCE**2)
    )
