"""Spatial joins implemented as equi-joins on grid cells.

Each shape is assigned a power-of-four cell size based on its extent and edge count, so continents and city
blocks can share a table without data-specific tuning. The other side of the join is replicated once per cell
size in use. Spark estimates the size of a join input before it is exploded, so shapes split into cells are
either staged first or joined with a forced shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from terraloom.functions import ColumnOrName, as_column
from terraloom.functions.geometry import (
    boxes_intersect,
    edge_max_x,
    edges_bounding_box,
    extract_edges,
    edges_intersect,
    count_ray_crossings,
    clean_rings,
    edge_min_x,
)
from terraloom.functions.shapes import AREA, LINE
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.scratch import stage

CELL_KEY = ["_cell_size", "_cell_x", "_cell_y"]
_OUTLINE_COLUMNS = ["_edges", "_box", "_corners", "_dimension"]
_MIN_CELL_SIZE = 4.0**-8
_MAX_CELLS_ACROSS = 128
_EDGES_PER_PIECE = 32


def points_in_polygons(
    points_df: DataFrame,
    x_col: str,
    y_col: str,
    polygons_df: DataFrame,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point once to each polygon (column `rings`) that contains it, boundary included.

    `on` lists additional equi-join keys. A point is tested only against the edges in its own cell, so
    interior cells need no edge tests, even if the polygon has thousands of edges.
    """
    return _points_in_outlines(
        points_df, x_col, y_col, _build_outlines(polygons_df), on
    )


def join_intersecting_shapes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of intersecting left and right shapes. Each input has `rings` and key columns.

    Two shapes intersect if their edges touch or if a ring of one lies entirely inside the other, which is checked
    using one vertex of that ring. Rows are polygons unless a `dimension` column marks them as points or lines,
    which enclose no area. A multi-part shape has one row per part, all with the same key.
    """
    key_cols = [
        name
        for name in left_df.columns + right_df.columns
        if name not in ("rings", "dimension")
    ]
    left_df, right_df = _build_outlines(left_df), _build_outlines(right_df)

    def join_contained(inner_df: DataFrame, outer_df: DataFrame) -> DataFrame:
        vertices_df = inner_df.withColumn("_corner", explode("_corners")).drop(
            *_OUTLINE_COLUMNS
        )
        polygons_df = outer_df.filter(col("_dimension") == AREA)
        return _points_in_outlines(
            vertices_df, "_corner.x", "_corner.y", polygons_df
        ).select(*key_cols)

    return (
        _join_intersecting_pieces(left_df, right_df)
        .select(*key_cols)
        .union(join_contained(left_df, right_df))
        .union(join_contained(right_df, left_df))
        .distinct()
    )


def _build_outlines(shapes_df: DataFrame) -> DataFrame:
    """Stage the non-empty shapes with their `_edges`, bounding `_box` and `_corners` (one vertex per ring)."""
    dimension = col("dimension") if "dimension" in shapes_df.columns else lit(AREA)
    first_vertices = transform("_rings", lambda ring: ring[0])
    return stage(
        with_columns_evaluated_once(shapes_df, _rings=clean_rings("rings"))
        .filter(size("_rings") > 0)
        .withColumns(
            {
                "_edges": extract_edges("_rings", dimension == LINE),
                "_corners": first_vertices,
                "_dimension": dimension,
            }
        )
        .withColumn("_box", edges_bounding_box("_edges"))
        .drop("rings", "_rings", "dimension")
    )


def _cell_size(bbox: Column, cells_across: Column | int = 1) -> Column:
    target_size = (
        greatest(bbox.east - bbox.west, bbox.north - bbox.south) / cells_across
    )
    return F.pow(lit(4.0), ceil(log(4.0, greatest(target_size, lit(_MIN_CELL_SIZE)))))


def _cell_index(coordinate: ColumnOrName) -> Column:
    return floor(as_column(coordinate) / col("_cell_size"))


def _explode_cell_range(low: Column, high: Column) -> Column:
    return explode(sequence(_cell_index(low), _cell_index(high)))


def _polygon_cells(sized_df: DataFrame) -> DataFrame:
    """Return one row per polygon and grid cell, with the columns needed for eastward ray casting.

    The cell's `_edges` are tested individually. Edges further east form chains, and a ray crosses a chain an odd
    number of times if and only if it passes between the chain's endpoints. It is therefore enough to count the
    endpoints at or below the ray: those found in `_ends_near`, plus the `_ends_below` count from below the cell.
    """
    bbox = col("_box")
    cell_x = col("_cell_x")
    cell_y = col("_cell_y")

    def overlaps_grid_column(edge: Column) -> Column:
        return cell_x.between(
            _cell_index(edge_min_x(edge)), _cell_index(edge_max_x(edge))
        )

    def get_chain_end_y(edge: Column) -> Column:
        return when(_cell_index(edge.x1) > cell_x, edge.y1).when(
            _cell_index(edge.x2) > cell_x, edge.y2
        )

    edges_below = F.filter(
        "_edges",
        lambda edge: (_cell_index(edge.y2) < cell_y)
        & get_chain_end_y(edge).isNotNull(),
    )
    cell_edges = F.filter(
        "_edges",
        lambda edge: cell_y.between(_cell_index(edge.y1), _cell_index(edge.y2)),
    )
    return (
        sized_df.withColumn("_cell_x", _explode_cell_range(bbox.west, bbox.east))
        .withColumn("_edges", F.filter("_edges", overlaps_grid_column))
        .withColumn("_cell_y", _explode_cell_range(bbox.south, bbox.north))
        .withColumns({"_ends_below": size(edges_below), "_edges": cell_edges})
        .withColumn("_ends_near", array_compact(transform("_edges", get_chain_end_y)))
    )


def _points_in_outlines(
    points_df: DataFrame,
    x_col: str,
    y_col: str,
    outlines_df: DataFrame,
    on: Sequence[str] = (),
) -> DataFrame:
    bbox = col("_box")
    px = col(x_col)
    py = col(y_col)
    cells_across = least(sqrt(size("_edges")) / 2, lit(_MAX_CELLS_ACROSS))
    sized_df = outlines_df.withColumn("_cell_size", _cell_size(bbox, cells_across))
    n_endpoints = col("_ends_below") + size(
        F.filter("_ends_near", lambda end_y: end_y <= py)
    )
    crossings = count_ray_crossings(col("_edges"), px, py) + n_endpoints
    in_bbox = px.between(bbox.west, bbox.east) & py.between(bbox.south, bbox.north)
    return (
        points_df.withColumn(
            "_cell_size", explode(sized_df.agg(collect_set("_cell_size")).scalar())
        )
        .withColumns({"_cell_x": _cell_index(px), "_cell_y": _cell_index(py)})
        .join(stage(_polygon_cells(sized_df).drop("_corners")), [*CELL_KEY, *on])
        .filter(in_bbox & coalesce(crossings % 2 == 1, lit(True)))
        .drop(*CELL_KEY, *_OUTLINE_COLUMNS, "_ends_below", "_ends_near")
    )


def _split_outlines(outlines_df: DataFrame, output_col: str) -> DataFrame:
    """Split outlines into pieces of consecutive edges, as structs of `edges`, `box` and `cell_size`."""
    starts = sequence(lit(1), size("_edges"), lit(_EDGES_PER_PIECE))
    edge_slices = transform(
        starts, lambda start: F.slice("_edges", start, _EDGES_PER_PIECE)
    )
    bbox = col("_box")
    piece = struct(
        col("_run").alias("edges"),
        bbox.alias("box"),
        _cell_size(bbox).alias("cell_size"),
    )
    exploded_df = outlines_df.withColumn("_run", explode_outer(edge_slices)).drop(
        *_OUTLINE_COLUMNS
    )
    return (
        with_columns_evaluated_once(exploded_df, _box=edges_bounding_box("_run"))
        .withColumn(output_col, piece)
        .drop("_run", "_box")
    )


def _join_intersecting_pieces(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row per pair of intersecting outline pieces.

    Pairs are compared on the larger piece's grid, in the cell with the south-west corner of their bounding box overlap.
    """

    def explode_to_cells(
        pieces_df: DataFrame, piece: Column, other_df: DataFrame, other_piece: Column
    ) -> DataFrame:
        cell_sizes = array_union(
            other_df.agg(collect_set(other_piece.cell_size)).scalar(),
            array(piece.cell_size),
        )
        return (
            pieces_df.withColumn("_cell_size", explode(cell_sizes))
            .filter(col("_cell_size") >= piece.cell_size)
            .withColumn("_cell_x", _explode_cell_range(piece.box.west, piece.box.east))
            .withColumn(
                "_cell_y", _explode_cell_range(piece.box.south, piece.box.north)
            )
        )

    a, b = col("_a"), col("_b")
    left_df = _split_outlines(left_df, "_a")
    right_df = _split_outlines(right_df, "_b")
    return (
        explode_to_cells(left_df, a, right_df, b)
        .join(explode_to_cells(right_df, b, left_df, a).hint("shuffle_merge"), CELL_KEY)
        .filter(
            (col("_cell_size") == greatest(a.cell_size, b.cell_size))
            & boxes_intersect(a.box, b.box)
            & (col("_cell_x") == _cell_index(greatest(a.box.west, b.box.west)))
            & (col("_cell_y") == _cell_index(greatest(a.box.south, b.box.south)))
            & exists(
                a.edges,
                lambda edge_a: exists(
                    b.edges, lambda edge_b: edges_intersect(edge_a, edge_b)
                ),
            )
        )
    )
