"""Planar geometry on arrays of rings.

A ring is an array of `struct<x, y>`. Containment follows the even-odd rule and includes the boundary.
A point is represented as a ring with one vertex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    concat,
    flatten,
    greatest,
    least,
    lit,
    signum,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from terraloom.functions import ColumnOrName, as_column
from terraloom.functions.numbers import is_finite


def is_valid_coordinate(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Check that coordinates are strictly within world bounds, excluding the poles, the antimeridian, null and NaN."""
    longitude = as_column(longitude)
    latitude = as_column(latitude)
    return (latitude > -90) & (latitude < 90) & (longitude > -180) & (longitude < 180)


def clean_rings(rings: ColumnOrName) -> Column:
    """Remove non-finite vertices and drop any empty rings."""
    cleaned = transform(
        rings, lambda ring: F.filter(ring, lambda vertex: is_finite(vertex.x, vertex.y))
    )
    return F.filter(cleaned, lambda ring: size(ring) > 0)


def boxes_intersect(a: Column, b: Column) -> Column:
    return (
        (a.west <= b.east)
        & (b.west <= a.east)
        & (a.south <= b.north)
        & (b.south <= a.north)
    )


def extract_edges(rings: ColumnOrName, are_lines: Column | bool = False) -> Column:
    """Return the edges of cleaned rings as `struct<x1, y1, x2, y2>`, closing open rings unless `are_lines` is true.

    Edges are oriented upward (y1 <= y2), so adjacent polygons compute identical values for a shared boundary.
    """

    def make_edge(low: Column, high: Column) -> Column:
        return struct(
            low.x.alias("x1"), low.y.alias("y1"), high.x.alias("x2"), high.y.alias("y2")
        )

    def ring_to_edges(ring: Column) -> Column:
        end = F.slice(ring, when(lit(are_lines), -1).otherwise(1), 1)
        next_vertices = concat(F.slice(ring, 2, size(ring)), end)
        return zip_with(
            ring,
            next_vertices,
            lambda a, b: when(a.y <= b.y, make_edge(a, b)).otherwise(make_edge(b, a)),
        )

    return flatten(transform(rings, ring_to_edges))


def edges_bounding_box(edges: ColumnOrName) -> Column:
    """Return the bounding box as `struct<west, south, east, north>`, with null fields if there are no edges."""
    edges = as_column(edges)
    return struct(
        least(array_min(edges.x1), array_min(edges.x2)).alias("west"),
        array_min(edges.y1).alias("south"),
        greatest(array_max(edges.x1), array_max(edges.x2)).alias("east"),
        array_max(edges.y2).alias("north"),
    )


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if the point is left of the edge's line, -1 if right of it, or 0 if collinear."""
    return signum(
        (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)
    )


def edge_min_x(edge: Column) -> Column:
    return least(edge.x1, edge.x2)


def edge_max_x(edge: Column) -> Column:
    return greatest(edge.x1, edge.x2)


def count_ray_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Count the edges crossed by a ray cast east from the point. Return null if the point lies on an edge."""

    def accumulate_crossings(crossings: Column, edge: Column) -> Column:
        side = _orientation(edge, x, y)
        return (
            when((y < edge.y1) | (y > edge.y2), crossings)
            .when(
                (side == 0) & x.between(edge_min_x(edge), edge_max_x(edge)), lit(None)
            )
            .when((side > 0) & (y < edge.y2), crossings + 1)
            .otherwise(crossings)
        )

    return aggregate(edges, lit(0), accumulate_crossings)


def edges_intersect(a: Column, b: Column) -> Column:
    """Check whether two edges intersect, including at their endpoints."""

    def starts_before_end(edge: Column, other: Column) -> Column:
        return (edge.y1 <= other.y2) & (edge_min_x(edge) <= edge_max_x(other))

    def straddles(edge: Column, other: Column) -> Column:
        return (
            _orientation(other, edge.x1, edge.y1)
            * _orientation(other, edge.x2, edge.y2)
            <= 0
        )

    return (
        starts_before_end(a, b)
        & starts_before_end(b, a)
        & straddles(a, b)
        & straddles(b, a)
    )
