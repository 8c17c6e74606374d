"""A single column type for points, lines, polygons and their multi-part variants.

A shape is `struct<type, parts>`, where `type` is the GeoJSON geometry type. A part is `struct<dimension, rings>`:
a point has one single-vertex ring, a line has one open ring, and a polygon has an exterior ring followed by its holes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    lit,
    size,
    struct,
    when,
)

from terraloom.functions import ColumnOrName, as_column, let
from terraloom.functions.numbers import is_finite

POINT, LINE, AREA = range(3)
# Single-part geometry type names, indexed by dimension.
SINGLE_TYPES = ("Point", "LineString", "Polygon")
MULTI = "Multi"
COLLECTION = "GeometryCollection"


def make_vertex(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def make_part(dimension: Column | int, rings: Column) -> Column:
    return struct(lit(dimension).alias("dimension"), rings.alias("rings"))


def single_type_name(dimension: Column) -> Column:
    return get(lit(list(SINGLE_TYPES)), dimension)


def dimension_of(type_name: Column) -> Column:
    """Return the dimension of a single- or multi-part geometry type, or null for any other type name."""
    return coalesce(
        *(
            when(type_name.isin(name, MULTI + name), dim)
            for dim, name in enumerate(SINGLE_TYPES)
        )
    )


def extract_vertices(parts: ColumnOrName) -> Column:
    """Return all vertices in order, including duplicates and closing vertices."""
    return flatten(flatten(as_column(parts).rings))


def make_validated_shape(type_name: Column, parts: Column) -> Column:
    """Build a shape from its parts. Return null if any part, ring or vertex is null or any coordinate is non-finite."""

    def build_if_valid(bound_parts: Column) -> Column:
        is_valid = forall(
            extract_vertices(bound_parts), lambda vertex: is_finite(vertex.x, vertex.y)
        )
        return when(
            is_valid, struct(type_name.alias("type"), bound_parts.alias("parts"))
        )

    return let(parts, build_if_valid)


def shape_from_parts(parts: ColumnOrName) -> Column:
    """Build a shape with the simplest geometry type that fits the parts: single-part, multi-part or collection."""
    parts = as_column(parts)
    base_type = single_type_name(get(parts, 0).dimension)
    is_uniform = size(array_distinct(parts.dimension)) == 1
    type_name = when(size(parts) == 1, base_type).when(
        is_uniform, concat(lit(MULTI), base_type)
    )
    return struct(type_name.otherwise(COLLECTION).alias("type"), parts.alias("parts"))
