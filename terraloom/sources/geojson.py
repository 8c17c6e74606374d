"""Convert between GeoJSON features and rings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from terraloom.functions.geometry import clean_rings
from terraloom.operators.columns import with_columns_evaluated_once

# Nesting depth depends on the geometry type, so coordinates stay JSON strings until the type is known.
FEATURE_SCHEMA = "geometry struct<type: string, coordinates: string>"


def read_features(features: DataFrame) -> DataFrame:
    """Parse the points and polygons in `ParsedCollections.features` into (file_path, feature_no, geometry_type, rings).

    A point becomes a single ring with one vertex. Other geometry types are filtered out without renumbering features.
    """

    def to_vertex(position: Column) -> Column:
        return struct(get(position, 0).alias("x"), get(position, 1).alias("y"))

    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    nested_json = when(
        geometry_type == "Point", concat(lit("[["), coordinates, lit("]]"))
    ).otherwise(coordinates)
    rings = transform(
        from_json(nested_json, "array<array<array<double>>>"),
        lambda ring: transform(ring, to_vertex),
    )
    return (
        with_columns_evaluated_once(
            features, geometry=from_json("text", FEATURE_SCHEMA).geometry
        )
        .filter(geometry_type.isin("Point", "Polygon"))
        .select(
            "file_path",
            col("feature_no").cast("int"),
            geometry_type.alias("geometry_type"),
            rings.alias("rings"),
        )
    )


def to_polygon_features(
    df: DataFrame, id_column: str, property_columns: Sequence[str]
) -> DataFrame:
    """Convert rows with `rings` to GeoJSON Polygon features, ready to write as JSON Lines."""
    positions = transform(
        clean_rings("rings"),
        lambda ring: transform(ring, lambda vertex: array(vertex.x, vertex.y)),
    )
    polygon = struct(lit("Polygon").alias("type"), positions.alias("coordinates"))
    return df.select(
        lit("Feature").alias("type"),
        col(id_column).alias("id"),
        when(size(positions) > 0, polygon).alias("geometry"),
        struct(*property_columns).alias("properties"),
    )
