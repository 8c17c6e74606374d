"""Load vector layers delivered as a single large GeoJSON file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, flatten, size, transform

from terraloom.functions.shapes import POINT, extract_vertices
from terraloom.sources.feature_collections import (
    FEATURE_KEY,
    SYNTAX,
    parse_features,
    split_collections,
)
from terraloom.sources.files import read_file_pieces
from terraloom.sources.outputs import Outputs


def load_feature_collection(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    *,
    properties: str | None = None
) -> DataFrame:
    """Load a GeoJSON feature collection of any size, or a directory of them, into the `features` table.

    Each row has `file_path`, the zero-based index `feature_no`, `id`, `shape` and `properties`. Properties remain a
    JSON string unless a schema is provided, such as 'name string, amount double'. Unreadable features and files
    are reported, and the remaining features keep their original indices.
    """
    split_result = split_collections(read_file_pieces(spark, path, SYNTAX.anchor))
    outputs = Outputs(spark, out_dir)
    outputs.warn(
        "unreadable_collections",
        split_result.faulty,
        "files are no whole feature collection",
    )
    output_cols = [*FEATURE_KEY, "id", "shape", "properties"]
    error_cols = [*FEATURE_KEY, "problem", "text"]
    return outputs.save_sound(
        "features",
        parse_features(split_result.features, properties),
        output_cols,
        error_cols,
    )


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten features with typed properties into top-level columns for map renderers and array libraries.

    `coordinates` holds the interleaved x and y of every vertex, and `ring_sizes` the vertex count per ring or line.
    """
    parts = col("shape.parts")
    rings = flatten(F.filter(parts, lambda part: part.dimension != POINT).rings)
    return features.select(
        "feature_no",
        "properties.*",
        col("shape.type").alias("geometry_type"),
        flatten(
            transform(extract_vertices(parts), lambda vertex: array(vertex.x, vertex.y))
        ).alias("coordinates"),
        transform(rings, lambda ring: size(ring)).alias("ring_sizes"),
    )
