"""Parse GeoJSON FeatureCollections of any file size, with support for all geometry types."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    get,
    lit,
    max_by,
    posexplode,
    repeat,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from terraloom.functions import let
from terraloom.functions.json_text import parse_json_strict
from terraloom.functions.shapes import (
    COLLECTION,
    MULTI,
    make_validated_shape,
    dimension_of,
    make_part,
    make_vertex,
)
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.joins import skew_safe_join
from terraloom.scratch import stage
from terraloom.sources.files import decoded, parse_json_documents
from terraloom.sources.scanning import JsonSyntax
from terraloom.sources.splitting import MAX_RECORD_BYTES, split_files

# Features are at depth 2: in an array inside the top-level FeatureCollection object.
SYNTAX = JsonSyntax(record_depth=2)
FEATURE_KEY = ["file_path", "feature_no"]
NOT_A_COLLECTION_ERROR = "not a feature collection"
# Nesting depth depends on the geometry type, so coordinates stay JSON strings until the type is known.
_SIMPLE_GEOMETRY_FIELDS = "type: string, coordinates: string"
_GEOMETRY_SCHEMA = f"struct<{_SIMPLE_GEOMETRY_FIELDS}, geometries: array<struct<{_SIMPLE_GEOMETRY_FIELDS}>>>"


@dataclass(frozen=True)
class ParsedCollections:
    """`features` holds the JSON `text` per file_path and 0-based feature_no. `faulty` holds (file_path, problem)."""

    features: DataFrame
    faulty: DataFrame


def parse_collections(files: DataFrame) -> ParsedCollections:
    """Parse FeatureCollections from landed files, one row per file. A malformed file yields no features."""
    documents = parse_json_documents(files, "struct<features: array<string>>")
    features = col("content.features")
    feature_rows = documents.select(
        "file_path", posexplode(features).alias("feature_no", "text")
    )
    return ParsedCollections(
        feature_rows.withColumn("feature_no", col("feature_no").cast("bigint")),
        documents.filter(features.isNull()).select(
            "file_path", lit(NOT_A_COLLECTION_ERROR).alias("problem")
        ),
    )


def _locate_feature_arrays(outline: DataFrame) -> DataFrame:
    """Return the segment numbers `before` and `after` each file's features array, and the file's `problem`, if any."""
    text, segment_no, depth, delimiter = col("data").cast("string"), *map(
        col, ("segment_no", "depth", "border")
    )
    is_features_start = (
        (depth == 1) & (delimiter == "[") & text.rlike(r'\A\s*"features"\s*:\s*\z')
    )
    is_outer_whitespace = ~text.rlike(r"\S") & (
        ((segment_no == 0) & (delimiter == "{")) | ((depth == 0) & (delimiter == ""))
    )
    problem = (
        when(
            (count_if(is_features_start) != 1)
            | bool_or((depth <= 0) & ~is_outer_whitespace),
            NOT_A_COLLECTION_ERROR,
        )
        .when(max_by(depth, segment_no) > 0, "cut short")
        .alias("problem")
    )
    files = outline.groupBy("file_path").agg(
        F.min(when(is_features_start, segment_no)).alias("before"), problem
    )
    members_by_file = files.join(
        outline.filter(depth == 1), "file_path", "left"
    ).groupBy(*files.columns)
    return stage(
        members_by_file.agg(
            F.min(when(segment_no > col("before"), segment_no)).alias("after")
        )
    )


def split_collections(
    pieces: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> ParsedCollections:
    """Extract features in parallel from the output of `files.read_file_pieces`, split on `SYNTAX.anchor`.

    Whitespace, member order and foreign members are ignored. A truncated file is reported in `faulty`, but still
    yields the features before the truncation. `text` is null if it exceeds `max_record_bytes` or is invalid UTF-8.
    """
    split_result = split_files(pieces, SYNTAX, max_record_bytes)
    array_bounds = _locate_feature_arrays(split_result.outline)
    segment_no = col("segment_no")
    feature_rows = (
        skew_safe_join(split_result.segments, array_bounds, ["file_path"])
        .filter(
            (segment_no > col("before"))
            & coalesce(segment_no < col("after"), lit(True))
        )
        .withColumns(
            {
                "feature_no": segment_no - col("before") - 1,
                "text": decoded(col("data"), "UTF-8"),
            }
        )
    )
    is_empty_array = (
        (col("feature_no") == 0) & (col("border") != ",") & ~col("text").rlike(r"\S")
    )
    return ParsedCollections(
        feature_rows.filter(~is_empty_array.eqNullSafe(True)).select(
            *FEATURE_KEY, "text"
        ),
        array_bounds.filter(col("problem").isNotNull()).select("file_path", "problem"),
    )


def _parse_geometry_parts(geometry: Column) -> Column:
    """Parse a non-collection geometry into parts, first wrapping its coordinates to MultiPolygon nesting depth."""
    dimension = dimension_of(geometry.type)
    n_missing_levels = 3 - dimension - geometry.type.startswith(MULTI).cast("int")
    nested_json = concat(
        repeat(lit("["), n_missing_levels),
        geometry.coordinates,
        repeat(lit("]"), n_missing_levels),
    )

    def split_into_parts(polygons: Column) -> Column:
        rings = flatten(polygons)
        return (
            when(
                geometry.coordinates.rlike(r"\A\[\s*\]\z") & dimension.isNotNull(),
                array(),
            )
            .when(
                geometry.type == "MultiPoint",
                transform(flatten(rings), lambda position: array(array(position))),
            )
            .when(
                geometry.type == "MultiLineString",
                transform(rings, lambda line: array(line)),
            )
            .otherwise(polygons)
        )

    def to_vertices(ring: Column) -> Column:
        return transform(
            ring, lambda position: make_vertex(get(position, 0), get(position, 1))
        )

    parts = let(
        parse_json_strict(nested_json, "array<array<array<array<double>>>>"),
        split_into_parts,
    )
    return transform(
        parts, lambda rings: make_part(dimension, transform(rings, to_vertices))
    )


def _parse_geometry(geometry: Column) -> Column:
    singleton_array = array(
        struct(geometry.type.alias("type"), geometry.coordinates.alias("coordinates"))
    )
    geometries = when(geometry.type == COLLECTION, geometry.geometries).otherwise(
        singleton_array
    )
    return make_validated_shape(
        geometry.type, flatten(transform(geometries, _parse_geometry_parts))
    )


def parse_features(
    features: DataFrame, properties_schema: str | None = None
) -> DataFrame:
    """Parse `ParsedCollections.features` into (file_path, feature_no, id, shape, properties, problem, text).

    Without `properties_schema`, properties stay a JSON string. A null geometry yields a null shape, and Z coordinates
    are dropped. `problem` and the raw `text` are only populated for features that fail to parse.
    """
    schema = StructType.fromDDL(f"type string, id string, geometry {_GEOMETRY_SCHEMA}")
    schema.add(
        "properties",
        StructType.fromDDL(properties_schema) if properties_schema else StringType(),
    )
    feature = col("feature")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(
            features, feature=parse_json_strict("text", schema)
        ),
        shape=_parse_geometry(feature.geometry),
    )
    problem = (
        when(col("text").isNull(), "missing, too long or not UTF-8")
        .when(feature.isNull(), "not JSON of the declared types")
        .when(feature.type != "Feature", "not a feature")
        .when(
            feature.geometry.isNotNull() & col("shape").isNull(), "unreadable geometry"
        )
    )
    malformed_text = when(problem.isNotNull(), col("text")).alias("text")
    return parsed.select(
        *FEATURE_KEY,
        "feature.id",
        "shape",
        "feature.properties",
        problem.alias("problem"),
        malformed_text,
    )
