"""Find the countries each shape intersects, using well-known text (WKT) as the interchange format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from terraloom.functions.geometry import clean_rings
from terraloom.functions.shapes import (
    AREA,
    LINE,
    make_part,
    shape_from_parts,
    extract_vertices,
)
from terraloom.functions.wkt import from_wkt, to_wkt
from terraloom.jobs import job
from terraloom.operators.spatial import join_intersecting_shapes
from terraloom.scratch import stage
from terraloom.sources.delimited import DelimitedSource
from terraloom.sources.feature_collections import FEATURE_KEY, parse_features
from terraloom.sources.inputs import read_landed_collections, read_vector_layer
from terraloom.sources.outputs import Outputs
from terraloom.sources.quoted_csv import PROVENANCE_COLUMNS, read_quoted_records

# Labels for a file's geometry parts, indexed by dimension.
SHAPE_KINDS = ["points", "lines", "areas"]


def extract_shapes(features: DataFrame) -> DataFrame:
    """Return (file_path, shape_kind, wkt) for each file's points, lines and areas, preserving their order.

    Polygon rings are also included as lines.
    """
    part = col("part")
    rings = F.filter(part.rings, lambda ring: size(ring) > 0)
    boundaries = when(
        part.dimension == AREA,
        transform(rings, lambda ring: make_part(LINE, array(ring))),
    )
    expanded_parts = array_prepend(
        boundaries.otherwise(array()), make_part(part.dimension, rings)
    )
    return (
        features.select(
            *FEATURE_KEY, posexplode("shape.parts").alias("part_no", "part")
        )
        .select(
            *FEATURE_KEY, "part_no", posexplode(expanded_parts).alias("ring_no", "part")
        )
        .filter(size(part.rings) > 0)
        .groupBy("file_path", get(lit(SHAPE_KINDS), part.dimension).alias("shape_kind"))
        .agg(
            sort_array(
                collect_list(struct("feature_no", "part_no", "ring_no", "part"))
            ).alias("placed")
        )
        .select(
            "file_path",
            "shape_kind",
            to_wkt(shape_from_parts("placed.part")).alias("wkt"),
        )
    )


def country_parts(districts: DataFrame) -> DataFrame:
    """Return (iso3, feature_id, wkt) per district. Districts are not merged, to avoid a whole country in one row."""
    cleaned = districts.select(
        "props.iso3", "feature_id", clean_rings("rings").alias("rings")
    )
    wkt = to_wkt(shape_from_parts(array(make_part(AREA, col("rings")))))
    return cleaned.filter("iso3 IS NOT NULL AND size(rings) > 0").select(
        "iso3", "feature_id", wkt.alias("wkt")
    )


def _parse_shapes(df: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    """Parse `wkt` into staged (row_id, given, shape) rows, reporting and dropping invalid WKT.

    The `given` struct holds the original input columns.
    """
    row_id = monotonically_increasing_id().alias("row_id")
    input_struct = struct("*").alias("given")
    parsed = stage(df.select(row_id, input_struct, from_wkt("wkt").alias("shape")))
    invalid_rows = parsed.filter("shape IS NULL").select("given.*")
    outputs.warn(f"unreadable_{name}", invalid_rows, f"{name} are no well-known text")
    return parsed.filter("shape IS NOT NULL")


def match_countries(
    shapes: DataFrame, countries: DataFrame, outputs: Outputs
) -> DataFrame:
    """Spatially join `wkt` shapes to (iso3, wkt) countries, adding n_parts, n_vertices, n_districts and `countries`.

    A country may be one multipart geometry, multiple rows, or both. `n_districts` counts the country parts that
    intersect the shape: touching counts, lying within a hole doesn't, and lines enclose no area. Parts are matched
    independently, so an island far from its mainland costs no more than any other part. Rows with invalid WKT on
    either side are reported and dropped.
    """
    shapes = _parse_shapes(shapes, outputs, "shapes")
    countries = _parse_shapes(countries, outputs, "countries")
    shape_parts = shapes.select("row_id", inline("shape.parts"))
    exploded_countries = countries.select(
        "row_id", "given.iso3", posexplode("shape.parts").alias("part_no", "part")
    )
    country_geometries = exploded_countries.select(
        col("row_id").alias("country_id"), "part_no", "iso3", "part.*"
    )
    matches = (
        join_intersecting_shapes(shape_parts, country_geometries)
        .groupBy("row_id")
        .agg(
            count("*").alias("n_districts"),
            sort_array(collect_set("iso3")).alias("countries"),
        )
    )
    return shapes.join(matches, "row_id", "left").select(
        "given.*",
        size("shape.parts").cast("bigint").alias("n_parts"),
        size(extract_vertices("shape.parts")).cast("bigint").alias("n_vertices"),
        zeroifnull("n_districts").alias("n_districts"),
        coalesce("countries", array()).alias("countries"),
    )


@job
def wkt_country_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shapes_csv: str | None = None,
    countries_csv: str | None = None,
) -> DataFrame:
    """Save user shapes and country parts as WKT, and find the countries that each shape intersects.

    By default, shapes come from the landed GeoJSON files and countries from the district layer. Override them with
    `shapes_csv` (columns shape_id, wkt) or `countries_csv` (columns iso3, wkt).
    """
    outputs = Outputs(spark, out_dir)

    def import_csv(table_name: str, path: str, schema: str) -> DataFrame:
        records = read_quoted_records(spark, DelimitedSource(path), schema)
        return outputs.save_sound(table_name, records, ["values.*"], PROVENANCE_COLUMNS)

    if shapes_csv:
        shapes = import_csv("shape_texts", shapes_csv, "shape_id string, wkt string")
    else:
        split_result = read_landed_collections(spark, data_dir, "shapes")
        features = stage(parse_features(split_result.features))
        invalid_features = features.filter(col("problem").isNotNull()).select(
            *FEATURE_KEY, "problem"
        )
        parse_errors = invalid_features.unionByName(
            split_result.faulty, allowMissingColumns=True
        )
        outputs.warn(
            "unreadable_files", parse_errors, "GeoJSON files or features can't be read"
        )
        shapes = outputs.save("shape_texts", extract_shapes(features))
    if countries_csv:
        countries = import_csv(
            "country_texts", countries_csv, "iso3 string, wkt string"
        )
    else:
        countries = outputs.save(
            "country_texts",
            country_parts(read_vector_layer(spark, data_dir, "district")),
        )
    return match_countries(shapes, countries, outputs)
