"""Spatially join points and polygons to districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, sort_array

from terraloom.functions.numbers import is_finite
from terraloom.jobs import job
from terraloom.operators.spatial import points_in_polygons, join_intersecting_shapes
from terraloom.scratch import stage
from terraloom.sources.geojson import to_polygon_features, read_features
from terraloom.sources.inputs import read_landed_collections, read_vector_layer
from terraloom.sources.outputs import Outputs


def count_points(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Add `n_points` to each polygon. A point on a shared boundary is counted in both polygons."""
    location_counts = (
        points.filter(is_finite("longitude", "latitude"))
        .groupBy("longitude", "latitude")
        .count()
    )
    polygon_counts = (
        points_in_polygons(
            location_counts,
            "longitude",
            "latitude",
            polygons.select("feature_id", "rings"),
        )
        .groupBy("feature_id")
        .agg(F.sum("count").alias("n_points"))
    )
    return polygons.join(polygon_counts, "feature_id", "left").fillna({"n_points": 0})


@job
def district_point_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    layer: str = "story"
) -> DataFrame:
    """Count the points of `layer` in each district, and export the districts with their counts as GeoJSON features."""
    districts = read_vector_layer(spark, data_dir, "district").selectExpr(
        "feature_id", "props.name AS district", "props.iso3", "rings"
    )
    district_counts = stage(
        count_points(districts, read_vector_layer(spark, data_dir, layer))
    )
    features = to_polygon_features(
        district_counts, "feature_id", ["district", "iso3", "n_points"]
    )
    Outputs(spark, out_dir).export_json("district_counts", features)
    return district_counts.drop("rings")


@job
def geometry_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the districts that intersect each user-drawn point or polygon. Holes in user polygons are ignored.

    The matches are also written to the `districts_met` table, one row per shape and district.
    """
    key_cols = ["file_path", "feature_no"]
    features = read_landed_collections(spark, data_dir, "shapes").features
    user_shapes = stage(
        read_features(features).withColumn("rings", F.slice("rings", 1, 1))
    )
    districts = read_vector_layer(spark, data_dir, "district").select(
        "feature_id", "rings"
    )
    pairs = Outputs(spark, out_dir).save(
        "districts_met", join_intersecting_shapes(user_shapes, districts)
    )
    matches = pairs.groupBy(*key_cols).agg(
        sort_array(collect_list("feature_id")).alias("ids")
    )
    district_ids = coalesce("ids", array()).alias("district_ids")
    return user_shapes.join(matches, key_cols, "left").select(
        *key_cols, "geometry_type", district_ids
    )
