"""Ingest monthly polar sea ice edges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    inline,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from terraloom.functions.numbers import is_finite
from terraloom.functions.projections import ANTARCTIC, ARCTIC, PolarStereographic
from terraloom.functions.text import make_uid
from terraloom.jobs import job
from terraloom.operators.dedupe import first_per_key
from terraloom.operators.loading import filter_new_rows
from terraloom.sources.inputs import read_vector_layer
from terraloom.sources.outputs import Outputs

PROJECTIONS = {"arctic": ARCTIC, "antarctic": ANTARCTIC}
EDGE_SCHEMA = """
    uid string, kind string, date_text string, name string,
    lines array<array<array<struct<vertex_no: int, longitude: double, latitude: double>>>>"""


def _unproject_line(line: Column, projection: PolarStereographic) -> Column:
    def unproject_vertex(vertex: Column, index: Column) -> Column:
        point = struct(
            index.alias("vertex_no"),
            projection.longitude(vertex.x, vertex.y).alias("longitude"),
            projection.latitude(vertex.x, vertex.y).alias("latitude"),
        )
        return when(is_finite(vertex.x, vertex.y), point)

    return array_compact(transform(line, unproject_vertex))


def break_at_date_line(line: Column) -> Column:
    """Split a line into segments wherever it crosses the antimeridian."""

    def mark_segment_start(vertex: Column, index: Column) -> Column:
        return when(
            (index == 0)
            | (F.abs(vertex.longitude - get(line, index - 1).longitude) > 180),
            index,
        )

    starts = array_compact(transform(line, mark_segment_start))
    ends = F.slice(starts, 2, size(line))
    return zip_with(
        starts,
        ends,
        lambda start, end: F.slice(line, start + 1, coalesce(end, size(line)) - start),
    )


@job
def ice_edge_connector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new ice edges, converted to longitude and latitude and split at the antimeridian.

    The table holds one geometry per edge: an array of lines, each an array of segments. Returns one row per vertex.
    """
    key_cols = ["kind", "date_text", "name"]
    features = (
        read_vector_layer(spark, data_dir, "ice_edge")
        .select("feature_id", "rings", *(f"props.{name}" for name in key_cols))
        .filter(col("kind").isin(*PROJECTIONS))
        .dropna(subset=key_cols)
        .withColumn("uid", make_uid(*key_cols))
    )

    def unproject(line: Column) -> Column:
        branches = (
            when(col("kind") == kind, _unproject_line(line, proj))
            for kind, proj in PROJECTIONS.items()
        )
        return coalesce(*branches)

    outputs = Outputs(spark, out_dir)
    table = outputs.table("ice_edges", EDGE_SCHEMA)
    new_edges = filter_new_rows(
        first_per_key(features, ["uid"], ["feature_id"]), table, ["uid"]
    )
    lines = transform(transform("rings", unproject), break_at_date_line)
    outputs.report("ice_edges", new=table.append(new_edges.withColumn("lines", lines)))
    return (
        table.read()
        .select("uid", posexplode("lines").alias("line_no", "pieces"))
        .select("uid", "line_no", posexplode("pieces").alias("piece", "vertices"))
        .select("uid", "line_no", "piece", inline("vertices"))
        .select("uid", "line_no", "vertex_no", "piece", "longitude", "latitude")
    )
