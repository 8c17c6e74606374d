"""Build choropleth map data of downscaled trade by census region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraloom.functions.classes import equal_interval_class
from terraloom.jobs import job
from terraloom.operators.joins import skew_safe_join
from terraloom.plans.trade.downscaling import (
    MEASURES,
    downscale,
    read_shares_and_totals,
)
from terraloom.scratch import stage
from terraloom.sources.geojson import to_polygon_features
from terraloom.sources.inputs import read_vector_layer
from terraloom.sources.outputs import Outputs


@job
def district_trade_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = 2000,
    n_classes: int = 5
) -> DataFrame:
    """Export districts as GeoJSON with downscaled trade, CO2 and equal-interval trade classes computed per country.

    Districts are joined to census regions by name. Those without a census sample for `year` are excluded.
    """
    regional_totals = (
        downscale(*read_shares_and_totals(spark, data_dir, [year]))
        .groupBy("iso3", "region")
        .agg(*(F.sum(measure).alias(measure) for measure in MEASURES))
    )
    districts = read_vector_layer(spark, data_dir, "district").selectExpr(
        "feature_id", "props.iso3", "props.name AS region", "rings"
    )
    district_totals = stage(districts.join(regional_totals, ["iso3", "region"]))
    ranges = district_totals.groupBy("iso3").agg(
        F.min("trade_value").alias("low"), F.max("trade_value").alias("high")
    )
    classified = skew_safe_join(district_totals, stage(ranges), ["iso3"]).withColumn(
        "trade_class", equal_interval_class("trade_value", "low", "high", n_classes)
    )
    properties = ["iso3", "region", *MEASURES, "trade_class"]
    Outputs(spark, out_dir).export_json(
        "district_trade", to_polygon_features(classified, "feature_id", properties)
    )
    return classified.select("feature_id", *properties)
