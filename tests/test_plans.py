"""Tests for the physical plan properties that jobs rely on at scale."""

import math
import re

import pytest
from pyspark.sql.functions import udf

from terraloom.jobs import all_jobs
from terraloom.operators.spatial import points_in_polygons
from terraloom.scratch import stage
from terraloom.sources.inputs import RINGS_TYPE
from terraloom.sources.outputs import Outputs
from tests.awkward_rows import make_ring
from tests.building import get_executed_plan, make_df


@pytest.fixture
def plan_of(spark, sample, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")
    return lambda name: get_executed_plan(all_jobs()[name](spark, sample.data_dir))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("approx_air_class_breaks", "LessThanOrEqual(value,"),
        ("ocean_depth_means", "StringStartsWith(file_path,ocean/)"),
        ("trade_growth_stories", "In(flow_year, [1990,2000,2010])"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("bucket_inventory", "body"),
        ("catalog_search", "source_orgs"),
        ("keyword_mentions", "html"),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(name))
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["catalog_search", "raster_land_mask", "story_date_standardization"]
)
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(name))


@pytest.mark.parametrize("name", ["air_recent_days", "country_top_terms"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_plan_guard_checks_staged_and_written_plans(spark, out_dir):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    python_udf_df = spark.range(2).select(udf(str, useArrow=False)("id").alias("text"))
    with pytest.raises(AssertionError, match="BatchEvalPython"):
        Outputs(spark, out_dir).export_csv("texts", python_udf_df)


def test_broadcast_size_is_estimated_after_splitting_polygons_into_cells(
    spark, configure
):
    circle = make_ring(
        *((math.cos(step / 320), math.sin(step / 320)) for step in range(2000))
    )
    polygons_df = make_df(
        spark,
        [(polygon_id, [circle]) for polygon_id in range(20)],
        f"id int, rings {RINGS_TYPE}",
    )
    points_df = spark.range(10**6).selectExpr("id / 1e6 AS x", "0D AS y")
    plan = get_executed_plan(points_in_polygons(points_df, "x", "y", polygons_df))
    assert "Generate" not in plan.partition("BroadcastExchange")[2]
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    assert "Broadcast" not in get_executed_plan(
        points_in_polygons(points_df, "x", "y", polygons_df)
    )
