"""Tests for published job outputs and idempotent reruns."""

import pytest

from terraloom.plans.prices.alerts import market_alert_summary
from tests.comparing import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
)


@pytest.mark.parametrize(
    "name, output",
    [
        ("air_clean_daily_means", "daily_means"),
        ("air_quality_flags", "flagged_readings"),
        ("crop_calendar_rows", "crop_calendar_csv"),
        ("district_trade_map", "district_trade_json"),
        ("emissions_gdp_changes", "emissions_and_gdp_csv"),
        ("emissions_ratio_by_country", "emissions_ratios_csv"),
        ("indicator_wide_years", "indicators_wide"),
        ("launch_metadata_sheet", "launch_metadata_csv"),
        ("longform_tables", "long_tables"),
        ("raster_mosaic", "mosaics"),
        ("raster_overview_pyramid", "pyramids"),
        ("sheet_export_import", "sheet_cells"),
        ("term_corpus_ranking", "term_ranking_json"),
        ("trade_downscaling", "regional_trade"),
        ("zonal_deciles", "district_deciles"),
    ],
)
def test_all_result_rows_are_published(sample, name, output):
    assert len(sample(name).output(output)) == sample(name).result.num_rows


@pytest.mark.parametrize(
    "name, output, column",
    [
        ("bleaching_cell_counts", "bleaching_grids", "obs_year"),
        ("divergence_index", "divergence_index_csv", "basis"),
        ("emissions_sheet_cleanup", "emissions_csv", "sheet"),
        ("indicator_connector", "indicators", "indicator"),
        ("indicator_connector", "indicators_csv", "indicator"),
        ("metadata_topic_packs", "topic_packs_csv", "topic"),
    ],
)
def test_output_is_partitioned_by_column(sample, name, output, column):
    run = sample(name)
    assert run.subfolders(output) == sorted(
        {f"by_{column}={value}" for value in run.values(column)}
    )
    assert len(run.output(output)) == run.result.num_rows


@pytest.mark.parametrize(
    "name, report",
    [
        ("air_history_load", "air_history"),
        ("air_history_retention", "air_recent"),
        ("air_latest_merge", "air_latest"),
        ("air_make_room", "air_limited"),
        ("air_station_registry", "air_stations"),
        ("asylum_monthly_connector", "asylum_requests"),
        ("displaced_persons_connector", "displaced_persons"),
        ("ice_edge_connector", "ice_edges"),
        ("raster_collection_refresh", "grid_collection"),
        ("smoke_polygon_connector", "smoke_plumes"),
        ("text_feed_connector", "text_feeds"),
    ],
)
def test_load_is_idempotent(awkward, out_dir, name, report):
    rerun = awkward.repeat(name, out_dir)
    assert_same_rows(rerun.result, as_tuples(awkward(name).result))
    assert rerun.report(report)["new"] == 0


@pytest.mark.parametrize(
    "name", ["catalog_metadata_upsert", "indicator_connector", "top_shared_countries"]
)
def test_rerun_overwrites_output(awkward, out_dir, name):
    first = awkward(name).result
    second = awkward.repeat(name, out_dir).result
    stable_columns = [column for column in first.column_names if column != "outcome"]
    assert_same_rows(
        second.select(stable_columns), as_tuples(first.select(stable_columns))
    )


def test_term_graph_is_stored_as_nodes_and_edges(awkward):
    graph = awkward("term_links")
    mentions = awkward("country_term_counts")
    assert_same_rows(
        mentions.result, [tuple(row.values()) for row in graph.output("mention_edges")]
    )
    for kind in ("country", "term"):
        assert sorted(row[kind] for row in graph.output(f"{kind}_nodes")) == sorted(
            set(mentions.values(kind))
        )


def test_wide_source_tables_are_stored_alongside_long_tables(awkward):
    cells = query_duckdb(
        "SELECT * EXCLUDE (kind) FROM sheet_cells WHERE kind = 'wide'", awkward.data_dir
    )
    assert_same_rows(
        cells,
        [
            tuple(row.values())
            for row in awkward("longform_tables").output("wide_tables")
        ],
    )


def test_georeferenced_tables_are_stored_with_iso3_codes(awkward):
    run = awkward("georeference_tables")
    key_columns = ("book_id", "sheet", "row_no", "iso3")
    stored = {
        tuple(row[name] for name in key_columns)
        for row in run.output("georeferenced_tables")
    }
    assert set(run.values(*key_columns)) <= stored and not any(
        iso3 for *_, iso3 in stored - set(run.values(*key_columns))
    )


@pytest.mark.parametrize(
    "name, column, output, stored_column",
    [
        ("geometry_lookup", "district_ids", "districts_met", "feature_id"),
        ("table_column_profile", "categories", "column_categories", "cell"),
        ("top_shared_countries", "shared_terms", "shared_terms", "term"),
    ],
)
def test_array_columns_are_also_stored_exploded_or_paginated(
    sample, name, column, output, stored_column
):
    def flatten_and_sort(values: list) -> list:
        return sorted(
            item
            for value in values
            for item in (value if isinstance(value, list) else [value])
        )

    result_items = flatten_and_sort(
        [items for items in sample(name).values(column) if items]
    )
    assert (
        result_items
        and flatten_and_sort(
            [row[stored_column] for row in sample(name).output(output)]
        )
        == result_items
    )


def test_alert_summary_can_reuse_stored_ratings(spark, sample):
    summary = market_alert_summary(
        spark, sample.data_dir, rated_dir=sample("food_price_alerts").out_dir
    )
    assert_matches_sql(summary, "market_alert_summary", sample.data_dir)
