"""Tests for the raster and vector layer jobs."""

import random
from datetime import date, timedelta

import pytest

from terraloom.functions.grids import Grid
from terraloom.jobs import CheckFailed
from terraloom.plans.rasters.bleaching import check_grid_covers_earth
from terraloom.plans.rasters.dated_grids import (
    raster_collection_refresh,
    raster_cube_export,
)
from terraloom.plans.rasters.publishing import raster_mosaic, raster_overview_pyramid
from terraloom.plans.rasters.reprojection import SOURCE_MAPS, raster_projection_warp
from terraloom.plans.vectors.smoke import smoke_polygon_connector
from terraloom.plans.vectors.stories import free_text_date_repair
from terraloom.sources.outputs import Outputs
from tests.awkward_rows import (
    STORY_DATES,
    assign_ids,
    pixel,
    make_projected_tile,
    make_tile,
)
from tests.building import Run
from tests.comparing import (
    as_tuples,
    assert_near_quantile,
    assert_same_rows,
    query_duckdb,
)


def make_daily_grids(value: float, *days: int) -> list[dict]:
    return [
        pixel(
            "ice", day, 0, 0, value, time_units="days since 2016-12-31", time_offset=day
        )
        for day in days
    ]


def test_collection_retains_latest_dates_regardless_of_arrival_order(
    spark, make_data, out_dir
):
    def refresh(pixels: list[dict], **settings: object) -> Run:
        return Run.of(
            raster_collection_refresh,
            spark,
            make_data(raster_pixels=pixels),
            out_dir,
            n_dates=3,
            **settings,
        )

    refresh(make_daily_grids(1.0, 2, 9))
    second = refresh(make_daily_grids(2.0, 1, 5, 7, 9))
    assert second.values("recency", "band", "value") == [
        (1, 9, 1.0),
        (2, 7, 2.0),
        (3, 5, 2.0),
    ]
    assert second.report("grid_collection") == {"existing": 2, "new": 2, "removed": 1}
    assert sorted(row["band"] for row in second.output("grid_collection")) == [5, 7]
    assert refresh(make_daily_grids(3.0, 1), clear_first=True).values("band") == [1]


def test_cube_export_overwrites_only_exported_grids(spark, make_data, out_dir):
    raster_cube_export(
        spark,
        make_data(raster_pixels=make_daily_grids(1.0, 1, 2, 3)),
        out_dir,
        history="last_n",
        n_dates=2,
    )
    run = Run.of(
        raster_cube_export,
        spark,
        make_data(raster_pixels=make_daily_grids(1e20, 2, 3)),
        out_dir,
        history="latest",
    )
    assert run.values("period_end", "mean_value") == [
        (date(2017, 1, 3), 1.0),
        (date(2017, 2, 3), None),
    ]
    assert [row["value"] for row in run.output("dated_grids")] == [-9999.0]
    assert_same_rows(
        Outputs(spark, out_dir).table("dated_grids").read().select("value"),
        [(1.0,), (-9999.0,)],
    )


def test_stacked_bands_store_names_in_column_metadata(spark, awkward):
    stored = (
        Outputs(spark, awkward("raster_band_stack").out_dir)
        .table("stacked_grid")
        .read()
    )
    assert stored.schema["band_2"].metadata == {"band_name": "threat_2", "nodata": -1.0}


def test_out_of_bounds_bleaching_reports_are_counted_as_skipped(awkward):
    counts = awkward("bleaching_cell_counts")
    assert counts.values("px_row", "px_col", "n_alerts") == [
        (2249, 0, 2),
        (2250, 4500, 1),
    ]
    assert counts.report("bleaching_grids") == {"used": 3, "skipped": 2}


def test_partial_grid_fails_area_check(spark):
    with pytest.raises(CheckFailed):
        check_grid_covers_earth(spark, Grid(-180.0, 90.0, 1.0, 170, 360))


def test_approx_deciles_are_within_rank_error(sample, awkward):
    for runs in (sample, awkward):
        valid_values_sql = """SELECT layer, list(value) FROM raster_pixels
                   WHERE isfinite(value) AND value BETWEEN -9990 AND 1e19 AND value IS DISTINCT FROM nodata
                   GROUP BY layer"""
        values = dict(as_tuples(query_duckdb(valid_values_sql, runs.data_dir)))
        deciles = as_tuples(runs("approx_raster_deciles").result)
        assert len(deciles) == 9 * len(values)
        for layer, decile, n_valid, estimate in deciles:
            assert n_valid == len(values[layer])
            assert_near_quantile(estimate, values[layer], decile / 10)


def test_warp_matches_bisection_reference(spark, sample):
    half_height = SOURCE_MAPS["ESRI:54009"][1].north
    cell = SOURCE_MAPS["ESRI:54009"][1].cell
    expected_sql = f"""
        WITH angles AS (
            SELECT out_row, list_reduce(
                range(60)::DOUBLE[],
                lambda t, i: t + pi() / 2 ** (i + 1)
                    * sign(pi() * sin(radians(90 - 0.04 * (out_row + 0.5))) - 2 * t - sin(2 * t))
            ) AS t, floor({half_height} * (1 - sin(t)) / {cell}) AS px_row
            FROM range(4500) r(out_row) WHERE px_row IN (SELECT DISTINCT px_row FROM raster_pixels)
        ),
        cells AS (
            SELECT *, floor(4500 + 2 * {half_height} * (0.04 * (out_col + 0.5) / 180 - 1) * cos(t) / {cell}) AS px_col
            FROM angles, range(9000) c(out_col)
        )
        SELECT layer, band, out_row, out_col, CASE WHEN isfinite(value) THEN nullif(value, nodata) END
        FROM cells JOIN raster_pixels USING (px_row, px_col)"""
    warped = raster_projection_warp(spark, sample.data_dir, pixels_crs="ESRI:54009")
    assert_same_rows(
        warped.drop("tile_id"), as_tuples(query_duckdb(expected_sql, sample.data_dir))
    )


def test_warp_uses_tile_crs_and_reports_unplaced_pixels(awkward):
    warped = awkward("raster_projection_warp")
    # Near the map centre a cell is 4,008 m wide and 4,946 m high, so the tile covers two cell centres.
    assert warped.values("px_row", "px_col", "value", "tile_id") == [
        (2249, 4500, 3.0, -3),
        (2249, 4501, 2.0, -6),
    ]
    unplaced = {
        row["reason"]: row["n_pixels"] for row in warped.output("unplaced_pixels_json")
    }
    assert unplaced == {
        "beyond the map's rim": 3,
        "no position or size": 2,
        "unknown projection": 1,
    }


def test_tile_covering_pole_fills_entire_first_row(spark, make_data, out_dir):
    tiles = assign_ids(
        [
            make_projected_tile(
                "EPSG:3411", -3000.0, 3000.0, 2, [1.0, 2.0, 3.0, 4.0], 3000.0
            )
        ],
        "tile_id",
    )
    warped = Run.of(
        raster_projection_warp, spark, make_data(projected_tiles=tiles), out_dir
    )
    assert warped.values("px_row", "px_col") == [(0, col) for col in range(9000)]
    assert [warped.values("value", px_col=col) for col in (0, 2250, 4500, 6750)] == [
        [1.0],
        [3.0],
        [4.0],
        [2.0],
    ]


def test_warping_sparse_pixels_keeps_row_count_close_to_input(spark, make_data):
    sparse_pixels = [
        pixel("a", 1, row, col, 1.0)
        for row in range(1000, 3500, 64)
        for col in range(2000, 7000, 64)
    ]
    warped = raster_projection_warp(
        spark, make_data(raster_pixels=sparse_pixels), pixels_crs="ESRI:54009"
    )
    assert 0.7 * len(sparse_pixels) < warped.count() < 1.2 * len(sparse_pixels)


def test_mosaic_cell_takes_value_from_last_file_with_data(awkward):
    assert awkward("raster_mosaic").values(
        "px_row", "px_col", "value", "tile_id", "n_tiles"
    ) == [
        (0, 0, 3.0, 0, 4),
        (0, 1, 2.0, -3, 2),
        (1, 0, None, None, 2),
        (1, 1, -1.0, -3, 1),
        (4499, 8999, 4.0, 3, 1),
    ]


def test_mosaic_overwrites_only_its_own_layer(spark, make_data, out_dir):
    for layers in ({"a": [1.0, 1.0], "b": [2.0]}, {"a": [3.0]}):
        tiles = [
            make_tile("f", 0, 0, 1, pixels, layer=layer)
            for layer, pixels in layers.items()
        ]
        raster_mosaic(
            spark, make_data(raster_tiles=assign_ids(tiles, "tile_id")), out_dir
        )
    assert_same_rows(
        Outputs(spark, out_dir).table("mosaics").read().select("layer", "value"),
        [("a", 3.0), ("b", 2.0)],
    )


def test_pyramid_uses_unweighted_mode_of_child_cells(spark, make_data, out_dir):
    values = {
        (0, 0): 7.0,
        (0, 1): 7.0,
        (1, 0): 7.0,
        (1, 1): 1.0,
        (0, 2): 5.0,
        (2, 0): -9.0,
    }
    data_dir = make_data(
        raster_pixels=[
            pixel("a", 1, *cell, value, nodata=-9.0) for cell, value in values.items()
        ]
    )
    pyramid = Run.of(raster_overview_pyramid, spark, data_dir, out_dir, n_levels=2)
    expected = [
        (1, 0, 0, 7.0, 4),
        (1, 0, 1, 5.0, 1),
        (1, 1, 0, None, 0),
        (2, 0, 0, 5.0, 5),
    ]
    assert pyramid.values("level", "out_row", "out_col", "value", "n_valid") == expected
    assert len(pyramid.output("pyramids")) == 4


def test_boundary_points_count_for_both_districts_and_points_in_holes_are_excluded(
    awkward,
):
    counts = awkward("district_point_counts")
    assert counts.values("n_points", district="Holed") == [len(STORY_DATES) + 3]
    assert counts.values("n_points", district=None) == [2]
    features = {
        row["properties"]["district"]: row
        for row in counts.output("district_counts_json")
    }
    assert features["Holed"]["geometry"]["coordinates"][1][0] == [0.15, 0.15]
    assert features["No rings"]["geometry"] is None


def test_geometry_lookup_matches_touching_containing_and_crossing_shapes(awkward):
    match_counts = {
        feature_no: len(ids)
        for feature_no, ids in awkward("geometry_lookup").values(
            "feature_no", "district_ids"
        )
    }
    assert match_counts == {2: 2, 3: 0, 4: 4, 5: 1, 6: 0}


def test_smoke_connector_skips_already_loaded_days(spark, make_data, out_dir):
    def load(*days: int) -> Run:
        features = assign_ids(
            [{"layer": "smoke", "file_date": date(2017, 12, day)} for day in days],
            "feature_id",
        )
        data_dir = make_data(geo_features=features)
        return Run.of(
            smoke_polygon_connector,
            spark,
            data_dir,
            out_dir,
            max_age_days=4,
            max_rows=3,
        )

    load(28, 28, 29)
    run = load(29, 29, 31)
    assert run.values("uid") == ["20171228_0", "20171229_0", "20171231_0"]
    assert {"total": 3, "new": 1, "dropped": 1}.items() <= run.report(
        "smoke_plumes"
    ).items()
    assert run.output("missing_smoke_days_json") == [{"file_date": "2017-12-30"}]


def test_ice_edges_are_split_at_antimeridian(awkward):
    vertices = awkward("ice_edge_connector").values(
        "line_no", "vertex_no", "piece", uid="arctic_01_0"
    )
    assert vertices == [(2, 0, 0), (2, 3, 1)]


def test_supported_date_formats_are_standardized(awkward):
    actual = [
        text
        for _, text in awkward("story_date_standardization").values(
            "feature_id", "utc_text"
        )
    ]
    assert dict(zip(STORY_DATES, actual)) == STORY_DATES


def repair(spark, make_data, stories: list[tuple]) -> dict:
    rows = [
        {"layer": "story", "latitude": lat, "props": {"kind": kind, "date_text": text}}
        for kind, text, lat in stories
    ]
    inferred = free_text_date_repair(
        spark, make_data(geo_features=assign_ids(rows, "feature_id"))
    )
    return {row.feature_id: row for row in inferred.collect()}


def test_date_format_is_inferred_per_source(spark, make_data):
    formats = [
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d.%m.%y",
        "on %B %d, %Y",
        "%A %d %b %Y, noon",
        "%Y/%m/%d",
        "%Y-%m-%dT10:00",
    ]
    rng = random.Random(1)
    cases = [
        (fmt, date(2010, 1, 1) + timedelta(rng.randrange(3000)))
        for fmt in formats
        for _ in range(25)
    ]
    inferred = repair(
        spark, make_data, [(fmt, day.strftime(fmt), 1.0) for fmt, day in cases]
    )
    assert [inferred[key].guessed_date for key in sorted(inferred)] == [
        day for _, day in cases
    ]
    assert {row.date_text[2] for row in inferred.values() if row.ambiguous} == {
        "/",
        ".",
    }


def test_partial_dates_resolve_to_period_start(spark, make_data):
    expected = {
        ("spring of 2011", 1.0): (date(2011, 3, 1), "season"),
        ("Spring 2012", -1.0): (date(2012, 9, 1), "season"),
        ("2005Q2", None): (date(2005, 4, 1), "quarter"),
        ("the 3rd of Sept. 2014", None): (date(2014, 9, 3), "day"),
        ("March 2015", None): (date(2015, 3, 1), "month"),
        ("2015-02-30", None): (date(2015, 2, 1), "month"),
        ("the market in 2013", None): (date(2013, 1, 1), "year"),
        ("last Tuesday", None): (None, None),
    }
    valid_or_empty = [("2016-01-01", None), ("", None), (None, None)]
    inferred = repair(
        spark, make_data, [(None, *story) for story in [*expected, *valid_or_empty]]
    )
    assert [
        (inferred[key].guessed_date, inferred[key].resolution)
        for key in sorted(inferred)
    ] == list(expected.values())
