"""Test national means, changes over time and reprojection against reference geometry and hand-computed examples."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from terraloom.functions.grids import Grid
from terraloom.operators.coverage import compute_coverage_runs
from terraloom.plans.rasters.changes import raster_change_over_time
from terraloom.plans.rasters.national_means import (
    MEASURED_LAYERS,
    country_area_weighted_means,
)
from terraloom.plans.rasters.reprojection import TILE_MAPS, raster_projection_warp
from terraloom.sources.inputs import RINGS_TYPE
from tests.awkward_rows import (
    assign_ids,
    pixel,
    make_projected_tile,
    make_rectangle,
    make_ring,
)
from tests.building import Run, make_df
from tests.comparing import as_tuples, assert_same_rows, query_duckdb


def clip_ring(points: list, axis: int, low: float, high: float) -> list:
    """Clip a ring to [low, high] along one axis using the Sutherland-Hodgman algorithm."""
    for bound, sign in ((low, 1), (high, -1)):
        clipped = []
        for a, b in zip(points, points[1:] + points[:1]):
            if sign * (a[axis] - bound) >= 0:
                clipped.append(a)
            if (a[axis] - bound) * (b[axis] - bound) < 0:
                t = (bound - a[axis]) / (b[axis] - a[axis])
                clipped.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        points = clipped
    return points


def compute_coverage_fractions(rings: list, grid: Grid) -> dict:
    coverage = defaultdict(float)
    for ring_index, vertices in enumerate(rings):
        points = [
            ((v["x"] - grid.west) / grid.cell, (grid.north - v["y"]) / grid.cell)
            for v in vertices
        ]
        cols, rows = (
            range(max(math.floor(min(axis)), 0), math.ceil(max(axis)))
            for axis in zip(*points)
        )
        for row in rows:
            strip = clip_ring(points, 1, row, row + 1)
            for col in cols:
                clipped = [
                    (x - col, y - row) for x, y in clip_ring(strip, 0, col, col + 1)
                ]
                area = (
                    abs(
                        sum(
                            a[0] * b[1] - a[1] * b[0]
                            for a, b in zip(clipped, clipped[1:] + clipped[:1])
                        )
                    )
                    / 2
                )
                coverage[row, col] += -area if ring_index else area
    return {cell: fraction for cell, fraction in coverage.items() if fraction > 1e-12}


def cell_km2(row: int) -> float:
    top, bottom = (math.sin(math.radians(90 - 0.04 * edge)) for edge in (row, row + 1))
    return 6371**2 * (top - bottom) * math.radians(0.04)


def test_coverage_matches_clipping_for_both_windings_holes_and_out_of_bounds_polygons(
    spark,
):
    grid = Grid(0.0, 20.0, 1.0, 40, 40)
    rng = np.random.default_rng(1)
    polygons = [
        [make_rectangle(2, 3, 9, 8), make_rectangle(3, 4, 5.5, 6)],
        [make_rectangle(0.2, 0.2, 0.4, 0.7)],
    ]
    for winding in (1, -1) * 4:
        angles = winding * np.linspace(0, 2 * math.pi, 40, endpoint=False)
        outlines = [
            (rng.uniform(3, 9, 40) * np.exp(1j * angles)).round(1),
            2 * np.exp(1j * abs(angles)),
        ]
        polygons.append(
            [
                make_ring(*((6 + z.real, 14 + z.imag) for z in outline.tolist()))
                for outline in outlines
            ]
        )
    actual = defaultdict(float)
    runs = compute_coverage_runs(
        make_df(spark, list(enumerate(polygons)), f"id int, rings {RINGS_TYPE}"),
        ["id"],
        grid,
    )
    for polygon_id, row, first_col, last_col, fraction in as_tuples(runs):
        for col in range(first_col, last_col + 1):
            actual[polygon_id, row, col] += fraction
    coverages = [compute_coverage_fractions(rings, grid) for rings in polygons]
    expected = {
        (i, *cell): value
        for i, coverage in enumerate(coverages)
        for cell, value in coverage.items()
    }
    assert {
        cell: value for cell, value in actual.items() if value > 1e-12
    } == pytest.approx(expected, abs=1e-9)


def test_sample_national_means_match_clipping(sample):
    district_filter = "layer = 'district' AND len(rings) > 0 AND props.iso3 IS NOT NULL"
    districts_sql = (
        f"SELECT props.iso3, rings FROM geo_features WHERE {district_filter}"
    )
    weights = defaultdict(list)
    totals = defaultdict(lambda: np.zeros(2))
    for iso3, rings in as_tuples(query_duckdb(districts_sql, sample.data_dir)):
        for (row, col), fraction in compute_coverage_fractions(
            rings, Grid.world(0.04)
        ).items():
            weights[row, col].append((iso3, fraction * cell_km2(row)))
    pixel_filter = f"layer IN {MEASURED_LAYERS} AND value BETWEEN -9990 AND 1e19 AND value IS DISTINCT FROM nodata"
    pixels = query_duckdb(
        f"SELECT layer, band, px_row, px_col, value FROM raster_pixels WHERE {pixel_filter}",
        sample.data_dir,
    )
    for layer, band, row, col, value in as_tuples(pixels):
        for iso3, weight in weights[row, col]:
            totals[iso3, layer, band] += (weight, weight * value)
    expected = [
        (*key, float(area), float(weighted_sum / area))
        for key, (area, weighted_sum) in totals.items()
    ]
    assert_same_rows(sample("country_area_weighted_means").result, expected)
    assert (
        len(sample("country_area_weighted_means").output("national_means"))
        == len(expected)
        > 0
    )


def test_national_means_ignore_edge_contact_and_are_invariant_to_district_splits(
    spark, make_data
):
    corners = [(10.04, 0.04), (10.1, 0.04), (10.1, 0.08), (10.04, 0.08)]
    shapes = [
        ("ONE", make_ring(*corners)),
        ("TWO", make_ring(*corners[:3])),
        ("TWO", make_ring(*corners[2:], corners[0])),
    ]
    shapes += [
        ("BESIDE", make_rectangle(10.0, 0.04, 10.04, 0.08)),
        ("ABOVE", make_rectangle(10.0, 0.08, 10.2, 0.2)),
    ]
    shapes.append((None, make_ring(*corners)))
    districts = [
        {"layer": "district", "rings": [ring], "props": {"iso3": iso3}}
        for iso3, ring in shapes
    ]
    pixels = [
        pixel("wind", 1, 2248, 4751, 3.0),
        pixel("wind", 1, 2248, 4752, 9.0),
        pixel("wind", 2, 2248, 4751, 1e20),
    ]
    data_dir = make_data(
        geo_features=assign_ids(districts, "feature_id"), raster_pixels=pixels
    )
    means = country_area_weighted_means(spark, data_dir)
    assert_same_rows(
        means, [(iso3, "wind", 1, 1.5 * cell_km2(2248), 5.0) for iso3 in ("ONE", "TWO")]
    )


def test_changes_use_layer_time_steps_without_filling_gaps(spark, make_data, out_dir):
    bands = [
        (" Days since 1800-1-1", -0.9, {0: 1.0, 1: 10.0}),
        ("days since 1800-01-01 00:00", 1.9, {0: 2.0}),
        ("DAYS SINCE 1799-12-31", 2.0, {0: 6.0}),
        ("days since 1800-1-1", 40.0, {0: 1e20, 1: 20.0}),
        ("days since 1800-1-1", 41.0, {0: 7.0, 1: 23.0}),
        ("days since 1800-2-30", 0.0, {0: 5.0}),
        ("hours since 1800-1-1", 0.0, {0: 5.0}),
        (None, None, {0: 5.0}),
    ]
    pixels = [
        pixel("heat", band, 0, col, value, time_units=units, time_offset=offset)
        for band, (units, offset, values) in enumerate(bands)
        for col, value in values.items()
    ]
    run = Run.of(
        raster_change_over_time,
        spark,
        make_data(raster_pixels=pixels),
        out_dir,
        n_steps=2,
    )
    assert run.values(
        "px_col", "grid_date", "value", "value_change", "running_mean", "n_values"
    ) == [
        (0, date(1800, 1, 1), 1.0, None, 1.0, 1),
        (0, date(1800, 1, 2), 4.0, 3.0, 2.5, 2),
        (0, date(1800, 2, 10), None, None, 4.0, 1),
        (0, date(1800, 2, 11), 7.0, None, 7.0, 1),
        (1, date(1800, 1, 1), 10.0, None, 10.0, 1),
        (1, date(1800, 2, 10), 20.0, None, 20.0, 1),
        (1, date(1800, 2, 11), 23.0, 3.0, 21.5, 2),
    ]
    assert sorted(row["band"] for row in run.output("undated_bands_json")) == [5, 6]
    assert run.subfolders("change_grids") == ["by_layer=heat"]


def projected_rows(crs: str) -> tuple[np.ndarray, ...]:
    """Return (a, b, c, d) such that world grid cell centres project to x = a[row] * b[col], y = c[row] * d[col]."""
    latitude = np.radians(89.98 - 0.04 * np.arange(4500))
    longitude = np.radians(-179.98 + 0.04 * np.arange(9000))
    if crs == "ESRI:54009":
        theta = np.zeros(4500)
        radius = 6378137 * math.sqrt(2)
        for step in range(2, 60):
            theta += (
                math.pi
                / 2**step
                * np.sign(math.pi * np.sin(latitude) - 2 * theta - np.sin(2 * theta))
            )
        return (
            2 * radius / math.pi * np.cos(theta),
            longitude,
            radius * np.sin(theta),
            np.ones(9000),
        )
    pole_sign, delta_lon = (
        (1, longitude + math.radians(45)) if crs == "EPSG:3411" else (-1, longitude)
    )
    e = math.sqrt(1 - (6356889.449 / 6378273) ** 2)
    lat_ts = math.radians(70)

    def t(phi):
        return np.tan(math.pi / 4 - phi / 2) * (
            (1 + e * np.sin(phi)) / (1 - e * np.sin(phi))
        ) ** (e / 2)

    rho = (
        6378273
        * math.cos(lat_ts)
        / math.sqrt(1 - (e * math.sin(lat_ts)) ** 2)
        * t(pole_sign * latitude)
        / t(lat_ts)
    )
    return rho, np.sin(delta_lon), rho, -pole_sign * np.cos(delta_lon)


def test_sample_warp_matches_per_cell_projection(sample):
    tile_filter = f"isfinite(origin_x + origin_y + cell_size) AND cell_size > 0 AND width > 0 AND crs IN {TILE_MAPS}"
    tiles = query_duckdb(
        f"FROM projected_tiles WHERE {tile_filter} AND len(pixels) > 0 ORDER BY tile_id",
        sample.data_dir,
    )
    centres = {crs: projected_rows(crs) for crs in TILE_MAPS}
    cells = {}
    for tile in tiles.to_pylist():
        (a, b, c, d), size, width = (
            centres[tile["crs"]],
            tile["cell_size"],
            tile["width"],
        )
        origin_offset = (
            tile["origin_y"]
            if tile["crs"] == "ESRI:54009"
            else math.hypot(tile["origin_x"], tile["origin_y"])
        )
        for row in np.flatnonzero(
            abs(c - origin_offset) < size * (width + len(tile["pixels"]) / width + 1)
        ).tolist():
            src_cols = (a[row] * b - tile["origin_x"]) // size
            src_rows = (tile["origin_y"] - c[row] * d) // size
            indices = (src_rows * width + src_cols).astype(int)
            for col in np.flatnonzero(
                (src_cols >= 0)
                & (src_cols < width)
                & (src_rows >= 0)
                & (indices < len(tile["pixels"]))
            ):
                value, cell = tile["pixels"][indices[col]], (
                    tile["layer"],
                    row,
                    int(col),
                )
                is_valid = (
                    value is not None
                    and math.isfinite(value)
                    and value != tile["nodata"]
                )
                cells[cell] = (
                    (value, tile["tile_id"])
                    if is_valid
                    else cells.get(cell, (None, None))
                )
    assert set(as_tuples(sample("raster_projection_warp").result)) == {
        (*cell, *selected) for cell, selected in cells.items()
    }


def test_warp_overwrites_its_grids_and_does_not_interpolate_superseded_pixels(
    spark, make_data, out_dir
):
    def make_constant_tile(x: float, value: float) -> dict:
        return make_projected_tile("ESRI:54009", x, 20_000.0, 4, [value] * 16, 5000.0)

    initial_tiles = [
        make_constant_tile(90_000.0, 1.0),
        make_constant_tile(0.0, 2.0) | {"layer": "other"},
    ]
    raster_projection_warp(
        spark, make_data(projected_tiles=assign_ids(initial_tiles, "tile_id")), out_dir
    )
    new_tiles = assign_ids(
        [
            make_constant_tile(300.0, 5.0),
            make_constant_tile(0.0, 10.0),
            make_constant_tile(0.0, 20.0),
        ],
        "tile_id",
    )
    run = Run.of(
        raster_projection_warp,
        spark,
        make_data(projected_tiles=new_tiles),
        out_dir,
        resampling="bilinear",
    )
    assert {
        (layer, round(value, 9)) for layer, value in run.values("layer", "value")
    } == {("people", 20), ("other", 2)}
