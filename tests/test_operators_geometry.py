"""Spatial operators checked against brute force. Coordinates are binary fractions, so boundary contact is common and exact."""

import math
import random
from itertools import product

import numpy as np
import pytest

from terraloom.functions.grids import Grid
from terraloom.functions.projections import ANTARCTIC, ARCTIC, Geographic, Mollweide
from terraloom.operators.rasterize import join_runs, rasterize_to_runs
from terraloom.operators.resample import regrid_nearest, warp
from terraloom.operators.spatial import points_in_polygons, join_intersecting_shapes
from terraloom.sources.inputs import RINGS_TYPE
from tests.awkward_rows import make_ring
from tests.building import make_df
from tests.comparing import as_tuples, assert_same_rows


def edges(shape: list) -> list[tuple]:
    return [(a, b) for ring in shape for a, b in zip(ring, ring[1:] + ring[:1])]


def turn(a: tuple, b: tuple, p: tuple) -> float:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def covers(shape: list, p: tuple) -> bool:
    if any(turn(a, b, p) == 0 and min(a, b) <= p <= max(a, b) for a, b in edges(shape)):
        return True
    return (
        sum(
            (a[0] > p[0]) != (b[0] > p[0]) and turn(min(a, b), max(a, b), p) < 0
            for a, b in edges(shape)
        )
        % 2
        == 1
    )


def intersects(left: list, right: list) -> bool:
    edge_crossings = (
        turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
        for (a, b), (c, d) in product(edges(left), edges(right))
    )
    return any(
        covers(a, p) for a, b in [(left, right), (right, left)] for p, _ in edges(b)
    ) or any(edge_crossings)


def random_shapes(seed: int, n: int) -> list[list]:
    """Generate points, slivers and self-intersecting polygons of widely varying sizes, some with a second ring."""
    rng, shapes = random.Random(seed), []
    for _ in range(n):
        max_offset, x, y = (
            rng.choice([1, 3, 10, 60]),
            rng.randint(-20, 20),
            rng.randint(-20, 20),
        )
        shapes.append(
            [
                [
                    (
                        (x + rng.randint(-max_offset, max_offset)) / 4,
                        (y + rng.randint(-max_offset, max_offset)) / 4,
                    )
                    for _ in range(ring_size)
                ]
                for ring_size in rng.choice([[1], [3], [5], [6, 4], [40]])
            ]
        )
    return shapes


def make_shapes_df(spark, shapes: list, id_col: str):
    rows = [
        (i, [make_ring(*vertices) for vertices in shape])
        for i, shape in enumerate(shapes)
    ]
    return make_df(
        spark, [*rows, (-1, None), (-2, [[]])], f"{id_col} int, rings {RINGS_TYPE}"
    )


def test_points_in_polygons(spark):
    shapes = random_shapes(1, 25)
    points = [(x / 4, y / 4) for x in range(-24, 24) for y in range(-24, 24, 2)]
    result_df = points_in_polygons(
        make_df(spark, points, "x double, y double"),
        "x",
        "y",
        make_shapes_df(spark, shapes, "id"),
    )
    assert_same_rows(
        result_df,
        [(*p, i) for i, shape in enumerate(shapes) for p in points if covers(shape, p)],
    )


def test_points_in_detailed_polygon_spanning_many_cells(spark):
    def make_wavy_ring(radius: float, n: int) -> list[tuple]:
        polar_coords = (
            (radius + math.sin(18 * math.pi * k / n), 2 * math.pi * k / n)
            for k in range(n)
        )
        return [
            (round(8 * r * math.cos(angle)) / 8, round(8 * r * math.sin(angle)) / 8)
            for r, angle in polar_coords
        ]

    shape = [make_wavy_ring(6, 900), make_wavy_ring(2, 200)]
    points = [(x / 2, y / 4) for x in range(-15, 16) for y in range(-30, 31)]
    result_df = points_in_polygons(
        make_df(spark, points, "x double, y double"),
        "x",
        "y",
        make_shapes_df(spark, [shape], "id"),
    )
    assert_same_rows(result_df, [(*p, 0) for p in points if covers(shape, p)])


def test_join_intersecting_shapes(spark):
    left = random_shapes(2, 50)
    right = random_shapes(3, 50)
    result_df = join_intersecting_shapes(
        make_shapes_df(spark, left, "a"), make_shapes_df(spark, right, "b")
    )
    assert_same_rows(
        result_df,
        [
            (a, b)
            for a, b in product(range(50), repeat=2)
            if intersects(left[a], right[b])
        ],
    )


@pytest.mark.parametrize("all_touched", [False, True])
def test_rasterize_to_runs(spark, all_touched):
    grid = Grid(west=-33.0, north=4.0, cell=0.5, n_rows=16, n_cols=76)
    shapes = random_shapes(4, 25)
    cells = list(product(range(grid.n_rows), range(50, grid.n_cols)))

    def includes_cell(shape: list, row: int, col: int) -> bool:
        x, y = grid.west + col / 2, grid.north - row / 2
        if all_touched:
            return intersects(
                shape, [[(x, y), (x + 0.5, y), (x + 0.5, y - 0.5), (x, y - 0.5)]]
            )
        return covers(shape, (x + 0.25, y - 0.25))

    runs = rasterize_to_runs(
        make_shapes_df(spark, shapes, "id"), "id", grid, all_touched=all_touched
    )
    result_df = join_runs(make_df(spark, cells, "px_row int, px_col int"), runs)
    assert_same_rows(
        result_df,
        [
            (*cell, i)
            for i, shape in enumerate(shapes)
            for cell in cells
            if includes_cell(shape, *cell)
        ],
    )


def make_pixels_df(spark, grid: Grid):
    rows = [
        (1, row, col, 1000.0 * row + col)
        for row in range(grid.n_rows)
        for col in range(grid.n_cols)
    ]
    return make_df(spark, rows, "band int, px_row int, px_col int, value double")


@pytest.mark.parametrize("degrees", [4, 10, 20, 45])
def test_regridding_to_finer_and_coarser_cells(spark, degrees):
    source = Grid.world(10)
    target = Grid.world(degrees)
    result_df = regrid_nearest(make_pixels_df(spark, source), source, target).select(
        "out_row", "out_col", "value"
    )
    expected = [
        (row, col, 1000.0 * ((row + 0.5) * degrees // 10) + (col + 0.5) * degrees // 10)
        for row, col in product(range(target.n_rows), range(target.n_cols))
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "projection, source",
    [
        (Mollweide(), Grid(-18.1e6, 9.1e6, 0.5e6, 37, 73)),
        (ARCTIC, Grid(-3.85e6, 5.85e6, 0.25e6, 45, 30)),
        (ANTARCTIC, Grid(-4e6, 4e6, 0.25e6, 32, 32)),
    ],
)
def test_warp_fills_exactly_the_cells_centred_within_source_extent(
    spark, projection, source
):
    target = Grid.world(1.5)
    cells_df = make_df(
        spark, list(product(range(target.n_rows), range(target.n_cols))), "r int, c int"
    )
    centres_df = cells_df.withColumn(
        "p", projection.project(target.x(cells_df.c + 0.5), target.y(cells_df.r + 0.5))
    )
    expected = []
    for out_row, out_col, x, y in as_tuples(centres_df.select("r", "c", "p.*")):
        row = math.floor((source.north - y) / source.cell)
        col = math.floor((x - source.west) / source.cell)
        if 0 <= row < source.n_rows and 0 <= col < source.n_cols:
            expected.append((1, out_row, out_col, 1000.0 * row + col))
    assert_same_rows(
        warp(make_pixels_df(spark, source), ["band"], source, projection, target),
        expected,
    )


def test_bilinear_warp_reproduces_plane_and_preserves_nulls(spark):
    source = Grid(0.0, 8.0, 1.0, 8, 8)
    target = Grid.world(0.5)
    pixels_df = make_pixels_df(spark, source).replace(0.0, None, "value")
    warped_df = warp(pixels_df, ["band"], source, Geographic(), target, "bilinear")
    values = np.full((16, 16), np.inf)
    for _, row, col, value in as_tuples(warped_df):
        values[row - 164, col - 360] = np.nan if value is None else value
    source_coords = np.arange(16) / 2 - 0.25
    assert values[3:15, 3:15] == pytest.approx(
        np.add.outer(1000 * source_coords, source_coords)[3:15, 3:15]
    )
    assert np.isnan(values[:2, :2]).all() and np.isfinite(values).sum() == 16 * 16 - 4
