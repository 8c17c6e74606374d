import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from terraloom.functions import classes, dates, numbers, text
from terraloom.functions.grids import COMMON_GRID
from terraloom.functions.projections import (
    ANTARCTIC,
    ARCTIC,
    Mollweide,
    PolarStereographic,
    web_mercator,
)
from tests.building import make_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of `expected` to its value."""

    def assert_mapping(column_fn, data_type: str, expected: dict) -> None:
        input_df = make_df(spark, [(value,) for value in expected], f"v {data_type}")
        actual = input_df.select(column_fn(col("v"))).toArrow().column(0).to_pylist()
        assert dict(zip(expected, actual)) == expected

    return assert_mapping


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        [
            "..",
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "1\n",
            "\t1",
            "1 2",
            "٣",
            None,
        ]
    )
    check(
        numbers.to_number,
        "string",
        {" -7.5 ": -7.5, "1e3": 1000.0, "+2": 2.0, **invalid_cases},
    )
    check(
        numbers.to_integer,
        "string",
        {" +07 ": 7, "7.0": None, "2147483648": None, **invalid_cases},
    )


def test_floor_div_is_exact_for_negative_and_large_numbers(check):
    check(
        lambda v: numbers.floor_div(v, 10),
        "bigint",
        {n: n // 10 for n in (-11, -10, -1, 0, 9, 2**63 - 9)},
    )


def test_readable_size(check):
    check(
        numbers.readable_size,
        "bigint",
        {0: "0.0 B", 1024: "1.0 KB", 3 * 2**19: "1.5 MB", 2**61: "2048.0 PB"},
    )


def test_lines(check):
    check(
        text.lines,
        "string",
        {
            "a\r\nb\n": ["a", "b"],
            "a\rb\n\n": ["a\rb", ""],
            "\n": [""],
            "": [],
            None: [],
        },
    )


def test_plain_words_respects_word_boundaries(check):
    check(
        text.plain_words,
        "string",
        {"Don't naïve x2 café a_b": ["don", "t", "a", "b"], "𝒳yz ok": ["ok"]},
    )


def test_character_references_are_decoded_once(check):
    check(
        text.strip_tags,
        "string",
        {"&amp;lt;<i>&lt;b&gt;</i> a < b &copy;": "&lt;<b> a < b &copy;"},
    )


def test_timestamp_conversions_ignore_session_time_zone(check):
    in_dst_gap = datetime(2017, 3, 12, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999500)
    check(
        dates.epoch_millis,
        "timestamp_ntz",
        {in_dst_gap: 1_489_285_800_000, before_epoch: -1},
    )
    expected_iso = {
        in_dst_gap: "2017-03-12T02:30:00.000Z",
        before_epoch: "1969-12-31T23:59:59.999Z",
    }
    check(
        lambda v: dates.format_iso_timestamp(v, millis=True),
        "timestamp_ntz",
        expected_iso,
    )


def test_time_axis_offsets_are_truncated_toward_zero(check):
    expected = {
        -1.5: date(1899, 12, 31),
        -0.5: date(1900, 1, 1),
        59.9: date(1900, 3, 1),
        math.nan: None,
        1e300: None,
    }
    check(
        lambda v: dates.time_axis_date(lit("days since 1900-01-01 00:00:00"), v),
        "double",
        expected,
    )


def test_bin_boundaries(check):
    levels = {-5.0: "low", 0.25: "middle", 1.0: "high", None: None}
    check(
        lambda v: classes.label_by_breaks(v, [0.25, 1], ["low", "middle", "high"]),
        "double",
        levels,
    )
    check(
        lambda v: classes.right_closed_bin(v, [0, 10, 20]),
        "double",
        {0: None, 10: 0, 10.1: 1, 20: 1, 21: None},
    )
    check(
        lambda v: classes.fixed_width_class(v, 20, 5),
        "double",
        {-1: None, 0: 0, 20: 1, 100: 4, 101: None},
    )
    check(
        lambda v: classes.equal_interval_class(v, lit(0), lit(10), 5),
        "double",
        {0: 0, 2: 1, 10: 4},
    )
    check(lambda v: classes.equal_interval_class(v, v, v, 5), "double", {3: 0})


def test_grid_columns_are_zero_based(check):
    check(
        lambda v: COMMON_GRID.cell_of(v, lit(0.0))[1],
        "double",
        {-179.99: 0, -0.01: 4499, 179.99: 8999},
    )


def test_projections_match_published_examples(spark):
    international = PolarStereographic(
        -71, -100, semi_major=6378388.0, semi_minor=6356911.946
    )
    polar, mollweide, mercator, corner = (
        spark.range(1)
        .select(
            international.project(lit(150.0), lit(-75.0)),
            Mollweide(radius=1.0).project(lit(15.0), lit(-50.0)),
            struct(*web_mercator(lit(180.0), lit(85.0511287798))),
            struct(
                *(
                    inverse_fn(lit(-3850e3), lit(5850e3))
                    for inverse_fn in (ARCTIC.longitude, ARCTIC.latitude)
                )
            ),
        )
        .first()
    )
    assert tuple(polar) == pytest.approx((-1540033.6, -560526.4), abs=0.2)
    assert tuple(mollweide) == pytest.approx((0.1788845, -0.9208758), abs=1e-7)
    assert tuple(mercator) == pytest.approx((20037508.34, 20037508.34), abs=0.01)
    assert tuple(corner) == pytest.approx((168.35, 30.98), abs=0.01)


@pytest.mark.parametrize("projection, pole", [(ARCTIC, 1), (ANTARCTIC, -1)])
def test_polar_projections_round_trip(spark, projection, pole):
    coords = [
        (float(lon), pole * float(lat))
        for lon in range(-179, 180, 31)
        for lat in (1, 45, 70, 89)
    ]
    point = projection.project(col("lon"), col("lat"))
    round_trip_df = make_df(spark, coords, "lon double, lat double").select(
        projection.longitude(point.x, point.y), projection.latitude(point.x, point.y)
    )
    assert [tuple(row) for row in round_trip_df.collect()] == [
        pytest.approx(coord, abs=1e-9) for coord in coords
    ]
