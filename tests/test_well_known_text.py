"""Tests for WKT conversion and shape-to-country matching, using round trips and an exact-arithmetic reference."""

import json
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from terraloom.functions.wkt import from_wkt, to_wkt
from terraloom.plans.vectors.countries import match_countries, wkt_country_matches
from terraloom.scratch import stage
from terraloom.sources.outputs import Outputs
from tests.building import Run, make_df
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows

RING = "(0.0 0.0, 4.0 0.0, 4.0 4.0, 0.0 0.0)"
CANONICAL_WKT = [
    "POINT (0.30000000000000004 -1.0E-7)",
    "POINT (-0.0 1.7976931348623157E308)",
    "LINESTRING (1.0 2.0, 1.0 2.0, 3.0 4.0)",
    f"POLYGON ({RING}, {RING})",
    "MULTIPOINT ((1.0 2.0), (3.0 4.0))",
    f"MULTILINESTRING ((1.0 2.0, 3.0 4.0), EMPTY, {RING})",
    f"MULTIPOLYGON (({RING}), EMPTY, ({RING}, {RING}))",
    f"GEOMETRYCOLLECTION (POINT (1.0 2.0), POLYGON ({RING}))",
    "POINT EMPTY",
    "MULTIPOLYGON EMPTY",
    "GEOMETRYCOLLECTION EMPTY",
    "LINESTRING (" + ", ".join(f"{i}.5 1.0" for i in range(20_000)) + ")",
]
NON_CANONICAL_WKT = {
    " point\t(\n+1. .5e1 ) ": "POINT (1.0 5.0)",
    "SRID=4326;Point ZM (1 2 3 4)": "POINT (1.0 2.0)",
    "MULTIPOINT(1 2,3 4)": "MULTIPOINT ((1.0 2.0), (3.0 4.0))",
    "LINESTRINGZ(1 2 9,3 4 9)": "LINESTRING (1.0 2.0, 3.0 4.0)",
    "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(MULTIPOINT(1 2)),POINT EMPTY)": "GEOMETRYCOLLECTION (POINT (1.0 2.0))",
}
MALFORMED_WKT = [
    *(
        None,
        "",
        "s",
        "POINT",
        "POINT ()",
        "POINT (1)",
        "POINT (1 2",
        "POINT (1 2))",
        "POINT (1 2, 3 4)",
        "POINT (1 x)",
    ),
    *(
        "POINT (1e999 0)",
        "POINT (NaN 0)",
        "POINT (1 2) POINT (3 4)",
        "LINESTRING (1 2,)",
        "POLYGON (1 2, 3 4)",
    ),
    *(
        "CIRCLE (1 2)",
        "XPOINT (1 2)",
        "SRID=3857;POINT (1 2)",
        "GEOMETRYCOLLECTION (POINT (1 2), 5)",
    ),
]


def test_wkt_round_trips_and_malformed_input_returns_null(spark):
    expected = (
        {text: text for text in CANONICAL_WKT}
        | NON_CANONICAL_WKT
        | dict.fromkeys(MALFORMED_WKT)
    )
    parsed = stage(
        make_df(spark, [(text,) for text in expected], "wkt string").withColumn(
            "shape", from_wkt("wkt")
        )
    )
    assert dict(as_tuples(parsed.select("wkt", to_wkt("shape")))) == expected
    (shape,) = parsed.filter(col("wkt") == CANONICAL_WKT[0]).select("shape").first()
    assert shape == ("Point", [(0, [[(0.1 + 0.2, -1e-7)]])])


def side(a: tuple, b: tuple, c: tuple) -> int:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def segments(rings: list) -> list:
    return [pair for ring in rings for pair in zip(ring, ring[1:] or ring)]


def intersects(first: tuple, second: tuple) -> bool:
    def is_on_segment(a: tuple, b: tuple, point: tuple) -> bool:
        return side(a, b, point) == 0 and min(a, b) <= point <= max(a, b)

    def any_vertex_covered(
        rings: list, other_dimension: int, other_rings: list
    ) -> bool:
        for point in sum(rings, []):
            upward_edges = [
                sorted(edge, key=lambda vertex: vertex[1])
                for edge in segments(other_rings)
            ]
            n_crossings = sum(
                a[1] <= point[1] < b[1] and side(a, b, point) > 0
                for a, b in upward_edges
            )
            if any(is_on_segment(a, b, point) for a, b in upward_edges) or (
                other_dimension == 2 and n_crossings % 2
            ):
                return True
        return False

    pairs = product(segments(first[1]), segments(second[1]))
    crosses = any(
        side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
        for (a, b), (c, d) in pairs
    )
    return (
        crosses
        or any_vertex_covered(first[1], *second)
        or any_vertex_covered(second[1], *first)
    )


def multi_text(parts: list) -> str:
    def format_list(items: object) -> str:
        return f"({','.join(items)})"

    rings_by_part = [
        [format_list(f"{x} {y}" for x, y in ring) for ring in part] for _, part in parts
    ]
    dimension = parts[0][0]
    keyword = ("MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON")[dimension]
    return keyword + format_list(
        format_list(rings) if dimension == 2 else rings[0] for rings in rings_by_part
    )


def test_country_matches_equal_brute_force_on_integer_grid_with_touching_shapes(
    spark, out_dir
):
    rng = random.Random(1)

    def random_part(dimension: int, size: int) -> tuple:
        x, y = rng.randrange(40), rng.randrange(40)
        if dimension < 2:
            return dimension, [
                [
                    (x + rng.randrange(size), y + rng.randrange(size))
                    for _ in range(1 + 3 * dimension)
                ]
            ]
        corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
        insets = [0, 1] if size > 3 and rng.random() < 0.7 else [0]
        return 2, [
            [
                (x + d + (size - 2 * d) * u, y + d + (size - 2 * d) * v)
                for u, v in corners
            ]
            for d in insets
        ]

    countries = {
        f"C{i}": [random_part(2, rng.choice([1, 2, 9])) for _ in range(4)]
        for i in range(8)
    }
    shapes = [
        [random_part(i % 3, rng.choice([2, 14])) for _ in range(rng.randint(1, 3))]
        for i in range(240)
    ]
    # This closed linestring surrounds every country without intersecting any of them.
    shapes.append([(1, [[(-5, -5), (99, -5), (99, 99), (-5, 99), (-5, -5)]])])
    expected = []
    for shape_id, parts in enumerate(shapes):
        hits = [
            code
            for code, polys in countries.items()
            for poly in polys
            if any(intersects(p, poly) for p in parts)
        ]
        expected.append((shape_id, len(parts), len(hits), sorted(set(hits))))
    matched = match_countries(
        make_df(
            spark, list(enumerate(map(multi_text, shapes))), "shape int, wkt string"
        ),
        make_df(
            spark,
            [(code, multi_text(parts)) for code, parts in countries.items()],
            "iso3 string, wkt string",
        ),
        Outputs(spark, out_dir),
    )
    assert_same_rows(
        matched.select("shape", "n_parts", "n_districts", "countries"), expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql_and_writes_wkt(request, tables):
    runs = request.getfixturevalue(tables)
    run = runs("wkt_country_matches")
    assert_matches_sql(
        run.result.drop_columns("wkt"), "countries_met_by_shapes", runs.data_dir
    )
    assert (
        sorted(row["wkt"] for row in run.output("shape_texts"))
        == run.values("wkt")
        != []
    )


def test_matches_geojson_files_to_custom_countries_and_reports_unreadable_input(
    spark, tmp_path, out_dir
):
    # The shapes and the country, which has an island, are synthetic test data.
    ring = [[10, 10], [11, 10], [11, 11], [10, 10]]
    geometries = [
        {"type": "MultiPoint", "coordinates": [[1, 0.5], [7, 7]]},
        None,
        {"type": "MultiPolygon", "coordinates": [[ring]]},
        {"type": "LineString", "coordinates": [[-1, 0], [0, 0]]},
        {"type": "Point", "coordinates": [None, 1]},
    ]
    body = json.dumps(
        {
            "features": [
                {"type": "Feature", "geometry": geometry} for geometry in geometries
            ]
        }
    )
    (tmp_path / "landed_files/shapes").mkdir(parents=True)
    (tmp_path / "landed_files/shapes/a.json").write_text(body)
    (tmp_path / "landed_files/shapes/cut.json").write_text(body[:-9])
    csv_path = tmp_path / "lands.csv"
    csv_path.write_text(
        f'iso3,wkt\nAAA,"MULTIPOLYGON (({RING}),\n((11 11, 12 11, 12 12, 11 11)))"\nBBB,POLYGON\n'
    )
    run = Run.of(
        wkt_country_matches, spark, str(tmp_path), out_dir, countries_csv=str(csv_path)
    )
    ring_wkt = "(10.0 10.0, 11.0 10.0, 11.0 11.0, 10.0 10.0)"
    assert run.values(
        "shape_kind", "wkt", "n_parts", "n_vertices", "n_districts", "countries"
    ) == [
        ("areas", f"POLYGON ({ring_wkt})", 1, 4, 1, ["AAA"]),
        (
            "lines",
            f"MULTILINESTRING ({ring_wkt}, (-1.0 0.0, 0.0 0.0))",
            2,
            6,
            2,
            ["AAA"],
        ),
        ("points", "MULTIPOINT ((1.0 0.5), (7.0 7.0))", 2, 2, 1, ["AAA"]),
    ]
    unreadable = {
        (row["file_path"], row["feature_no"])
        for row in run.output("unreadable_files_json")
    }
    assert unreadable == {("shapes/a.json", 4), ("shapes/cut.json", None)}
    assert [row["iso3"] for row in run.output("unreadable_countries_json")] == ["BBB"]
