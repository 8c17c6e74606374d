"""Small input tables covering edge cases. All names, values and malformed files are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
NOON = datetime(2017, 12, 20, 12)


def assign_ids(rows: list[dict], id_column: str) -> list[dict]:
    """Assign increasing, non-consecutive IDs to rows, starting below zero."""
    return [{id_column: 3 * index - 6, **row} for index, row in enumerate(rows)]


def make_reading(
    location: str | None, utc: datetime | None, value: float | None, **overrides: object
) -> dict:
    defaults = {
        "city": "Town",
        "country": "NA",
        "parameter": "pm25",
        "unit": "ppm",
        "latitude": 0.1,
        "longitude": 0.1,
    }
    return {
        "location": location,
        "utc": utc,
        "value": value,
        "file_date": (utc or NOON).date(),
        **defaults,
        **overrides,
    }


def _air_readings() -> list[dict]:
    def make_series(
        location: str, n_days: int, hours: range | tuple, **overrides: object
    ) -> list[dict]:
        start = datetime(2017, 12, 1)
        timestamps = [
            start + timedelta(day, hours=hour)
            for day in range(n_days)
            for hour in hours
        ]
        return [make_reading(location, utc, 20.1, **overrides) for utc in timestamps]

    series_with_spike = make_series("Spiky", 15, range(24))
    series_with_spike[100]["value"] = 900.0
    return assign_ids(
        [
            *series_with_spike,
            *make_series("Ten hours", 15, (0, 5, 10)),
            *make_series("Nine hours", 15, (0, 5, 9)),
            *make_series("Fourteen days", 14, (0, 5, 10)),
            *make_series("Stuck", 31, range(0, 24, 2), parameter="o3"),
            make_reading("Corrected", NOON, 2.0, file_date=date(2017, 12, 22)),
            make_reading("Corrected", NOON, 1.0),
            make_reading("Corrected", NOON, 1.0),
            make_reading("Null first", NOON, None),
            make_reading("Null first", NOON, 5.0),
            make_reading("Zeros", NOON, 0.0),
            make_reading("Zeros", NOON, -0.0),
            make_reading(
                "St John's",
                NOON + timedelta(microseconds=1500),
                NAN,
                city=None,
                latitude=0.1234565,
            ),
            make_reading(
                "St John's",
                NOON + timedelta(microseconds=1900),
                INF,
                city="",
                latitude=7.0,
            ),
            make_reading("a_b", NOON, 1.0, city="c"),
            make_reading("a", NOON, 2.0, city="b_c"),
            make_reading(
                "Just in time",
                datetime(2017, 12, 21),
                1.0,
                file_date=date(2017, 12, 31),
            ),
            make_reading(
                "Too late",
                datetime(2017, 12, 20, 23, 59, 59),
                1.0,
                file_date=date(2017, 12, 31),
            ),
            make_reading("Clock change", datetime(2017, 3, 12, 2, 30), 1.0),
            make_reading(
                "Future", datetime(2099, 1, 1), 1.0, file_date=date(2017, 12, 2)
            ),
            make_reading(
                "Before 1970", datetime(1969, 12, 31, 23, 59, 59, 999000), -999.0
            ),
            make_reading("Nowhere", NOON, 3.0, latitude=NAN),
            make_reading("Timeless", None, 3.0),
            make_reading(None, NOON, 3.0, country=None, parameter=None, unit=None),
        ],
        "line_id",
    )


def _countries() -> list[dict]:
    return [
        {
            "iso3": "AAA",
            "name": "Aland",
            "aliases": ["Twin Isles", None, ""],
            "region_group": "North",
        },
        {
            "iso3": "BBB",
            "name": "Côte d'Or",
            "aliases": ["twinisles"],
            "income_group": "low",
            "gdp_start_year": 2002,
        },
        {
            "iso3": "CCC",
            "name": "World",
            "region_group": "North",
            "income_group": "low",
        },
        *({"iso3": f"X{n:02d}", "name": f"Land {n:02d}"} for n in range(34)),
    ]


def _code_lists() -> list[dict]:
    entries = [
        ("census_country", "001", "AAA", None),
        ("census_country", "002", None, None),
        ("census_industry", "000", "None", []),
        ("census_industry", "010", "Land", ["Crops", "Ores"]),
        ("census_industry", "020", None, ["Ores"]),
        ("census_industry", "030", "Unused", ["Shops"]),
        ("census_industry", "040", "Unmapped", None),
        ("indicator", "gdp", "dollars", None),
        ("indicator", "co2_territorial", None, None),
        ("aggregate", "World", None, None),
        ("stop_word", "the", None, None),
        ("organisation", "Sea Office", "SO", None),
        ("organisation", "Plain Trust", None, None),
        ("monitored", "air.001", None, None),
        ("monitored", "sea.2", None, None),
        ("monitored", "a.r", None, None),
    ]
    rows = [
        dict(zip(("list_name", "code", "label", "targets"), entry)) for entry in entries
    ]
    return assign_ids(rows, "list_pos")


def _indicator_records() -> list[dict]:
    def make_series(
        indicator: str, country: str | None, values_by_year: dict, edition: int = 1
    ) -> list[dict]:
        common_fields = {
            "edition_id": edition,
            "indicator": indicator,
            "country": country and {"value": country},
        }
        return [
            {**common_fields, "date_text": year and str(year), "value": value}
            for year, value in values_by_year.items()
        ]

    rows = [
        *make_series(
            "gdp",
            "Aland",
            {1999: 100.0, 2000: 110.0, 2002: 121.0, 2003: 0.0, 2004: 5.0, 2015: 220.0},
        ),
        *make_series(
            "gdp",
            "Aland",
            {
                2000: 90.0,
                2001: NAN,
                "2005Q2": 1.0,
                "2006-01-01T00:00:00Z": 1.0,
                None: 1.0,
            },
        ),
        *make_series(
            "gdp", "Aland", {"2007-02-30T00:00:00Z": INF, "2008\n": 1.0, " 2009": 1.0}
        ),
        *make_series("co2_territorial", "Aland", {1999: 10.0, 2000: 10.0, 2001: 9.0}),
        *make_series("co2_consumption", "Aland", {2000: 0.0, 2014: 4.0, 2015: 8.0}),
        *make_series("gdp", "Côte d'Or", {2000: 1.0, 2002: 50.0, 2015: 100.0}),
        *make_series("co2_territorial", "Côte d'Or", {2016: 1.0}),
        *make_series("gdp", "World", {2000: -1.0}),
        *make_series("gdp", "aland", {2000: 1.0}),
        *make_series("imports", None, {"soon": None}, edition=3),
    ]
    for n in range(34):
        country, growth = f"Land {n:02d}", 1 + n / 10
        rows += make_series("gdp", country, {2000: 1.0, 2015: growth}, edition=2)
        rows += make_series(
            "co2_territorial", country, {2000: 2.0, 2015: 2.0}, edition=2
        )
        rows += make_series(
            "imports", country, {2000: 1.0, 2015: 3 * growth + n % 3}, edition=2
        )
        rows += make_series(
            "derived", country, {2000: 1.0, 2015: 2 * growth}, edition=2
        )
        rows += make_series("constant", country, {2000: 1.0, 2015: 0.1}, edition=2)
        rows += make_series(
            "sparse", country, {2000: float(n > 2), 2015: growth}, edition=2
        )
    return rows


def _market_prices() -> list[dict]:
    def make_series(market: str | None, years: range | list, price_fn) -> list[dict]:
        series_key = {
            "adm0_name": "Aland",
            "adm1_name": "Coast",
            "mkt_name": market,
            "cm_name": "Rice",
        }
        return [
            {
                **series_key,
                "mp_year": year,
                "mp_month": month,
                "mp_price": price_fn(year_index, date(year, month, 1).toordinal()),
            }
            for year_index, year in enumerate(years)
            for month in range(1, 13)
        ]

    rows = [
        *make_series(
            "Spiked",
            range(2003, 2009),
            lambda year_index, day: 10 + day % 7 / 10 + (9 if year_index == 3 else 0),
        ),
        *make_series(
            "Straight", range(2003, 2009), lambda year_index, day: 1000.0 * day
        ),
        *make_series(
            "Short", range(2003, 2005), lambda year_index, day: float(day % 5)
        ),
        *make_series(
            "One year",
            [2010] * 5,
            lambda year_index, day: (1.0, 1.1, 1.2, 1.3, 9.0)[year_index],
        ),
        *make_series(None, [2010], lambda year_index, day: 1.0),
    ]
    invalid_overrides = [
        {"mp_month": 13},
        {"mp_month": 0},
        {"mp_year": 0},
        {"mp_year": None},
        {"mp_price": NAN},
    ]
    return assign_ids(
        rows
        + [
            rows[0] | override for override in [*invalid_overrides, {"adm1_name": None}]
        ],
        "line_id",
    )


def _trade_flows() -> list[dict]:
    def make_flows(kind: str, key_values: tuple, values_by_year: dict) -> list[dict]:
        flow_key = dict(
            zip(
                (
                    "src_country",
                    "src_industry",
                    "category",
                    "dst_country",
                    "dst_industry",
                ),
                key_values,
            )
        )
        return [
            {"flow_year": year, "kind": kind, **flow_key, "value": value}
            for year, value in values_by_year.items()
        ]

    years = (1990, 1991, 1992, 1993, 1994, 1995, 2000)
    return [
        *make_flows(
            "trade",
            ("AAA", "Ores", None, "AAA", "Ores"),
            dict(zip(years, (6, 8, 9, 9, 0, 1, 12))),
        ),
        *make_flows(
            "impact",
            (None, None, "Net CO2", "AAA", "Ores"),
            dict(zip(years, (9, 8, 7, 6, 5, 4, 3))),
        ),
        *make_flows("impact", (None, None, "co2", "AAA", "Ores"), {1990: 100}),
        *make_flows("impact", (None, None, None, "AAA", "Ores"), {1990: 100}),
        *make_flows(
            "trade",
            ("BBB", "Crops", None, "BBB", "Shops"),
            {1990: 501, 2000: 2, 2010: 21},
        ),
        *make_flows(
            "trade",
            ("BBB", "Ores", None, "BBB", "Shops"),
            {1990: 501, 2000: 0, 2010: 21},
        ),
        *make_flows(
            "trade",
            ("BBB", "Shops", None, "BBB", "Shops"),
            {1990: 500, 2000: 2, 2010: 21},
        ),
        *make_flows(
            "trade",
            ("ROW", "Total", None, "BBB", "Shops"),
            {1990: 501, 2000: 2, 2010: 21, 2011: NAN},
        ),
        *make_flows("trade", (None, "Ores", None, "AAA", "Crops"), {2000: 7}),
    ]


def pixel(
    layer: str, band: int, row: int, col: int, value: float | None, **overrides: object
) -> dict:
    return {
        "layer": layer,
        "band": band,
        "px_row": row,
        "px_col": col,
        "value": value,
        **overrides,
    }


def _raster_pixels() -> list[dict]:
    cells_near_origin = [
        (row, col) for row in range(2238, 2252) for col in range(4498, 4522)
    ]
    edge_case_values = [
        1.0,
        -0.0,
        0.0,
        2e6,
        2e6 + 1,
        -9990.0,
        -9991.0,
        1e20,
        NAN,
        INF,
        None,
        7.0,
    ]
    offsets = [-1.5, -0.5, 0.9, 31.0, 59.0, 120.0, 151.0, NAN, None]
    return [
        *(
            pixel("wind", 1, row, col, float(row * col % 11), nodata=3.0)
            for row, col in cells_near_origin
        ),
        *(
            pixel("temperature", 1, row, col, float(col % 4), nodata=3.0)
            for row, col in cells_near_origin
        ),
        *(
            pixel("land_cover", 1, row, col, 4.0)
            for row in (2249, 2250)
            for col in (4499, 4500)
        ),
        *(
            pixel("threat_1", 1, 1, col, value, nodata=7.0)
            for col, value in enumerate(edge_case_values)
        ),
        pixel("threat_2", 1, 1, 0, 5.0, nodata=NAN),
        pixel("threat_3", 2, 9, 9, None),
        *(
            pixel("sea_level", band, 0, 0, value)
            for band, value in [(1, NAN), (2, 255.0), (7, 1.0), (9, 1.0)]
        ),
        *(
            pixel("sea_level", band, 0, 1, value)
            for band, value in [(1, None), (11, 1.0)]
        ),
        *(
            pixel(
                "sea_ice",
                band,
                1,
                col,
                value,
                time_units="days since 2017-01-01 06:00",
                time_offset=offset,
            )
            for band, offset in enumerate(offsets, 1)
            for col, value in enumerate([float(band), -32767.0])
        ),
        pixel(
            "sea_ice",
            20,
            1,
            0,
            1.0,
            time_units="days since 2017-02-30",
            time_offset=999.0,
        ),
        pixel(
            "sea_ice",
            21,
            1,
            0,
            1.0,
            time_units="hours since 2017-01-01",
            time_offset=999.0,
        ),
    ]


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in (*vertices, vertices[0])]


def make_rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


STORY_DATES = {
    "2016": "2016-01-01T00:00:00Z",
    "201602": "2016-02-01T00:00:00Z",
    "20160229": "2016-02-29T00:00:00Z",
    " 2015-01-02 ": "2015-01-02T00:00:00Z",
    "2015-01-01": "2015-01-01T00:00:00Z",
    "2017-03-12 02:30:00": "2017-03-12T02:30:00Z",
    "2016-12-31T18:30:00-08:00": "2017-01-01T02:30:00Z",
    "1969-12-31T23:59:59Z": "1969-12-31T23:59:59Z",
    "05-mAR-69": "2069-03-05T00:00:00Z",
    "05-Mar-70": "1970-03-05T00:00:00Z",
    "2016.250": "2016-04-01T12:00:00Z",
    "2015.999999999": "2016-01-01T00:00:00Z",
    "0869-07-13": "0869-07-13T00:00:00Z",
    "20150229": None,
    "201613": None,
    "2016-06-01T10:00:60Z": None,
    "2016-06-01T10:00:00": None,
    "31-Foo-16": None,
    "spring of 2016": None,
    "": None,
    None: None,
}


def _geo_features() -> list[dict]:
    def make_point(
        layer: str, x: float | None, y: float | None, **props: object
    ) -> dict:
        return {"layer": layer, "longitude": x, "latitude": y, "props": props or None}

    def make_shape(
        layer: str, rings: list | None, file_date: date | None = None, **props: object
    ) -> dict:
        return {
            "layer": layer,
            "rings": rings,
            "file_date": file_date,
            "props": props or None,
        }

    plume = [make_rectangle(0.1, 0.0, 0.3, 0.3)]
    antimeridian_crossing = [
        {"x": -1.1e6, "y": 1e6},
        {"x": NAN, "y": 0.0},
        None,
        {"x": -1e6, "y": 1.1e6},
    ]
    return assign_ids(
        [
            *(
                make_point("story", 0.1, 0.1, kind="flood", date_text=text)
                for text in STORY_DATES
            ),
            make_shape(
                "district",
                [
                    make_rectangle(0.01, 0.01, 0.41, 0.41),
                    make_rectangle(0.15, 0.15, 0.29, 0.29),
                ],
                name="Holed",
            ),
            make_shape(
                "district",
                [
                    make_ring(
                        (0.41, 0.01),
                        (0.81, 0.01),
                        (0.513, 0.2),
                        (0.81, 0.41),
                        (0.41, 0.41),
                    )
                ],
            ),
            make_shape(
                "district",
                [make_rectangle(-90.0, -60.0, 0.0, 0.0)],
                name="001000001",
                iso3="AAA",
            ),
            make_shape(
                "district",
                [make_rectangle(-9.0, 1.0, -8.9999, 1.0001)],
                name="001000002",
                iso3="AAA",
            ),
            make_shape("district", None, name="No rings"),
            make_shape("district", [[], None], name="Empty rings"),
            *(
                make_point("story", x, y)
                for x, y in [
                    (0.41, 0.2),
                    (0.41, 0.41),
                    (0.2, 0.2),
                    (0.15, 0.2),
                    (0.7, 0.2),
                ]
            ),
            *(
                make_point("story", x, y, kind="flood", date_text="2017-01-01")
                for x, y in [(NAN, 0.1), (1, 90), (None, 1)]
            ),
            *(
                make_point("bleaching", x, y, obs_year=2016)
                for x, y in [(-179.99, 0), (-179.99, 0), (0, -0.01), (-180, 0)]
            ),
            make_point("bleaching", 1.0, 1.0),
            *(
                make_point("plant", 1.0, 2.0, kind="Hydro", amount=mw, iso3="AAA")
                for mw in (69000.0, 477.0, 476.9, NAN)
            ),
            make_point("plant", 3.0, 4.0, kind="hydro", amount=500.0),
            make_point("plant", None, 4.0, kind="Wind", amount=500.0, iso3="BBB"),
            *(
                make_point("market", x, 1.0, name="Spiked")
                for x in (1.0, 1.0, 2.0, NAN)
            ),
            make_shape("smoke", plume, date(2017, 12, 20), start_ts=NOON, end_ts=NOON),
            make_shape(
                "smoke",
                plume,
                date(2017, 12, 20),
                start_ts=datetime(1900, 1, 1),
                end_ts=datetime(2200, 1, 1),
            ),
            make_shape(
                "smoke",
                plume,
                date(2008, 1, 4),
                start_ts=NOON,
                end_ts=datetime(2017, 1, 1),
            ),
            make_shape("smoke", plume, date(2008, 1, 3), start_ts=NOON),
            make_shape("smoke", None, date(2018, 1, 1)),
            make_shape("smoke", plume),
            make_shape(
                "ice_edge",
                [None, [], antimeridian_crossing],
                kind="arctic",
                date_text="01",
                name="0",
            ),
            make_shape(
                "ice_edge",
                [[{"x": 5.0, "y": 5.0}]],
                kind="arctic",
                date_text="01",
                name="0",
            ),
            make_shape(
                "ice_edge",
                [[{"x": 0.0, "y": -1e6}]],
                kind="antarctic",
                date_text="01",
                name="0",
            ),
            make_shape("ice_edge", None, kind="antarctic", date_text="02", name="0"),
            make_shape(
                "ice_edge",
                [antimeridian_crossing],
                kind="Arctic",
                date_text="01",
                name="1",
            ),
        ],
        "feature_id",
    )


def make_landed_rows(bodies: dict[str, object]) -> list[dict]:
    """Build landed-file rows with increasing modification times. List and dict bodies are serialized as JSON."""
    serialized = {
        path: json.dumps(body) if isinstance(body, list | dict) else body
        for path, body in bodies.items()
    }
    return [
        {
            "file_path": path,
            "modified_at": NOON + timedelta(minutes=index),
            "size_bytes": 1000,
            "body": body,
        }
        for index, (path, body) in enumerate(serialized.items())
    ]


def _landed_files() -> list[dict]:
    def make_asylum_record(
        origin: str | None, year: int | None, month: int, value: object
    ) -> dict:
        return {
            "country_of_origin": origin,
            "country_of_asylum": "Host",
            "year": year,
            "month": month,
            "value": value,
        }

    def make_station(location: str, *measurements: tuple, **overrides: object) -> dict:
        records = [
            {"parameter": "pm25", "lastUpdated": time, "value": value}
            for time, value in measurements
        ]
        defaults = {
            "location": location,
            "city": "Town",
            "country": "NA",
            "coordinates": {"latitude": 1, "longitude": 2},
        }
        return {**defaults, "measurements": records, **overrides}

    def make_feature(geometry_type: str, coordinates: list) -> dict:
        return {"geometry": {"coordinates": coordinates, "type": geometry_type}}

    def make_bbox_ring(*bounds: float) -> list[list[float]]:
        return [[vertex["x"], vertex["y"]] for vertex in make_rectangle(*bounds)]

    noon = "2017-12-20T12:00:00.000Z"
    material_flow_lines = [
        f"C{n};{flow};M;G;2015;{value}"
        for n in range(33)
        for flow, value in (("A", n), ("B", 2 * n + n % 4), ("C", 5), ("D", 3 * n))
    ]
    return make_landed_rows(
        {
            "asylum/a.json": [
                *(
                    make_asylum_record("Home", 2016, 2, value)
                    for value in (5, 5, "12", "*", None, 1.5)
                ),
                make_asylum_record("Host", 2015, 2, 3),
                make_asylum_record(None, 1998, 12, 1),
                make_asylum_record("Home", 2016, 13, 1),
                make_asylum_record("Home", None, 1, 1),
                None,
            ],
            "asylum/cut.json": json.dumps([make_asylum_record("Cut", 2016, 1, 1)] * 2)[
                :-20
            ],
            "asylum/object.json": make_asylum_record("Object", 2016, 1, 1),
            "asylum/trailing.json": json.dumps(
                [make_asylum_record("Trailing", 2016, 1, 1)]
            )
            + " junk",
            "asylum/null.json": None,
            "displaced/z.json": [
                {
                    "country_iso": "AAA",
                    "year": 2016,
                    "country_of_origin": {"refugees": None},
                }
            ],
            "displaced/a.json": [
                {
                    "country_iso": "AAA",
                    "year": 2016,
                    "country_of_origin": {"refugees": 9, "other kind": 2},
                },
                {
                    "country_iso": "AAA",
                    "year": 1998,
                    "country_of_asylum": {"refugees": 1},
                },
                {
                    "country_iso": None,
                    "year": 2016,
                    "country_of_asylum": {"refugees": 1},
                },
            ],
            "displaced/invalid.json": {"code": "InvalidContent"},
            "latest/1.json": {
                "results": [
                    make_station(
                        "Fresh",
                        (noon, None),
                        (noon, 2),
                        ("pending", 3),
                        ("2017-02-30T00:00:00.000Z", 4),
                    ),
                    make_station(
                        "Corrected", (noon, 5), ("2017-12-20T12:00:00.001Z", 6)
                    ),
                    make_station("Nowhere", (noon, 7)),
                    make_station("Unplaced", (noon, 8), coordinates=None),
                    None,
                ]
            },
            "latest/error.json": "<html>502</html>",
            "shapes/1.json": {
                "features": [
                    {"geometry": None},
                    make_feature("LineString", make_bbox_ring(0, 0, 1, 1)),
                    make_feature("Point", [0.41, 0.2, 99]),
                    make_feature("Polygon", [make_bbox_ring(0.2, 0.2, 0.25, 0.25)]),
                    make_feature(
                        "Polygon",
                        [
                            make_bbox_ring(-170, -80, 170, 80),
                            make_bbox_ring(-100, -70, 100, 70),
                        ],
                    ),
                    make_feature("Polygon", [make_bbox_ring(0.05, -1, 0.06, 1)]),
                    make_feature("Polygon", []),
                ]
            },
            "census/1.dat": "0011990001000001010\r\n" * 2
            + "0011990001000002020 extra\n0012000001000001010\n"
            "0012000001000003000\n0012000001000003040\n0021990002000001020\n"
            "00119900010\n\n0011990001000001999\n9991990001000001010\n001199000100000x010",
            "feeds/sea/x_V4_1.txt": "2001 1 1 1\n",
            "feeds/sea/x_V4_2.txt": "HDR 2000 1 1\r\n \t2016\t2  29 1e1 \n2016 2 29 2\n2015 2 29 3\n2016 3 1 n/a\n"
            "2016 3 2\n2016 3 3 1 1\n1868 2 7 4\n1868 2 6 5\n10000 1 1 6\n",
            "feeds/sea/y_v4.txt": "2002 1 1 1\n",
            "feeds/ice/a_V4.txt": "2003 1 1 1\n",
            "feeds/ice/b_V4.txt": "",
            "feeds/V4/a.txt": "2004 1 1 1\n",
            "tsunami/1.tsv": "ID\n1\t869\t7\t13\n\n2\t1582\t10\t10\t0\t0\t59.9\tAland\t1.5\tmore\r\nx\t-12\n"
            "4\t2000\t1\t1\t24\n5\t2000\t2\t30\n6\t2000\tMay\n7\t2000\t1\t1\t1\t1\t60\n",
            "ocean/1.csv": "year,latitude,longitude,depth,ph\n2000,-90,-180,10,8\n2000,-90,-180,0.1,7\n"
            "2001,89.5,179.9,5500,7.5\n2000,90,0,5,8\n2000,0,180,5,8\n2000,0,0,0,8\n2000,0,0,5501,8\n"
            "2000,0,0,5,-9999\n2000,0,0,5,NaN\n2000.0,0,0,5,8\n2000,0,0,5,8,1\n2000,0,0,5\n",
            "materials/1.csv": "\n".join(
                [
                    *material_flow_lines,
                    "Lone;E;M;G;2015;1",
                    ";A;M;G;2015;1",
                    "C0;A;M;G;2014;99",
                ]
            ),
            "investments/1.csv": "id,iso,name,title,flow,year,usd\r\n"
            '1,AAA,Aland,"Dam, ""big""\r\nphase",Loan,2005,1e3\r\n'
            ',AAA,,"",Grant, 2005 ,secret\n3,ZZZ,Zed, padded ,Loan,n/a,5\n4,,Nobody,t,Loan,2005,5\n5,AAA,short\n'
            "\n6,AAA,Aland,t,Loan,2005,5,long\n7,ZZZ,Zed,t,Loan,2006,",
            "edits/1.txt": "*layer id*: l0\n*name*: No dataset\n~end_layer~\nds id: d1\n*layer id*: l0\n*name*: Older\n"
            "*description*: Older\n~end_layer~\n",
            "edits/2.txt": "ds id:  d1 \r\n*layer id*: l0\r\n*name*: New: name \r\n*name*: Second\r\n~end_layer~\r\n"
            "*description*: Outside\n*layer id*: l1\n*name*: Cut off\n*layer id*: unknown\n~end_layer~\n"
            "*layer id*: l2\nds id: d2\n~end_layer~\n*layer id*: l1\n*name*: Unfinished\n",
            "codes/1.txt": "Aland\r\nAAA\r\n1\r\n\n\n\nLast\nLLL\n",
            "codes/2.txt": "Aland\nAAA\n1\nAlone\n",
            "codes/3.txt": "",
            "archive/sea_2/from_air_001.tif": None,
            "archive/sea_2/": None,
            "archive/AIR_001.zip": None,
            "loose": None,
        }
    )


def sheet(
    book_id: int, kind: str, name: str, rows: list[list], top: int = 0, left: int = 0
) -> list[dict]:
    return [
        {
            "book_id": book_id,
            "kind": kind,
            "sheet": name,
            "row_no": row_no,
            "col_no": col_no,
            "cell": cell,
        }
        for row_no, row in enumerate(rows, top)
        for col_no, cell in enumerate(row, left)
    ]


def _sheet_cells() -> list[dict]:
    calendar = [
        ["Aland"],
        ["Harvested too early", "2005"],
        ["Irrigated crops"],
        [None, "area", "J", "F"],
        ["Rice", "1.5", "0.5", "1.5", "2.5", "..", "-0.4"],
        [None, "7"],
        ["Irrigated crops", "x"],
        ["Harvested area", "10"],
        ["Irrigated", "11", "3.5"],
        [],
        ["Narrative:"],
        ['Two\nlines, "quoted" '],
    ]
    emissions = [
        [None, "Aland", None, "ALAND", "Empty", "Atlantis", "T1", "T2", "T3"],
        ["2000", "1", "2", "..", None, "4", "9", "9", "9"],
        ["2001"],
        ["2002 ", "5", None, "5"],
        ["2003", "6", None, "7"],
        ["2004", "8"],
        ["2005", "9"],
        ["2006"],
    ]
    by_code = [
        [
            "country",
            "iso",
            "iso",
            "yr_2000",
            "pop_2001",
            "yr_2000",
            "YR_2002",
            "yr_total",
            "unused",
        ],
        ["Aland", "aaa", "AAA", "1", "..", "2", "3", "b", ".."],
        ["Twin Isles", "BBB", None, " 1e1", "x", None, None, "a"],
        [None, None],
        [None, None, None, None, None, None, None, "b"],
    ]
    by_name = [
        ["country"],
        ["CÔTE D’OR "],
        ["Twin isles"],
        ["Cote d'Or"],
        ["Greater Aland World"],
        [" "],
    ]
    tracking = [
        ["code"],
        ["air.1", "old", "d1"],
        ["air.2", "d2"],
        ["se"],
        [None, "d3"],
        ["air.0", "d1"],
    ]
    metadata = [
        ["code"],
        ["air.0", "d1", None, "First", "5 x 5", None],
        ["air.0", "d1", "en", None, "1 km GRID", ""],
        ["air.2", "d2", "fr", "Texte", "5 X 5", ""],
        ["air.9", "gone", "en", "Stale"],
        ["se", None],
    ]
    return [
        *sheet(1, "calendar", "AAA shifted", calendar, left=1),
        *sheet(1, "calendar", "BBB unfinished", calendar[:7]),
        *sheet(1, "emissions", "territorial", emissions, top=14),
        *sheet(1, "emissions", "consumption", [[None, "aland"], ["2000", "1"]], top=14),
        *sheet(1, "emissions", "notes", [[None]]),
        *sheet(1, "wide", "by code", by_code),
        *sheet(1, "wide", "by name", by_name),
        *sheet(2, "wide", "by name", [["Country", "pop_2000"], ["Aland", "1"]]),
        *sheet(1, "tracking", "tracking", tracking),
        *sheet(1, "metadata", "metadata", metadata),
    ]


def _catalog_datasets() -> list[dict]:
    national_metadata = {
        "lang": "en",
        "spatial_resolution": "National",
        "frequency": "Annual",
    }
    return [
        {
            "dataset_id": "d1",
            "name": "WildFIRE risk",
            "metadata": [
                None,
                {"lang": "es", "description": "Floods"},
                {
                    **national_metadata,
                    "source_orgs": " Sea Office (old)/Plain Trust//Who (W)/Who",
                },
                {"lang": "en", "source_orgs": "Second"},
            ],
            "layers": [
                {"id": "l0", "name": "Old", "description": "Kept"},
                {"id": "l1"},
                None,
                {"id": "l2"},
            ],
            "widgets": [
                {"id": "w0", "published": False},
                {"id": "w1"},
                None,
                {"id": "w0", "published": False},
            ],
            "tags": ["a", "a", None],
        },
        {
            "dataset_id": "d2",
            "metadata": [{"lang": "en"}, national_metadata, {"description": "fire"}],
            "layers": [],
        },
        {"dataset_id": "d3"},
    ]


def make_pledge(file_name: str, names: list, html: str | None = None) -> dict:
    entities = [
        {"name": name, "salience": 0.5} if isinstance(name, str) else name
        for name in names
    ]
    return {"file_name": file_name, "html": html, "entities": entities}


def _pledge_documents() -> list[dict]:
    html = (
        "<title>T</title><!-- <h3>gone</h3>\n--><script>1 < 2</script><H3\nclass='x'> A&amp;lt;<b>B</b></H3 >"
        " one\r\n\ttwo&nbsp;&copy; 🌍<h30>still</h3><h3>Open"
    )
    invalid_entities = [
        None,
        {"salience": 1.0},
        {"name": "zero", "salience": 0.0},
        {"name": "x", "salience": NAN},
    ]
    documents = [
        make_pledge(
            "AAA-1-EN.html",
            [
                "Trees",
                "TREES",
                "sea ice",
                "the",
                "co2",
                "café",
                "",
                "line\n",
                *invalid_entities,
            ],
            html,
        ),
        make_pledge("AAA-2-EN.html", ["trees", "sea ice", "trees "]),
        make_pledge("BBB-1-EN.html", ["trees", "wind", "sun"], ""),
        make_pledge("ZZZ-1-EN.html", ["alone"]),
        make_pledge("AAA-1-FR.html", ["arbres"]),
        {"file_name": "EN.html"},
    ]
    return assign_ids(documents, "document_id")


def _documents() -> list[dict]:
    rows = [
        ("en", "web", "The cat's co-op, CAT café x2 café"),
        ("en", "web", "cat"),
        ("en", None, "dog"),
    ]
    rows += [("de", "web", "Hund"), ("en", "web", None), ("en", "web", "")]
    return assign_ids(
        [dict(zip(("lang", "source", "text"), row)) for row in rows], "doc_id"
    )


def make_tile(
    file_name: str,
    top: int | None,
    left: int,
    width: int,
    pixels: list | None,
    **overrides: object,
) -> dict:
    grid_fields = {"top_row": top, "left_col": left, "width": width, "pixels": pixels}
    return {"layer": "lights", "file_name": file_name, **grid_fields, **overrides}


def _raster_tiles() -> list[dict]:
    tiles = [
        make_tile("b", 0, 0, 2, [1.0, -1.0, NAN], nodata=-1.0),
        make_tile("Z", 0, 0, 2, [2.0, 2.0, None, -1.0]),
        make_tile("b", 0, 0, 1, [3.0]),
        make_tile("é", 4499, 8999, 2, [4.0, 5.0, 6.0]),
        make_tile("a", -1, -1, 2, [7.0, 7.0, 7.0, INF]),
        *(
            make_tile("z", top, 0, width, pixels)
            for top, width, pixels in [(None, 1, [9.0]), (0, 0, [9.0]), (0, 1, None)]
        ),
    ]
    return assign_ids(tiles, "tile_id")


def make_projected_tile(
    crs: str | None,
    x: float | None,
    y: float,
    width: int,
    pixels: list | None,
    cell_size: float,
) -> dict:
    grid_fields = {
        "origin_x": x,
        "origin_y": y,
        "cell_size": cell_size,
        "width": width,
        "pixels": pixels,
    }
    return {"layer": "people", "crs": crs, "nodata": -1.0, **grid_fields}


def _projected_tiles() -> list[dict]:
    tiles = [
        make_projected_tile("ESRI:54009", 0.0, 5000.0, 2, [1.0, 2.0], 5000.0),
        make_projected_tile("ESRI:54009", 0.0, 5000.0, 2, [3.0, -1.0], 5000.0),
        make_projected_tile("ESRI:54009", 17e6, 8e6, 2, [4.0, 4.0, None], 5000.0),
        make_projected_tile("ESRI:54009", None, 0.0, 1, [5.0], 5000.0),
        make_projected_tile("ESRI:54009", 0.0, 0.0, 0, [5.0], 5000.0),
        make_projected_tile("EPSG:3411", 0.0, 0.0, 1, None, 5000.0),
        make_projected_tile(None, 0.0, 0.0, 1, [6.0], 5000.0),
    ]
    return assign_ids(tiles, "tile_id")


_POLARITIES = {
    "good": 1.0,
    "harmful": -0.5,
    "costly": -0.25,
    "pollution": -1.0,
    "is": 0.0,
    "and": NAN,
}
SENTIMENT_LEXICON = [
    *(
        {"word": word, "polarity": polarity, "reverses": False}
        for word, polarity in _POLARITIES.items()
    ),
    *({"word": word, "reverses": True} for word in ("not", "isn't", "reduces")),
]

EDGE_CASE_TABLES = {
    "air_readings": _air_readings(),
    "countries": _countries(),
    "code_lists": _code_lists(),
    "indicator_records": _indicator_records(),
    "market_prices": _market_prices(),
    "trade_flows": _trade_flows(),
    "raster_pixels": _raster_pixels(),
    "geo_features": _geo_features(),
    "landed_files": _landed_files(),
    "sheet_cells": _sheet_cells(),
    "catalog_datasets": _catalog_datasets(),
    "pledge_documents": _pledge_documents(),
    "documents": _documents(),
    "raster_tiles": _raster_tiles(),
    "projected_tiles": _projected_tiles(),
    "opinion_words": SENTIMENT_LEXICON,
}
