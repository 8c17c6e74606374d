"""Tests that run jobs on small synthetic inputs and check hand-computed results."""

import math
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest

from terraloom.jobs import all_jobs
from terraloom.sources.outputs import Outputs
from tests.awkward_rows import (
    NAN,
    NOON,
    make_landed_rows,
    assign_ids,
    pixel,
    make_reading,
    make_rectangle,
    sheet,
)
from tests.building import Run
from tests.comparing import as_tuples, assert_same_rows, query_duckdb

COUNTRIES = [{"iso3": name * 3, "name": name} for name in "ABC"]


@pytest.fixture
def run(spark, make_data, out_dir):
    return lambda name, **tables: Run.of(
        all_jobs()[name], spark, make_data(**tables), out_dir
    )


def records(indicator: str, country: str, values: dict) -> list[dict]:
    common_fields = {
        "edition_id": 1,
        "indicator": indicator,
        "country": {"value": country},
    }
    return [
        {**common_fields, "date_text": str(year), "value": value}
        for year, value in values.items()
    ]


def listed(list_name: str, labels: dict) -> list[dict]:
    return [
        {"list_name": list_name, "code": code, "label": label, "list_pos": 0}
        for code, label in labels.items()
    ]


def features(layer: str, *rows: dict) -> list[dict]:
    return [
        {"feature_id": feature_id, "layer": layer, **row}
        for feature_id, row in enumerate(rows)
    ]


def test_missing_days(run):
    rows = [
        make_reading("A", datetime(2017, 12, day, 23, 59), None)
        for day in range(21, 32)
        if day != 25
    ]
    missing = run(
        "air_missing_days",
        air_readings=assign_ids([*rows, make_reading("B", None, 1.0)], "line_id"),
    )
    all_days = [("B", date(2017, 12, day)) for day in range(22, 32)]
    assert_same_rows(missing.result, [("A", date(2017, 12, 25)), *all_days])


def test_count_window_stats(run):
    rows = [
        make_reading(
            "A", NOON + timedelta(days=n * n), 8.0 if n == 0 else 0.0, line_id=n
        )
        for n in range(9)
    ]
    stats = run("air_count_window_stats", air_readings=rows)
    windows_with_first_row = [
        (n, n + 4, 8 / (n + 4), 8 * math.sqrt(n + 3) / (n + 4)) for n in range(5)
    ]
    assert_same_rows(
        stats.result,
        windows_with_first_row + [(n, 13 - n, 0.0, 0.0) for n in range(5, 9)],
    )


def test_duplicate_audit(run):
    rows = [
        make_reading(
            "A", NOON, 1.0, line_id=1, city=None, file_date=date(2017, 12, 21)
        ),
        make_reading("A", NOON, 2.0, line_id=2, city=""),
        *(
            make_reading("B", NOON, value, line_id=line_id)
            for line_id, value in ((3, 1.0), (4, NAN))
        ),
        make_reading("b", NOON, 1.0, line_id=5),
    ]
    expected = [
        (2, 2, 1, 2, True),
        (1, 2, 2, 2, True),
        (3, 3, 1, 2, False),
        (4, 3, 2, 2, False),
    ]
    assert_same_rows(run("air_duplicate_audit", air_readings=rows).result, expected)


def test_acronym_cleanup(run):
    metadata = [
        {"lang": "fr", "source_orgs": "Autre"},
        {"lang": "en", "source_orgs": "Big Bank (old)/ Club /New"},
    ]
    organisations = listed("organisation", {"Big Bank": "BB", "Club": None})
    catalog = [{"dataset_id": "d", "metadata": metadata}]
    cleaned = run(
        "source_acronym_cleanup", catalog_datasets=catalog, code_lists=organisations
    )
    sources = "Big Bank (BB)/Club/New (acronym not yet assigned)"
    assert_same_rows(
        cleaned.result, [("d", sources, "BB/Club/acronym not yet assigned", ["New"])]
    )


def test_sheet_reconciliation(run):
    cells = sheet(
        1, "tracking", "t", [["code", "old", "new"], ["c1", "gone", "d1"], ["c2", "d2"]]
    )
    cells += sheet(1, "metadata", "m", [["code", "id"], ["c9", "d1"], ["c1", "d1"]])
    catalog = [{"dataset_id": "d1", "layers": [{"id": "l"}]}, {"dataset_id": "d3"}]
    expected = [
        ("d1", 1, 2, "c1", "c1", True, True, False),
        ("d2", 1, 0, "c2", None, False, False, False),
        ("d3", 0, 0, None, None, True, False, True),
    ]
    assert_same_rows(
        run(
            "catalog_sheet_reconciliation", sheet_cells=cells, catalog_datasets=catalog
        ).result,
        expected,
    )


def test_deleting_retired_datasets_is_idempotent(spark, run, out_dir):
    rows = [["code", "old", "new"], ["a", "d1", "x"], ["a", "d1", "y"]]
    rows += [["b", "d2", "d2"], ["c", "d2"], ["d", "D2", "d2"]]
    catalog = [
        {"dataset_id": "d1", "layers": [{"id": "l"}, None]},
        {"dataset_id": "d2", "layers": [{"id": "m"}]},
    ]
    tables = {
        "sheet_cells": sheet(1, "tracking", "t", rows),
        "catalog_datasets": catalog,
    }
    first_run = run("catalog_delete_by_ids", **tables)
    assert_same_rows(
        first_run.result,
        [("d1", "deleted", 2, 2), ("d2", "kept", 0, 0), ("D2", "unknown", 1, 0)],
    )
    assert first_run.report("stored_catalog") == {"deleted": 1}
    assert run("catalog_delete_by_ids", **tables).report("stored_catalog") == {
        "deleted": 0
    }
    stored = Outputs(spark, out_dir).table("stored_catalog").read()
    assert_same_rows(stored.select("dataset_id", "layers.id"), [("d2", ["m"])])


def test_flow_balance(run):
    flows = [
        ("A", "B", 5),
        ("A", "B", 5),
        ("B", "B", 1),
        ("A", None, 2),
        ("C", "A", "12"),
    ]
    rows = [
        {
            "country_of_origin": a,
            "country_of_asylum": b,
            "year": 2016,
            "month": 3,
            "value": n,
        }
        for a, b, n in flows
    ]
    balance = run(
        "asylum_flow_balance", landed_files=make_landed_rows({"asylum/poll.json": rows})
    )
    assert_same_rows(
        balance.result,
        [("A", 2016, 3, 12, 0), ("B", 2016, 3, 1, 11), ("C", 2016, 3, 0, 0)],
    )


def test_start_to_end_changes(run):
    rows = records("gdp", "A", {2000: 10.0, 2002: 20.0, 2015: 30.0}) + records(
        "gdp", "B", {2000: 4.0, 2015: 3.0}
    )
    rows += records("co2_consumption", "A", {2000: 0.0, 2014: 7.0, 2015: 9.0})
    countries = [COUNTRIES[0] | {"gdp_start_year": 2002}, COUNTRIES[1]]
    summary = run("emissions_gdp_summary", indicator_records=rows, countries=countries)
    expected = [
        (1, "AAA", "gdp", "2002-2015", 10.0, 0.5, -0.25, 0.5),
        (1, "BBB", "gdp", "2000-2015", -1.0, -0.25, -0.25, 0.5),
        (1, "AAA", "co2_consumption", "2000-2014", 7.0, None, None, None),
    ]
    assert_same_rows(summary.result, expected)


def test_pair_regressions(run):
    values = {"x": (1.0, 2.0, 3.0), "y": (1.0, 3.0, 2.0), "z": (5.0,)}
    rows = [
        records(name, country, {2000: value})[0]
        for name in values
        for country, value in zip("ABC", values[name])
    ]
    fits = [
        ("x", "x", 3, 1.0),
        ("x", "y", 3, 0.25),
        ("y", "y", 3, 1.0),
        *((name, "z", 1, None) for name in "xyz"),
    ]
    regressions = run(
        "indicator_pair_regressions", indicator_records=rows, countries=COUNTRIES
    )
    assert_same_rows(regressions.result, [(1, 2000, *fit) for fit in fits])


def test_scaffold(run):
    rows = records("gdp", "A", {2000: 7.0}) + records(
        "imports", "A", {2013: 10.0, 2015: 15.0}
    )
    panel = run(
        "indicator_scaffold",
        indicator_records=rows + records("gdp", "B", {1998: 1.0}),
        countries=COUNTRIES,
    )
    changes = {2014: 0.0, 2015: 0.5, 2016: 0.0}
    expected = [
        ("AAA", year, 7.0 if year == 2000 else None, changes.get(year))
        for year in range(1999, 2017)
    ]
    assert panel.values("iso3", "obs_year", "gdp", "imports_change") == expected


def test_period_summary(run):
    rows = records("gdp", "A", {2001: 1.0, 2014: 2.0, 2016: 3.0})
    rows += records("imports", "A", {1999: 0.0, 2003: 4.0, 2010: 9.0})
    summary = run(
        "indicator_period_summary", indicator_records=rows, countries=COUNTRIES
    )
    expected = [("gdp", "level", "2014", 2.0), ("imports", "change", "2003-2010", 5.0)]
    assert summary.values("indicator", "measure", "years", "value") == expected


def test_year_coverage(run):
    rows = records("gdp", "A", {2000: NAN, "2005Q2": -1.0}) + records(
        "gdp", "World", {"2015-01-01T00:00:00Z": 4.0}
    )
    coverage = run(
        "indicator_year_coverage",
        indicator_records=rows + records("imports", "A", {"soon": None}),
    )
    expected = [
        (1, "gdp", [2000, 2015], True, 2, -1.0, 4.0),
        (1, "imports", [], False, 1, None, None),
    ]
    assert_same_rows(coverage.result, expected)


def test_map_classes_and_legend(run):
    rows = records(
        "gdp", "A", dict(enumerate([0.0, 10.0, 20.0, 30.0, 100.0, 200.0], 2000))
    )
    classes = run("indicator_map_classes", indicator_records=rows, countries=COUNTRIES)
    expected = [
        (0, 0, 0, 0),
        (10, 1, 0, 0),
        (20, 2, 0, 1),
        (30, 3, 0, 1),
        (100, 4, 2, 4),
        (200, 4, 4, None),
    ]
    assert (
        classes.values("value", "quintile_class", "interval_class", "fixed_class")
        == expected
    )
    assert [legend["breaks"] for legend in classes.output("indicator_legends")] == [
        [10, 20, 30, 100]
    ]


def test_plain_text_term_counts(run):
    texts = [("en", "The cat's CAT café x2"), ("en", "cat-dog"), ("de", "cat")]
    rows = assign_ids(
        [{"lang": lang, "source": "web", "text": text} for lang, text in texts],
        "doc_id",
    )
    counts = run(
        "plain_text_term_counts",
        documents=rows,
        code_lists=listed("stop_word", {"the": None}),
    )
    assert_same_rows(
        counts.result, [("web", "cat", 3, 2), ("web", "s", 1, 1), ("web", "dog", 1, 1)]
    )


def test_sea_level_band_merge(run):
    values = [
        (2, 0, 0.0),
        (7, 0, 1.0),
        (9, 0, 1.0),
        (1, 1, 2.0),
        (11, 1, 1.0),
        (11, 2, 1.0),
    ]
    merged = run(
        "sea_level_band_merge",
        raster_pixels=[pixel("sea_level", band, 0, *rest) for band, *rest in values],
    )
    assert_same_rows(merged.result, [(0, 0, 7, 5.0), (0, 1, 0, 0.0)])


def test_bleached_area(run):
    coords = [(0.01, 0.01), (0.03, 0.02), (0.01, 60.01), (0.01, 90.0)]
    reports = features(
        "bleaching",
        *(
            {"longitude": x, "latitude": y, "props": {"obs_year": 2000}}
            for x, y in coords
        ),
    )
    # A cell is 4.448 km high; it is as wide at the equator and half as wide at 60 degrees.
    assert as_tuples(run("bleached_area_by_year", geo_features=reports).result) == [
        (2000, 2, pytest.approx(1.5 * 4.448**2, rel=1e-3))
    ]


def test_ocean_grid(run):
    body = "year,lat,lon,depth,ph\n2000,88.5,-178.5,10,7\n2001,88,-179,5,8\n2001,88,-179,11,6\n2001,88,-179,0,1\n"
    grid = run("ocean_full_grid", landed_files=make_landed_rows({"ocean/a.csv": body}))
    assert grid.values("grid_row", "grid_col", "ph_by_depth", cell_id=361) == [
        (1, 1, [7.5, 6.0] + [-1.0] * 30)
    ]
    assert len(grid.values("cell_id", ph_by_depth=[-1.0] * 32)) == 64_799


def test_regridding(run):
    pixels = [
        pixel("a", 1, row, col, float(col), nodata=6.0)
        for row in (0, 1)
        for col in range(10)
    ]
    expected = [
        ("a", 1, 0, col, value) for col, value in enumerate([1.0, 3.0, None, 8.0])
    ]
    assert_same_rows(
        run("raster_regrid_nearest", raster_pixels=pixels).result, expected
    )


def test_band_statistics_and_histogram(run):
    values = [0.0, -0.0, 2.0, 10.0, 99.0, -32767.0, NAN]
    pixels = [
        pixel("a", 1, 0, col, value, nodata=99.0) for col, value in enumerate(values)
    ]
    pixels.append(pixel("a", 2, 0, 0, None))
    expected_stats = [
        ("a", 1, 7, 4, 0.0, 3.0, 1.0, 10.0),
        ("a", 2, 1, 0, None, None, None, None),
    ]
    assert_same_rows(
        run("raster_band_stats", raster_pixels=pixels).result, expected_stats
    )
    histogram = run("raster_value_histogram", raster_pixels=pixels)
    assert histogram.values("value", "n_pixels") == [
        (-32767, 1),
        (0, 2),
        (2, 1),
        (10, 1),
        (99, 1),
    ]


def test_study_area(run):
    cells = [(2249, 4500, 4.0), (2250, 4500, 4.0), (2249, 4499, 4.0), (0, 8999, 3.0)]
    districts = features(
        "district",
        {"rings": [make_rectangle(-1, -1, 0, 0)]},
        {"rings": [make_rectangle(-2, 5, -1, 6)]},
        {},
    )
    pixels = [pixel("land_cover", 1, *cell) for cell in cells]
    package = run("study_area_package", raster_pixels=pixels, geo_features=districts)
    assert_same_rows(
        package.result, [("pixel", 2249, 4500, None), ("district", None, None, 0)]
    )
    assert [
        (row["px_row"], row["px_col"], row["value"])
        for row in package.output("study_area_pixels")
    ] == cells[:1]
    assert [row["rings"] for row in package.output("study_area_districts")] == [
        districts[0]["rings"]
    ]


def test_entity_differences(run):
    headers = {
        "one": ["year", "Aland", "ALAND", "Bland"],
        "two": ["Bland", "aland"],
        "bare": ["year"],
    }
    cells = [
        cell
        for name, row in headers.items()
        for cell in sheet(1, "emissions", name, [row], top=14)
    ]
    expected = [
        ("one", "two", "bland"),
        ("one", "bare", "aland"),
        ("one", "bare", "bland"),
        ("two", "bare", "aland"),
    ]
    assert_same_rows(
        run("sheet_entity_differences", sheet_cells=cells).result,
        [(1, *row) for row in expected],
    )


def test_column_profile(run):
    cells = sheet(
        1,
        "wide",
        "s",
        [["name", "size", "void"], ["b", "1e1", ".."], ["7", "..", None], ["b", "-2"]],
    )
    expected = [
        (1, "s", 0, "name", 3, 2, "string", None, None, ["b", "7"]),
        (1, "s", 1, "size", 2, 2, "numeric", -2.0, 10.0, None),
        (1, "s", 2, "void", 0, 0, "empty", None, None, None),
    ]
    assert_same_rows(run("table_column_profile", sheet_cells=cells).result, expected)


def test_partner_matrix(run):
    flows = [(1990, "A", "x", 1.0), (1990, "A", "y", 2.0), (1991, "B", "x", NAN)]
    columns = ("flow_year", "src_country", "dst_industry", "value")
    rows = [
        {"kind": "trade", "dst_country": "B", **dict(zip(columns, flow))}
        for flow in flows
    ]
    expected = [
        (1990, "A", "B", 3.0, 2),
        (1990, "B", "B", 0.0, 0),
        (1991, "A", "B", 0.0, 0),
        (1991, "B", "B", 0.0, 0),
    ]
    assert_same_rows(run("trade_partner_matrix", trade_flows=rows).result, expected)


def test_smoke_plume_readings(run):
    hour = timedelta(hours=1)
    plume = {
        "rings": [make_rectangle(0.1, 0, 1, 1)],
        "props": {"start_ts": NOON, "end_ts": NOON + hour},
    }
    rows = [
        make_reading("A", NOON, 10.0),
        make_reading("A", NOON, 99.0),
        make_reading("A", NOON + hour, -4.0),
    ]
    rows += [
        make_reading("B", NOON, 3.0),
        make_reading("B", NOON + 2 * hour, 99.0),
        make_reading("C", NOON, 99.0, longitude=0.09),
    ]
    stats = run(
        "smoke_plume_readings",
        geo_features=features("smoke", plume),
        air_readings=assign_ids(rows, "line_id"),
    )
    assert_same_rows(stats.result, [(0, 3, 2, 3.0, 10.0)])


def test_recent_stories(run):
    reports = [
        ("flood", " 05-mar-16"),
        ("flood", "2015-01-01"),
        ("fire", "2017-01-01"),
        ("flood", "2017-02-30"),
    ]
    location = {"longitude": 90.0, "latitude": 45.0}
    stories = (
        {**location, "props": {"kind": kind, "date_text": text}}
        for kind, text in reports
    )
    points = run("recent_story_points", geo_features=features("story", *stories))
    assert_same_rows(
        points.result, [(0, date(2016, 3, 5), 10_018_754.171, 5_621_521.486)]
    )


def test_local_times_to_utc(run):
    cases = [
        ("Europe/Berlin", (2017, 7, 1, 12), "2017-07-01T10:00:00Z", 7200),
        ("Europe/Berlin", (2017, 3, 26, 2, 30), "2017-03-26T01:30:00Z", 3600),
        ("Europe/Berlin", (2017, 10, 29, 1, 59), "2017-10-28T23:59:00Z", 7200),
        ("Europe/Berlin", (2017, 10, 29, 2, 30), "2017-10-29T01:30:00Z", 3600),
        ("Pacific/Apia", (2011, 12, 30, 12), "2011-12-30T22:00:00Z", -36000),
        ("EST", (None, 7), "1990-07-01T05:00:00Z", -18000),
        (None, (1582, 10, 10), "1582-10-10T00:00:00Z", 0),
        *(
            (zone, (2017,), None, None)
            for zone in ("", "europe/berlin", "+01:00", "PST")
        ),
        *(
            (None, parts, None, None)
            for parts in (
                (999,),
                (2017, 2, 30),
                (2017, 1, 1, 24),
                (2017, 1, 1, 0, 0, 60),
            )
        ),
    ]
    fields = ("year", "month", "day", "hour", "minute", "second")
    rows = [
        {"report_id": i, "tz_name": case[0], "parts": dict(zip(fields, case[1]))}
        for i, case in enumerate(cases)
    ]
    converted = run("local_times_to_utc", field_reports=[*rows, {"report_id": -1}])
    assert_same_rows(converted.result, [(i, *case[2:]) for i, case in enumerate(cases)])


def test_utc_conversion_matches_zoneinfo_on_sample_data(sample):
    zones, expected = available_timezones(), []
    reports = query_duckdb(
        "SELECT report_id, parts, coalesce(tz_name, 'UTC') FROM field_reports",
        sample.data_dir,
    )
    for report_id, parts, zone in filter(lambda report: report[1], as_tuples(reports)):
        filled = (
            default if part is None else part
            for part, default in zip(parts.values(), (1990, 1, 1, 0, 0, 0))
        )
        try:
            local_time = datetime(*filled)
        except ValueError:
            local_time = None
        if local_time and zone in zones and 1000 <= local_time.year <= 2999:
            offset = min(
                local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).utcoffset()
                for fold in (0, 1)
            )
            expected.append(
                (
                    report_id,
                    f"{local_time - offset:%Y-%m-%dT%H:%M:%SZ}",
                    int(offset.total_seconds()),
                )
            )
        else:
            expected.append((report_id, None, None))
    assert_same_rows(sample("local_times_to_utc").result, expected)


def test_report_date_parsing(run):
    cases = {
        "Aug 28 1999 12:00AM": (date(1999, 8, 28), "day", False),
        "seen on the 3rd of May, 2012": (date(2012, 5, 3), "day", False),
        "12/24/2009": (date(2009, 12, 24), "day", False),
        "3/4/2015": (date(2015, 3, 4), "day", True),
        "7-4-98": (date(1998, 4, 7), "day", True),
        "SPRING OF 2011": (date(2011, 3, 1), "season", False),
        "4 July": (None, None, False),
        "10:30 March 2015": (date(2015, 3, 1), "month", False),
        "9 p.m. June 2015": (date(2015, 6, 1), "month", False),
        "Tue Aug 28 12:00:00 1999": (date(1999, 8, 28), "day", False),
        "Tue Aug 28 12:00:00 EDT 1999": (date(1999, 8, 28), "day", False),
        "Sat Feb 3 7:05:09 +0100 2001": (date(2001, 2, 3), "day", False),
        "1500 ha burnt in 2011": (date(2011, 1, 1), "year", False),
        "2000 people fled, 2011": (date(2011, 1, 1), "year", False),
        "1999 goats lost in 2011": (date(2011, 1, 1), "year", True),
        "31/02/2015": (date(2015, 2, 1), "month", True),
        "31 April 2015": (date(2015, 4, 1), "month", True),
        "2002 or 2003": (date(2002, 1, 1), "year", True),
    }
    rows = [
        {"report_id": i, "date_text": text}
        for i, text in enumerate([*cases, " ", None])
    ]
    expected = [(i, text, *parsed) for i, (text, parsed) in enumerate(cases.items())]
    assert_same_rows(run("field_report_dates", field_reports=rows).result, expected)
