"""Tests for reading a single file across many tasks, checked against Python's parsers. All data is synthetic."""

import csv
import gzip
import io
import json
import random
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terraloom.jobs import all_jobs
from terraloom.plans.catalog.backups import restore_catalog
from terraloom.plans.vectors.collection_files import (
    flatten_features,
    load_feature_collection,
)
from terraloom.scratch import stage
from terraloom.sources.delimited import DelimitedSource
from terraloom.sources.files import read_file_pieces
from terraloom.sources.inputs import read_input
from terraloom.sources.quoted_csv import read_quoted_records
from terraloom.sources.scanning import CsvSyntax, JsonSyntax
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.building import get_latest_write_dir, reports, read_stored_rows
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows

EDGE_CASE_VALUES = [
    "",
    "NA",
    '"',
    '""',
    "\n",
    "\r\n",
    '",\n"',
    "é漢🌍",
    " a ",
    "\\",
    '\\"}]},{"type":"Feature"',
    "1,x\n2,y",
    ";",
]


@pytest.fixture
def small_splits(configure, monkeypatch):
    """Configure splits of about 1 KB, with a few splits per task and a few chunks per split."""
    monkeypatch.setattr("terraloom.sources.scanning.CHUNK_BYTES", 250)
    configure("spark.sql.files.maxPartitionBytes", "1013")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.files.maxPartitionNum", "8")


def to_csv_text(rows: list, **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def written(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


@settings(max_examples=300, deadline=None)
@given(st.text('",\na', max_size=40))
def test_record_boundaries_match_csv_reader_with_unbalanced_quotes(text):
    lines = text.split("\n")
    in_quotes = False
    record_ends = []
    for line_no, line in enumerate([*lines, ""]):
        marks = CsvSyntax().marks(
            np.frombuffer((("\n" if line_no else "") + line).encode(), np.uint8),
            in_quotes,
        )
        record_ends = record_ends + [line_no] * len(marks.positions)
        in_quotes = marks.quoted
    reader = csv.reader(line + "\n" for line in lines)
    expected = [reader.line_num for _ in reader]
    assert record_ends + [len(lines)] * in_quotes == expected
    assert len(
        CsvSyntax()
        .marks(np.frombuffer(f"{text}\n".encode(), np.uint8), False)
        .positions
    ) == len(record_ends)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.recursive(st.text('"\\{}[],a'), st.lists, max_leaves=5), min_size=1))
def test_json_splitting_ignores_delimiters_inside_strings(values):
    text = json.dumps(values).encode()
    marks = JsonSyntax(1).marks(np.frombuffer(text, np.uint8), False)
    boundaries = marks.positions[marks.levels(0) <= 1]
    assert [
        json.loads(text[start + 1 : end])
        for start, end in zip(boundaries, boundaries[1:])
    ] == values


def test_csv_split_across_tasks_matches_csv_reader(spark, tmp_path, small_splits):
    rng = random.Random(1)
    rows = [
        (
            i,
            "".join(rng.choices(EDGE_CASE_VALUES, k=6)),
            rng.choice([*EDGE_CASE_VALUES, None]),
        )
        for i in range(300)
    ]
    # These fields span several splits with no quotes, or only escaped ones, so the quote state can't be inferred locally.
    rows[100] = (100, "7,looks,like a record\n" * 200, None)
    rows[200] = (200, '8,"",""\n' * 400, "")
    text = (
        to_csv_text([("n", "a", "b"), *rows], quoting=csv.QUOTE_STRINGS)
        + '300,5" pipe,x\n301,y,7" pipe'
    )
    path = written(tmp_path / "one.csv", "\N{BYTE ORDER MARK}" + text)
    pieces_df = read_file_pieces(spark, path, "\n")
    assert (
        pieces_df.rdd.getNumPartitions() > 4
        and pieces_df.select("split").distinct().count() > 15
    )

    result_df = read_quoted_records(
        spark, DelimitedSource(path), "n int, a string, b string"
    )
    rows += [(300, '5" pipe', "x"), (301, "y", '7" pipe')]
    assert [[str(n), a, b or ""] for n, a, b in rows] == list(
        csv.reader(io.StringIO(text, newline=""))
    )[1:]
    assert sorted(as_tuples(result_df.select("record_no", "values.*", "problem"))) == [
        (row[0], *row, None) for row in rows
    ]


def test_reports_malformed_records_and_resolves_headers_per_file(spark, tmp_path):
    malformed_csv = b'n;tags\n1;[]\n2\nx;[]\n4;[1,\n"5"x;[]\n6;\xff\n\n8;"[""a"",\n null]"\n9;"never closed\n'
    malformed_csv += b"10;[]\n" * 50
    written(tmp_path / "in/a.csv", malformed_csv)
    written(tmp_path / "in/b.csv.gz", gzip.compress(b"extra;tags;n\r\n?;;11\r\n"))
    written(tmp_path / "in/c.csv", "n\n12\n")
    written(tmp_path / "in/d.csv", "n;tags\n")
    source = DelimitedSource(str(tmp_path / "in"), delimiter=";")
    result_df = read_quoted_records(
        spark, source, "n int, tags array<string>", most_bytes=100
    )
    rows = result_df.orderBy("file_path", "record_no").collect()
    assert [(row.record_no, row.problem or tuple(row["values"])) for row in rows] == [
        (0, (1, [])),
        (1, "wrong number of fields"),
        (2, "n is no integer"),
        (3, "tags is no array"),
        (4, "misplaced quote"),
        (5, "not UTF-8"),
        (6, "wrong number of fields"),
        (7, (8, ["a", None])),
        (8, "longer than 100 bytes"),
        (0, (11, None)),
        (0, "no column tags"),
    ]
    assert [row.record for row in rows[:3]] == [None, "2", "x;[]"]


def test_restored_catalog_preserves_null_empty_and_nested_values_and_is_readable_as_input(
    spark, tmp_path, out_dir
):
    layers = [None, {"id": "", "name": None, "description": 'a "b",\nc'}]
    updated_at = datetime(2017, 3, 12, 2, 30, 0, 123456)
    header = "dataset_id name table_name provider published updated_at metadata layers widgets tags".split()
    datasets = [
        ("a", "NA", "", None, True, updated_at, None, layers, [], ["x", None, "x"]),
        (
            "b",
            " Niébé\r\n",
            "null",
            "p",
            None,
            None,
            [],
            None,
            [{"id": "w", "name": "", "published": False}],
            None,
        ),
    ]
    rows = [
        [
            json.dumps(value, indent=2) if isinstance(value, list) else value
            for value in row
        ]
        for row in datasets
    ]
    path = written(
        tmp_path / "backup.csv",
        to_csv_text([header, rows[0], ["short"], rows[1]], quoting=csv.QUOTE_STRINGS),
    )
    restored_df = restore_catalog(spark, path, out_dir)
    assert_same_rows(
        restored_df,
        [(row[0], record_no, *row[1:]) for row, record_no in zip(datasets, (0, 2))],
    )
    assert_same_rows(read_input(spark, out_dir, "catalog_datasets"), datasets)
    assert reports(out_dir, "catalog_datasets") == [{"loaded": 2, "malformed": 1}]
    (malformed,) = read_stored_rows(
        get_latest_write_dir(out_dir, "malformed_catalog_datasets_json")
    )
    assert (malformed["record_no"], malformed["record"]) == (1, '"short"')


def test_read_input_accepts_multiline_fields_and_rejects_malformed_records(
    spark, tmp_path
):
    written(
        tmp_path / "dialects.json",
        json.dumps({"opinion_words": {"multiline": True, "header": False}}),
    )
    written(tmp_path / "opinion_words.csv", '"two\nlines",0.5,true\n')
    assert_same_rows(
        read_input(spark, str(tmp_path), "opinion_words"), [("two\nlines", 0.5, True)]
    )
    written(tmp_path / "opinion_words.csv", "fine,1,false\nodd,much,false\n")
    with pytest.raises(Exception, match="Record 1 of .*polarity is no double"):
        read_input(spark, str(tmp_path), "opinion_words").collect()


LINE = [[0.1, -2e-7], [3.0, 4.5]]
RING = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
# (geometry type, coordinates, expected vertices, expected ring sizes)
GEOMETRIES = [
    ("Point", [0.1 + 0.2, -0.0, 9], [[0.1 + 0.2, -0.0]], []),
    ("MultiPoint", LINE, LINE, []),
    ("LineString", LINE * 200, LINE * 200, [400]),
    ("MultiLineString", [LINE, [], RING], LINE + RING, [2, 0, 4]),
    ("Polygon", [RING, RING], RING * 2, [4, 4]),
    ("MultiPolygon", [[RING], [RING, RING]], RING * 3, [4, 4, 4]),
    ("MultiPolygon", [], [], []),
]


@pytest.mark.parametrize("indent", [None, "\t"])
def test_collection_split_across_tasks_preserves_feature_numbers(
    spark, tmp_path, small_splits, indent
):
    features, expected = [], []
    for i in range(40):
        geom_type, coordinates, vertices, ring_sizes = GEOMETRIES[i % len(GEOMETRIES)]
        geometry = {"coordinates": coordinates, "type": geom_type} if i % 9 else None
        note = EDGE_CASE_VALUES[i % len(EDGE_CASE_VALUES)] * i
        features.append(
            {
                "properties": {"features": [{}], "note": note},
                "geometry": geometry,
                "type": "Feature",
            }
        )
        expected.append(
            (
                i,
                note,
                *(
                    (geom_type, sum(vertices, []), ring_sizes)
                    if geometry
                    else [None] * 3
                ),
            )
        )
    nested_features = {"features": features[:2], "name": '"features":['}
    collection = {
        "bbox": [0, 0, 1, 1],
        "crs": nested_features,
        "features": features,
        "more": features[:3],
        "type": "x",
    }
    path = written(
        tmp_path / "one.geojson",
        json.dumps(collection, indent=indent, ensure_ascii=False) + "\n",
    )
    assert read_file_pieces(spark, path, "{").rdd.getNumPartitions() > 4
    assert (
        sorted(
            as_tuples(
                flatten_features(
                    load_feature_collection(spark, path, properties="note string")
                )
            )
        )
        == expected
    )


def test_brackets_inside_strings_do_not_inflate_staging_tables(
    spark, tmp_path, monkeypatch
):
    def stage_and_measure(*args):
        staged_df = stage(*args)
        staged_sizes.append(staged_df.toArrow().nbytes)
        return staged_df

    monkeypatch.setattr("terraloom.sources.scanning.CHUNK_BYTES", 4000)
    monkeypatch.setattr("terraloom.sources.splitting.stage", stage_and_measure)
    staged_sizes = []
    feature = {"type": "Feature", "geometry": None, "properties": {"note": "]]]}}}"}}
    text = json.dumps({"features": [feature] * 2000})
    features_df = load_feature_collection(
        spark, written(tmp_path / "one.geojson", text), properties="note string"
    )
    assert_same_rows(
        features_df.select("feature_no", "properties.note"),
        [(i, "]]]}}}") for i in range(2000)],
    )
    assert sum(staged_sizes) < 1.5 * len(text)


def test_reports_malformed_features_and_files_without_renumbering_valid_features(
    spark, tmp_path, out_dir
):
    def make_feature_json(geometry: object) -> str:
        return json.dumps(
            {"type": "Feature", "id": 7, "geometry": geometry, "properties": {"a": 1}}
        )

    point = {"type": "Point", "coordinates": [1, 2]}
    geom_collection = {
        "type": "GeometryCollection",
        "geometries": [point, {"type": "LineString", "coordinates": LINE}],
    }
    invalid_geoms = [
        {"type": "Point", "coordinates": [1]},
        {"type": "Polygon", "coordinates": LINE},
        {"type": "Circle"},
    ]
    members = [
        make_feature_json(point),
        *map(make_feature_json, invalid_geoms),
        '{"a" 1}',
        "3",
        json.dumps(point),
        make_feature_json(geom_collection),
    ]
    written(tmp_path / "in/mixed", '{"features": [' + ",".join(members) + "]}")
    written(
        tmp_path / "in/cut",
        '{"features": ['
        + make_feature_json(point)
        + ","
        + make_feature_json(point)[:-20],
    )
    written(tmp_path / "in/empty", '{"features": [ ]}')
    written(tmp_path / "in/page", "<html>Error</html>")
    features_df = load_feature_collection(spark, str(tmp_path / "in"), out_dir)
    assert_same_rows(
        features_df.select(
            "feature_no", "id", "shape.type", "shape.parts.dimension", "properties"
        ),
        [(0, "7", "Point", [0], '{"a":1}')] * 2
        + [(7, "7", "GeometryCollection", [0, 1], '{"a":1}')],
    )
    malformed_features = read_stored_rows(
        get_latest_write_dir(out_dir, "malformed_features_json")
    )
    assert sorted(
        (Path(row["file_path"]).name, row["feature_no"]) for row in malformed_features
    ) == [
        ("cut", 1),
        *(("mixed", feature_no) for feature_no in range(1, 7)),
    ]
    unreadable_files = read_stored_rows(
        get_latest_write_dir(out_dir, "unreadable_collections_json")
    )
    errors_by_file = {
        Path(row["file_path"]).name: row["problem"] for row in unreadable_files
    }
    assert errors_by_file == {"cut": "cut short", "page": "not a feature collection"}


@pytest.mark.parametrize("name", ["investment_ranked_list", "geometry_lookup"])
def test_job_output_matches_for_raw_files_and_file_table(
    spark, awkward, tmp_path, name
):
    shutil.copy(f"{awkward.data_dir}/geo_features.parquet", tmp_path)
    (tmp_path / "landed_files").mkdir()
    for file in EDGE_CASE_TABLES["landed_files"]:
        if file["file_path"].startswith(("investments/", "shapes/")):
            written(tmp_path / "landed_files" / file["file_path"], file["body"] or "")
    assert_matches_sql(all_jobs()[name](spark, str(tmp_path)), name, awkward.data_dir)
