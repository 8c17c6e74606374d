"""Test jobs that read raw files from disk. All files, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from terraloom.plans.connectors.bucket import bucket_inventory
from terraloom.plans.connectors.country_codes import three_line_records
from terraloom.plans.connectors.feeds import text_feed_connector
from terraloom.plans.prices.files import load_price_files
from terraloom.plans.rasters.ocean import ocean_depth_means
from terraloom.plans.sheets.exports import sheet_export_import
from terraloom.plans.sheets.wide_tables import table_column_profile
from terraloom.sources import listing
from terraloom.sources.delimited import DelimitedSource
from terraloom.sources.inputs import read_landed_files, read_landed_lines, read_input
from tests.awkward_rows import make_landed_rows
from tests.building import Run, get_latest_write_dir, read_stored_rows
from tests.comparing import assert_same_rows


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture
def bucket(tmp_path):
    def populate_bucket(contents: dict[str, bytes], **dialects: dict) -> str:
        write_files(tmp_path / "data +é" / "landed_files", contents)
        dialects_by_path = {
            f"landed_files/{folder}": dialect for folder, dialect in dialects.items()
        }
        return write_files(
            tmp_path / "data +é",
            {"dialects.json": json.dumps(dialects_by_path).encode()},
        )

    return populate_bucket


def test_empty_and_hidden_objects_are_listed_and_read(spark, bucket, monkeypatch):
    monkeypatch.setattr(listing, "_PAGE_BYTES", 300)
    data_dir = bucket(
        {
            "a/empty.tif": b"",
            "a/_x.tif": b"12",
            "a/.in/deep.tif": b"345",
            "a/plain.tif": b"6",
        }
    )
    assert_same_rows(
        bucket_inventory(spark, data_dir).select("folder", "n_objects", "total_bytes"),
        [("a", 4, 6)],
    )
    assert_same_rows(
        read_landed_files(spark, data_dir, "a").select("body"),
        [("",), ("12",), ("345",), ("6",)],
    )
    assert_same_rows(
        read_landed_lines(spark, data_dir, "a").select("line"),
        [("12",), ("345",), ("6",)],
    )
    assert (
        read_landed_files(spark, data_dir, "absent").count()
        == read_landed_lines(spark, data_dir, "absent").count()
        == 0
    )


def test_latest_feed_is_used_even_if_empty_and_other_folders_are_not_read(
    spark, bucket, configure
):
    configure("spark.sql.sources.binaryFile.maxLength", "100")
    feeds = {
        "feeds/a/V4_1.txt": b"2017 1 1 5\n",
        "feeds/a/V4_2.txt": b"",
        "feeds/b/V4_1.txt": b"2017 1 1 7\n",
    }
    data_dir = bucket(feeds | {"archive/big.tif": bytes(1000)})
    assert_same_rows(
        text_feed_connector(spark, data_dir).select("feed", "value"), [("b", 7.0)]
    )


def test_large_file_is_split_across_partitions(spark, bucket, configure):
    configure("spark.sql.files.maxPartitionBytes", "16k")
    data_dir = bucket(
        {"ocean/all 1+%20.csv": b"2000,0.5,0.5,5,8\r\n" * 5000 + b"a\rb\n\xff\n"}
    )
    lines = read_landed_lines(spark, data_dir, "ocean")
    assert lines.select(spark_partition_id()).distinct().count() > 4
    assert_same_rows(
        lines.distinct(),
        [("ocean/all 1+%20.csv", line) for line in ("2000,0.5,0.5,5,8", "a\rb", "�")],
    )
    assert_same_rows(
        ocean_depth_means(spark, data_dir), [(2000, 89, 180, 0, 5000, 8.0)]
    )


def test_encoding_is_configurable_per_folder_and_undecodable_files_are_logged(
    spark, bucket, caplog
):
    contents = {"codes/list.txt": "Côte d’Or\nBBB\n1\n".encode("windows-1252")}
    assert (
        three_line_records(spark, bucket(contents)).count() == 0
        and "codes/list.txt" in caplog.text
    )
    assert (
        three_line_records(spark, bucket(contents, codes={"encoding": "windows-1252"}))
        .first()
        .name
        == "Côte d’Or"
    )


def test_landed_files_are_read_once(spark, bucket):
    files = read_landed_files(spark, bucket({"codes/list.txt": b"as landed"}), "codes")
    bucket({"codes/list.txt": b"rewritten"})
    assert_same_rows(files.select("body"), [("as landed",)])


def test_delimited_input_uses_configured_dialect(spark, tmp_path):
    dialects = {
        "opinion_words": {"encoding": "ISO-8859-1", "separator": ";", "header": False}
    }
    contents = {
        "dialects.json": json.dumps(dialects).encode(),
        "opinion_words.csv": b"s\xfbr;0.5;false\n",
    }
    assert_same_rows(
        read_input(spark, write_files(tmp_path, contents), "opinion_words"),
        [("sûr", 0.5, False)],
    )


def test_malformed_price_records_are_reported(spark, tmp_path, out_dir):
    columns = [
        "mp_price",
        "line_id",
        "adm0_name",
        "adm1_name",
        "mkt_name",
        "cm_name",
        "mp_year",
        "mp_month",
    ]
    contents = {
        "a.txt": f'{";".join(columns)}\n1.5;1;NA;;"x;y";Niébé;2010;13\n'.encode(
            "latin-1"
        ),
        "b.txt": "2,2,,,,Niébé,,\n3,3,too,short\nx,4,,,,,,\n".encode()
        + b"5,5,,,,Ni\xe9b\xe9,,\n",
    }
    folder = write_files(tmp_path / "in", contents)
    sources = [
        DelimitedSource(f"{folder}/a.txt", "ISO-8859-1", ";"),
        DelimitedSource(f"{folder}/b.txt", columns=columns),
    ]
    expected = [
        (1, "NA", None, "x;y", "Niébé", 2010, 13, 1.5),
        (2, None, None, None, "Niébé", None, None, 2.0),
    ]
    assert_same_rows(load_price_files(spark, sources, out_dir), expected)
    assert_same_rows(read_input(spark, out_dir, "market_prices"), expected)
    rejected = read_stored_rows(
        get_latest_write_dir(out_dir, "rejected_price_records_json")
    )
    assert {row["problem"]: row["record"] for row in rejected} == {
        "wrong number of fields": "3,3,too,short",
        "mp_price is no double": "x,4,,,,,,",
        "not UTF-8": "5,5,,,,Niébé,,",
    }


def test_exported_sheets_are_parsed_with_per_file_delimiters(spark, make_data, out_dir):
    bodies = {
        "a.csv": '007,"x,""y""\r\nz",5" nail\r\n\n"", NA,\r',
        "materials/b.csv": "1,5;2",
        "materials/c.tsv": "1;2\t3\n",
        "open.csv": 'a\n"b',
        "after.csv": '"b"c',
        "empty.csv": "",
        "notes.txt": "a,b",
    }
    run = Run.of(
        sheet_export_import,
        spark,
        make_data(landed_files=make_landed_rows(bodies)),
        out_dir,
    )
    cells = [
        (0, 0, "007"),
        (0, 1, 'x,"y"\r\nz'),
        (0, 2, '5" nail'),
        (2, 1, " NA"),
        (2, 2, "\r"),
    ]
    assert run.values("row_no", "col_no", "cell", file_path="a.csv") == cells
    assert run.values("cell", file_path="materials/b.csv") == ["1,5", "2"]
    assert run.values("cell", file_path="materials/c.tsv") == ["1;2", "3"]
    assert run.result.num_rows == 9
    assert sorted(row["file_path"] for row in run.output("unreadable_sheets_json")) == [
        "after.csv",
        "open.csv",
    ]


def test_sheet_jobs_accept_imported_folder_as_input(spark, tmp_path, out_dir):
    folder = write_files(
        tmp_path / "in",
        {"book/gdp.csv": "country|yr_2000\nCôte|1\nAland|3\n".encode("latin-1")},
    )
    sheet_export_import(
        spark, "unused", out_dir, folder=folder, delimiter="|", encoding="ISO-8859-1"
    )
    profile = table_column_profile(spark, out_dir).select(
        "sheet", "header", "max_value", "categories"
    )
    assert_same_rows(
        profile,
        [("gdp", "country", None, ["Côte", "Aland"]), ("gdp", "yr_2000", 3.0, None)],
    )
