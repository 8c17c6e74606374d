"""Test table storage, incremental loads, scratch space and input formats."""

import json
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from terraloom.filesystem import StoragePath
from terraloom.operators.loading import (
    LoadReport,
    RetentionPolicy,
    delete_keys,
    insert_new,
    load_and_prune,
    build_date_filter_from,
    upsert,
)
from terraloom.operators.ranking import top_rows
from terraloom.scratch import scratch_scope, shared_root, stage
from terraloom.sources import tables
from terraloom.sources.files import read_delimited, read_folder
from terraloom.sources.inputs import SCHEMAS, read_input
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import cells_from_csv
from terraloom.sources.tables import INDEX_FILE, Table
from terraloom.streaming.keyed_table import KeyedTable
from tests.awkward_rows import make_landed_rows
from tests.building import (
    get_executed_plan,
    make_df,
    get_latest_write_dir,
    count_scanned_rows,
    read_stored_rows,
)
from tests.comparing import assert_same_rows

SCHEMA = "id int, day date"


def dated(spark, *days: int):
    """Build a DataFrame with one row per given day of January 2017, using the day as the id."""
    return make_df(spark, [(day, date(2017, 1, day)) for day in days], SCHEMA)


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.fixture
def table(spark, out_dir):
    return Table(spark, out_dir, SCHEMA)


def test_missing_table_reads_as_empty_and_is_created_with_declared_schema(spark, table):
    assert not table.exists() and ids(table) == []
    table.append(dated(spark).selectExpr("day", "1 AS extra", "smallint(id) AS id"))
    assert Table(spark, table.path).read().schema == table.schema


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(dated(spark, 1))
    failing_df = dated(spark, 2, 3).withColumn(
        "id", when(col("id") == 3, raise_error("stop")).otherwise(2)
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert ids(table) == [1]
    assert table.append(dated(spark, 4)) == 1
    assert ids(table) == [1, 4]


def test_uncommitted_files_are_not_read(spark, table):
    table.append(dated(spark, 1))
    no_marker_writer = dated(spark, 2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/00000002-full")
    table.append(dated(spark, 3))
    assert ids(table) == [1, 3]


def test_table_can_be_overwritten_by_query_on_itself(spark, table):
    table.append(dated(spark, 1, 2))
    snapshot_df = table.read()
    folders = table.folders()
    table.replace(table.read().filter("id > 1"))
    assert (ids(table), snapshot_df.count(), table.superseded()) == ([2], 2, folders)
    table.clear()
    assert table.exists() and ids(table) == []


def test_partition_values_can_be_arbitrary_strings(spark, out_dir):
    rows = [
        (name,)
        for name in (
            "",
            None,
            "../up",
            "a=b*",
            "_hidden",
            "/" * 64,
            "é" * 350,
            "é" * 351,
        )
    ]
    partitioned_table = Table(spark, out_dir, split_by=["name"])
    partitioned_table.replace(make_df(spark, rows, "name string"))
    assert_same_rows(partitioned_table.read(), rows)
    write_dir = Path(partitioned_table.folders()[0])
    index = json.loads((write_dir / INDEX_FILE).read_text())
    assert len(index) == len(rows) and all(
        read_stored_rows(write_dir / folder) == [values]
        for folder, values in index.items()
    )
    assert (
        delete_keys(partitioned_table, make_df(spark, rows[2:], "name string"))
        == len(rows) - 2
    )
    assert_same_rows(Table(spark, out_dir).read(), rows[:2])
    assert [Path(path).is_file() for path in partitioned_table.superseded()] == [
        True
    ] * (len(rows) - 2)


def test_insert_new_inserts_each_new_key_once(spark, table):
    batches = [dated(spark, 1, 1, 2, 9), dated(spark, 2, 3, 3, 9), dated(spark)]
    assert [
        insert_new(table, batch, ["id"], ["day"], day="day") for batch in batches
    ] == [3, 1, 0]
    assert ids(table) == [1, 2, 3, 9]


def test_date_filter_skips_files_for_other_dates(spark, table):
    for day in (1, 5, 9):
        table.append(dated(spark, day))
    filtered_df = table.read().filter(
        build_date_filter_from(dated(spark, 2, 9), "day", margin=1)
    )
    assert sorted(row.id for row in filtered_df.collect()) == [1, 9]
    assert count_scanned_rows(filtered_df) == 2


def test_date_filter_is_exact_for_many_dates(spark):
    days = spark.range(3000).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    assert (
        days.filter(build_date_filter_from(days.filter("id % 10 < 7"), "day")).count()
        == 2100
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    upsert(table, dated(spark, 1), ["day"])
    upsert(table, dated(spark, 2, 3).coalesce(1), ["day"])
    upsert(table, dated(spark, 2).withColumn("id", lit(20)), ["day"])
    assert ids(table) == [1, 3, 20]
    assert sorted(row["id"] for row in read_stored_rows(Path(table.folders()[-1]))) == [
        3,
        20,
    ]


def test_expiring_partition_does_not_rewrite_other_partitions(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA, split_by=["day"])
    table.append(dated(spark, 1, 2, 3))
    load_and_prune(
        table,
        dated(spark, 4),
        RetentionPolicy("day", max_rows=9, not_before=date(2017, 1, 2)),
    )
    assert ids(table) == [2, 3, 4] and [
        row["id"] for row in read_stored_rows(Path(table.folders()[-1]))
    ] == [4]
    assert count_scanned_rows(table.read()) == 3


def test_delete_keys_is_idempotent(spark, table):
    table.append(dated(spark, 1, 2, 2, 3))
    keys_df = dated(spark, 2, 2, 4).select("id")
    assert [delete_keys(table, keys_df), delete_keys(table, keys_df), ids(table)] == [
        2,
        0,
        [1, 3],
    ]


def test_files_over_named_file_limit_are_omitted_from_plan_and_compacted(
    spark, out_dir, monkeypatch, configure
):
    monkeypatch.setattr(tables, "MOST_NAMED_FILES", 1)
    configure("spark.sql.maxMetadataStringLength", "10000")
    table = Table(spark, out_dir, SCHEMA, split_by=["day"])
    table.append(dated(spark, *range(1, 10)))
    assert [delete_keys(table, dated(spark, *days)) for days in ([1], [2, 3])] == [1, 2]
    upsert(table, dated(spark, 4).withColumn("id", lit(40)), ["day"])
    assert ids(table) == ids(Table(spark, out_dir)) == [5, 6, 7, 8, 9, 40]
    assert (
        len(table.folders()) == 4
        and [Path(path).is_file() for path in table.superseded()] == [True] * 4
    )
    assert set(
        re.findall(r"by_day=([\d-]+)/part", get_executed_plan(table.read()))
    ) == {"2017-01-01"}

    load_and_prune(
        table,
        dated(spark, 10),
        RetentionPolicy("day", max_rows=9, not_before=date(2017, 1, 7)),
    )
    assert ids(table) == [7, 8, 9, 10] and len(table.folders()) == 1


def test_delete_preserves_other_rows_in_file_when_named_file_limit_is_zero(
    spark, table, monkeypatch, configure
):
    monkeypatch.setattr(tables, "MOST_NAMED_FILES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for days in ([1, 2, 2], [3], [4]):
        table.append(dated(spark, *days).coalesce(1))
    assert delete_keys(table, dated(spark, 1)) == 1 and ids(table) == [2, 2, 3, 4]
    assert table.folders()[-1].endswith("swapped") and table.read().columns == [
        "id",
        "day",
    ]


def test_retention_by_age_and_count(spark, table):
    table.append(dated(spark, 1, 2, 5, 8))
    retention = RetentionPolicy("day", max_rows=3, not_before=date(2017, 1, 2))
    report = load_and_prune(table, dated(spark, 3, 9), retention)
    assert report == LoadReport(
        previous=4, expired=1, dropped=1, new=1, refused=1, total=3
    )
    assert ids(table) == [5, 8, 9]

    folders = table.folders()
    assert load_and_prune(table, dated(spark, 3), retention).new == 0
    assert table.folders() == folders

    load_and_prune(
        table,
        dated(spark, 3),
        RetentionPolicy("day", max_rows=3, preferred=col("id") == 3),
    )
    assert ids(table) == [3, 8, 9]


def test_days_over_row_limit_are_dropped_without_shuffle(
    spark, table, monkeypatch, configure
):
    def spy_top_rows(candidates_df, *args):
        calls.append((len(candidates_df.collect()), get_executed_plan(candidates_df)))
        return top_rows(candidates_df, *args)

    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    monkeypatch.setattr("terraloom.operators.loading.top_rows", spy_top_rows)
    calls = []
    existing_df = spark.range(100, 50_100).selectExpr(
        "int(id) AS id", "DATE '2017-01-02' + int(id % 25) AS day"
    )
    table.append(existing_df)
    report = load_and_prune(
        table,
        dated(spark, 1),
        RetentionPolicy("day", 3, ties=["id"], preferred=col("id") == 1),
    )
    ((n_candidates, plan),) = calls
    assert ids(table) == [1, 124, 149] and report.dropped == 49_998
    assert n_candidates == 2001 and not re.search(r"\bExchange\b", plan)


def test_keyed_table_applies_and_compacts_changes(spark, out_dir):
    keyed_table = KeyedTable(
        Outputs(spark, out_dir), "t", "k int, v int", ["k"], fold_after=2
    )
    batches = [
        [(1, 1, False), (2, 1, False)],
        [(1, 2, False), (2, None, True)],
        [(3, 1, False)],
        [(2, 4, False)],
    ]
    expected_states = [
        [(1, 1), (2, 1)],
        [(1, 2)],
        [(1, 2), (3, 1)],
        [(1, 2), (2, 4), (3, 1)],
    ]
    for batch_id, (changes, expected) in enumerate(zip(batches, expected_states)):
        keyed_table.apply(
            make_df(spark, changes, "k int, v int, removed boolean"), batch_id
        )
        assert keyed_table.has_applied(batch_id) and not keyed_table.has_applied(
            batch_id + 1
        )
        assert_same_rows(keyed_table.read(), expected)
    assert len(Table(spark, f"{out_dir}/t").folders()) == 2


def test_staged_tables_are_written_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope():
        scoped_file = stage(spark.range(3)).inputFiles()[0]
        assert StoragePath(spark, scoped_file).exists()
    assert not StoragePath(spark, scoped_file).exists() and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_csv_export_round_trips_through_external_reader(spark, out_dir):
    text = ' a "b",\\\r\nc '
    Outputs(spark, out_dir).export_csv(
        "t", make_df(spark, [(text, [1.0, None])], "text string, list array<double>")
    )
    assert read_stored_rows(get_latest_write_dir(out_dir, "t_csv")) == [
        {"text": text, "list": "[1.0,null]"}
    ]


def test_inputs_can_be_csv_or_json(spark, tmp_path):
    header = "line_id,adm0_name,adm1_name,mkt_name,cm_name,mp_year,mp_month,mp_price"
    (tmp_path / "market_prices.csv").write_text(
        f'{header}\n1,NA,,"Old, ""Town""",Rice,2010,x,1.5\n'
    )
    (tmp_path / "indicator_records.json").write_text(
        '{"indicator": "gdp", "country": {"value": "Aland"}}\n'
    )
    prices = read_input(spark, str(tmp_path), "market_prices")
    assert_same_rows(prices, [(1, "NA", None, 'Old, "Town"', "Rice", 2010, None, 1.5)])
    assert (
        read_input(spark, str(tmp_path), "indicator_records").first().country.value
        == "Aland"
    )
    with pytest.raises(FileNotFoundError, match="countries"):
        read_input(spark, str(tmp_path), "countries")


def test_read_delimited_supports_custom_dialects(spark, tmp_path):
    (tmp_path / "t.txt").write_bytes("Côte;007\n".encode("latin-1"))
    df = read_delimited(
        spark,
        str(tmp_path),
        "name string, code string",
        ";",
        header=False,
        encoding="ISO-8859-1",
    )
    assert_same_rows(df, [("Côte", "007")])


def test_raw_folder_is_read_as_landed_files(spark, tmp_path):
    folder = Path(tmp_path, "landed_files", "codes")
    folder.mkdir(parents=True)
    (folder / "list 1+é%20.txt").write_text("Aland\nAAA\n")
    (folder / "image.tif").write_bytes(b"\xff\xfe\x00")
    files = read_input(spark, str(tmp_path), "landed_files")
    assert (
        files.schema.simpleString()
        == make_df(spark, [], SCHEMAS["landed_files"]).schema.simpleString()
    )
    expected = [
        ("codes/image.tif", 3, None),
        ("codes/list 1+é%20.txt", 10, "Aland\nAAA\n"),
    ]
    assert_same_rows(files.drop("modified_at"), expected)
    assert_same_rows(
        read_folder(spark, str(folder), "*.tif").select("file_path"), [("image.tif",)]
    )


def test_exported_sheets_are_parsed_into_cells(spark):
    files = spark.createDataFrame(
        make_landed_rows({"book/AAA.csv": 'a,,"b\nc"\n\n,d'}), SCHEMAS["landed_files"]
    )
    cells = cells_from_csv(files, "wide").drop("file_path")
    assert cells.columns == make_df(spark, [], SCHEMAS["sheet_cells"]).columns
    expected = [("AAA", 0, 0, "a"), ("AAA", 0, 2, "b\nc"), ("AAA", 2, 1, "d")]
    assert_same_rows(cells.drop("book_id", "kind"), expected)
