"""Tests for loading into tables that are bucketed by key and indexed with Bloom filters."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, date_add, lit

from terraloom.operators.dedupe import first_per_key, first_per_key_auto_partitioned
from terraloom.operators.loading import (
    delete_keys,
    insert_new,
    find_missing_keys,
    prefilter_by_keys,
    filter_new_rows_by_index,
    find_overlapping_days,
)
from terraloom.sources.indexed_tables import IndexedTable
from terraloom.sources.tables import FILE_COLUMN, Table
from tests.building import get_executed_plan, make_df
from tests.comparing import assert_same_rows

SCHEMA = "key string, day date, number bigint"
N_STORED = 20_000


def rows(spark, start: int, end: int) -> DataFrame:
    day = date_add(lit(date(2017, 1, 1)), (col("id") % 5).cast("int"))
    numbers = spark.range(start, end, numPartitions=2)
    return numbers.select(concat(lit("k"), "id"), day, "id").toDF(
        "key", "day", "number"
    )


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> IndexedTable:
    """Return an indexed table populated by two loads.

    Its bucket count differs from the session's partition count, and its path contains a quote and spaces.
    """
    path = str(tmp_path_factory.mktemp("indexed") / "it's a table")
    assert insert_new(
        IndexedTable(spark, path, SCHEMA, ["key"], "day", 3),
        rows(spark, 0, 15_000),
        ["key"],
        ["number"],
    )
    reopened = IndexedTable(spark, path, SCHEMA, ["key"], "day")
    incoming = rows(spark, 9000, N_STORED).union(rows(spark, 0, N_STORED))
    assert insert_new(reopened, incoming, ["key"], ["number"]) == 5000
    return reopened


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark, table):
    hits = table.bloom(3).passing(rows(spark, 0, 2 * N_STORED), table.read_filters())
    n_stored, n_false_positives = hits.agg(
        count_if(hits.number < N_STORED), count_if(hits.number >= N_STORED)
    ).first()
    assert table.n_buckets() == 3 and n_stored == N_STORED
    assert n_false_positives / N_STORED == pytest.approx(
        len(table.folders()) / 200, rel=0.3
    )


@pytest.mark.parametrize("most_filter_bytes", [0, 1 << 20])
def test_all_new_rows_are_found_with_or_without_bloom_filters(
    spark, table, most_filter_bytes
):
    new_rows = filter_new_rows_by_index(
        rows(spark, 0, 2 * N_STORED), table, most_filter_bytes
    )
    assert not re.search(r"\bExchange\b", get_executed_plan(new_rows))
    assert sorted(new_rows.toArrow()["number"].to_pylist()) == list(
        range(N_STORED, 2 * N_STORED)
    )


def test_overlapping_day_ranges_split_only_at_stored_days_missing_from_batch(
    spark, out_dir
):
    def make_daily_rows(*days: int) -> DataFrame:
        return make_df(
            spark,
            [(f"k{day}", date(1970, 1, 1) + timedelta(day), day) for day in days],
            SCHEMA,
        )

    table = IndexedTable(spark, out_dir, SCHEMA, ["key"], "day", 2)
    table.append(make_daily_rows(1, 10, 20, 30, 40))
    assert find_overlapping_days(make_daily_rows(1, 5, 10, 30, 50), table) == (
        [(1, 10), (30, 30)],
        3,
    )
    assert_same_rows(
        filter_new_rows_by_index(make_daily_rows(1, 5, 10, 30, 50), table).select(
            "number"
        ),
        [(5,), (50,)],
    )


def test_rows_for_new_days_skip_key_lookup(spark, table):
    incoming = rows(spark, N_STORED, N_STORED + 10).withColumn(
        "day", date_add("day", 5)
    )
    new_rows = filter_new_rows_by_index(incoming, table)
    assert new_rows.count() == 10 and "Join" not in get_executed_plan(new_rows)


@pytest.mark.parametrize(
    "n_stored, join",
    [(None, "SortMergeJoin"), (N_STORED, "ShuffledHashJoin"), (10**9, "SortMergeJoin")],
)
def test_only_incoming_keys_are_shuffled(spark, table, configure, n_stored, join):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    missing_keys = find_missing_keys(
        rows(spark, 0, N_STORED + 1), table, lit(True), n_stored
    )
    assert [row.key for row in missing_keys.collect()] == [f"k{N_STORED}"]
    plan = (
        get_executed_plan(missing_keys)
        .partition("== Initial Plan ==")[0]
        .partition(join)[2]
        .splitlines()[1:]
    )
    stored_side = "\n".join(line for line in plan if not line.lstrip().startswith(":"))
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side


def test_plain_table_is_unindexed_until_rewritten_and_deleted_keys_can_be_reinserted(
    spark, out_dir
):
    Table(spark, out_dir, SCHEMA).append(rows(spark, 0, 4))
    table = IndexedTable(spark, out_dir, SCHEMA, ["key"], "day", 2)
    assert (
        insert_new(table, rows(spark, 2, 6), ["key"], ["number"]) == 2
        and table.n_buckets() is None
    )
    table.replace(table.read())
    assert (
        delete_keys(table, make_df(spark, [("k1",)], "key string")) == 1
        and table.n_buckets() == 2
    )
    assert insert_new(table, rows(spark, 0, 7), ["key"], ["number"]) == 2
    assert_same_rows(
        table.read(),
        [(f"k{n}", date(2017, 1, 1) + timedelta(n % 5), n) for n in range(7)],
    )


def test_large_load_splits_each_bucket_across_tasks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(
        "terraloom.operators.dedupe.SORTED_ROWS_PER_TASK", 1000, raising=False
    )
    table = IndexedTable(spark, out_dir, SCHEMA, ["key"], "day", 2)
    duplicates = rows(spark, 1, 2001).withColumns(
        {"key": lit("k0"), "day": lit(date(2017, 1, 1))}
    )
    assert (
        insert_new(table, duplicates.union(rows(spark, 0, 6000)), ["key"], ["number"])
        == 6000
    )
    assert (
        max(
            n_rows
            for _, n_rows in table.read_with_files()
            .groupBy(FILE_COLUMN)
            .count()
            .collect()
        )
        <= 1000
    )
    assert (
        insert_new(table, rows(spark, 0, 7000), ["key"], ["number"]) == 1000
        and table.n_buckets() == 2
    )
    assert sorted(table.read_buckets().toArrow()["number"].to_pylist()) == list(
        range(7000)
    )


@pytest.mark.parametrize(
    "n_keys, n_copies, n_shuffles", [(500, 3, 1), (6000, 3, 1), (6000, 1500, 2)]
)
def test_initial_load_shuffles_once_unless_keys_are_skewed(
    spark, out_dir, monkeypatch, n_keys, n_copies, n_shuffles
):
    def capture_plan_and_save(self, writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_save(self, writer, *args)

    plans, original_save = [], IndexedTable._save
    monkeypatch.setattr(IndexedTable, "_save", capture_plan_and_save)
    monkeypatch.setattr("terraloom.operators.dedupe.SORTED_ROWS_PER_TASK", 1000)
    table = IndexedTable(spark, out_dir, SCHEMA, ["key"], "day", 2)
    duplicates = rows(spark, 1, 1 + n_copies).withColumns(
        {"key": lit("k0"), "day": lit(date(2017, 1, 1))}
    )
    assert (
        insert_new(table, duplicates.union(rows(spark, 0, n_keys)), ["key"], ["number"])
        == n_keys
    )
    assert sorted(table.read_buckets().toArrow()["number"].to_pylist()) == list(
        range(n_keys)
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [n_shuffles]


@pytest.mark.parametrize(
    "offered, kept",
    [
        ([], []),
        (
            [(None, 2), (None, 1), ("", 3), ("", 3), ("k", 4), ("k", None)],
            [(None, 1), ("", 3), ("k", None)],
        ),
    ],
)
def test_initial_load_handles_empty_input_null_keys_and_duplicates(
    spark, out_dir, offered, kept
):
    table = IndexedTable(spark, out_dir, SCHEMA, ["key"], "day", 2)
    incoming = make_df(
        spark, [(key, date(2017, 1, 1), number) for key, number in offered], SCHEMA
    )
    assert (
        insert_new(table, incoming, ["key"], ["number"]) == len(kept)
        and table.n_buckets() == 2
    )
    assert_same_rows(table.read().select("key", "number"), kept)


def test_dedupe_repartitions_before_sorting_and_needs_no_extra_shuffle_by_key(spark):
    deduped = first_per_key(
        rows(spark, 0, 100), ["key"], ["number"], n_tasks=6
    ).repartition(6, "key")
    assert len(deduped.collect()) == 100
    stages = (
        get_executed_plan(deduped)
        .partition("== Initial Plan ==")[0]
        .split("Exchange hashpartitioning")
    )
    assert len(stages) == 3 and "Sort" not in stages[-1]


@pytest.mark.parametrize(
    "offered",
    [
        [],
        [
            (None, 2),
            (None, 1),
            ("", 3),
            ("", 3),
            ("k", 4),
            ("k", None),
            ("K", 6),
            ("K", 5),
        ],
    ],
)
def test_prepartitioned_dedupe_is_single_pass_and_matches_default(spark, offered):
    df = make_df(spark, [(key, None, number) for key, number in offered], SCHEMA)
    deduped = first_per_key(
        df.repartition(3, "key"), ["key"], ["number"], gathered=True
    )
    plan = get_executed_plan(deduped)
    assert (
        "Aggregate" not in plan
        and plan.count("Exchange") <= 1
        and plan.count("Sort [") <= 1
    )
    assert_same_rows(
        deduped,
        [tuple(row) for row in first_per_key(df, ["key"], ["number"]).collect()],
    )


@pytest.mark.parametrize("n_copies, n_shuffles", [(100, 1), (2000, 2)])
def test_auto_partitioned_dedupe_adds_shuffle_only_for_skewed_keys(
    spark, monkeypatch, n_copies, n_shuffles
):
    monkeypatch.setattr("terraloom.operators.dedupe.SORTED_ROWS_PER_TASK", 1000)
    duplicates = rows(spark, 3000, 3000 + n_copies).withColumn(
        "key", lit(None).cast("string")
    )
    deduped = first_per_key_auto_partitioned(
        duplicates.union(rows(spark, 0, 3000)), ["key"], ["number"]
    )
    assert sorted(row.number for row in deduped.collect()) == list(range(3001))
    assert (
        get_executed_plan(deduped)
        .partition("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == n_shuffles
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    archive = rows(spark, 0, 100_000)
    keys = rows(spark, 0, 40_000).select("key")
    candidates = set(prefilter_by_keys(archive, keys).toArrow()["number"].to_pylist())
    assert candidates >= set(range(40_000)) and len(candidates) < 41_000
    assert prefilter_by_keys(archive, keys.limit(0)).count() == 0
    assert prefilter_by_keys(archive, keys, most_filter_bytes=1000).count() == 100_000
