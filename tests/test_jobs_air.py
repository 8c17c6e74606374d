from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from terraloom.operators.dedupe import size_and_skew
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.loading import build_date_filter
from terraloom.operators.ranking import top_rows
from terraloom.plans.air.history import air_backfill_tally, air_history_load
from terraloom.plans.air.readings import dated
from terraloom.plans.air.retention import air_history_retention, air_make_room
from terraloom.sources.outputs import Outputs
from tests.awkward_rows import NOON, assign_ids, make_reading
from tests.building import Run, get_executed_plan, count_scanned_rows
from tests.comparing import assert_matches_sql, assert_near_quantile, query_duckdb


def test_quality_flags_at_thresholds(awkward):
    flags = awkward("air_quality_flags")
    assert flags.values("location", "value", outlier=True) == [("Spiky", 900.0)]
    flags_by_location = {
        name: set(flags.values("poor_day", "poor_station", location=name))
        for name in flags.values("location")
    }
    assert flags_by_location["Ten hours"] == {(False, False)}
    assert flags_by_location["Nine hours"] == {(True, True)}
    assert flags_by_location["Fourteen days"] == {(False, True)}


def test_history_keeps_first_record_per_id(awkward):
    history = awkward("air_history_load")
    assert history.values("value", location="Corrected") == [1.0]
    assert history.values("value", location="Null first") == [None]
    assert history.values("unique_id", location="St John's") == [
        "St John&#8217s__NA_pm25_2017-12-20T12:00:00.001Z"
    ]
    assert history.values(
        "location", unique_id="a_b_c_NA_pm25_2017-12-20T12:00:00.000Z"
    ) == ["a_b"]
    assert history.report("air_history") == {"new": history.result.num_rows}


def test_initial_load_detects_key_skew_without_building_ids(
    spark, make_data, out_dir, monkeypatch
):
    def spy_size_and_skew(df, key):
        calls.append((get_executed_plan(df.select(*key)), size_and_skew(df, key)))
        return calls[-1][1]

    calls = []
    monkeypatch.setattr("terraloom.operators.loading.size_and_skew", spy_size_and_skew)
    monkeypatch.setattr("terraloom.operators.dedupe.SORTED_ROWS_PER_TASK", 1000)
    hot_key_rows = [
        make_reading("Stuck", NOON + timedelta(microseconds=i), float(i))
        for i in range(50)
    ]
    edge_case_rows = [
        make_reading(None, NOON, 1.0),
        make_reading("", NOON, 2.0),
        make_reading("Timeless", None, 3.0),
    ]
    colliding_rows = [
        make_reading("a_b", NOON, 4.0, city="c"),
        make_reading("a", NOON, 5.0, city="b_c"),
    ]
    data_dir = make_data(
        air_readings=assign_ids(
            [*hot_key_rows, *edge_case_rows, *colliding_rows], "line_id"
        )
        * 2
    )
    assert_matches_sql(
        air_history_load(spark, data_dir, out_dir), "air_history_load", data_dir
    )
    ((plan, stats),) = calls
    assert "concat_ws" not in plan and stats == (108, True)


def test_incremental_load_inserts_only_new_rows(spark, make_data, out_dir):
    air_history_load(
        spark,
        make_data(air_readings=assign_ids([make_reading("A", NOON, 1.0)], "line_id")),
        out_dir,
    )
    next_batch_dir = make_data(
        air_readings=assign_ids(
            [make_reading("A", NOON, 2.0), make_reading("B", NOON, 3.0)], "line_id"
        )
    )
    run = Run.of(air_history_load, spark, next_batch_dir, out_dir)
    assert run.values("location", "value") == [("A", 1.0), ("B", 3.0)]
    assert run.report("air_history") == {"new": 1}


def test_overlapping_partial_backfills_match_full_backfill(spark, awkward, out_dir):
    first_run = Run.of(
        air_backfill_tally,
        spark,
        awkward.data_dir,
        out_dir,
        last_file=date(2017, 12, 20),
    )
    assert max(first_run.values("file_date")) == date(2017, 12, 20)
    second_run = Run.of(
        air_backfill_tally,
        spark,
        awkward.data_dir,
        out_dir,
        first_file=date(2017, 12, 15),
    )
    assert_matches_sql(second_run.result, "air_backfill_tally", awkward.data_dir)
    assert (
        len(second_run.output("air_backfill_tally_json")) == second_run.result.num_rows
    )


def test_retention_expires_then_caps_each_parameter(spark, make_data, out_dir):
    cutoff = datetime(2017, 12, 22)
    rows = [
        make_reading("Old", cutoff - timedelta(microseconds=1), 1.0),
        make_reading("Edge", cutoff, 1.0, parameter="o3"),
    ]
    rows += [
        make_reading(name, datetime(2017, 12, 30), 1.0)
        for name in ("First", "Second", "Third")
    ]
    data_dir = make_data(air_readings=assign_ids(rows, "line_id"))
    run = Run.of(
        air_history_retention, spark, data_dir, out_dir, max_age_days=10, max_rows=2
    )
    assert run.values("location") == ["Edge", "First", "Second"]
    assert {"previous": 5, "expired": 1, "dropped": 1}.items() <= run.report(
        "air_recent"
    ).items()

    data_dir = make_data(
        air_readings=assign_ids(
            [*rows, make_reading("Newest", datetime(2017, 12, 31), 1.0)], "line_id"
        )
    )
    run = Run.of(
        air_history_retention, spark, data_dir, out_dir, max_age_days=10, max_rows=2
    )
    assert run.values("location") == ["Edge", "First", "Newest"]
    run = Run.of(
        air_history_retention, spark, data_dir, out_dir, max_age_days=10, max_rows=2
    )
    assert run.report("air_recent") == {
        "previous": 3,
        "expired": 0,
        "dropped": 0,
        "new": 0,
        "refused": 0,
        "total": 3,
    }


def test_new_rows_evict_existing_rows_regardless_of_event_time(
    spark, make_data, out_dir
):
    late_rows = [
        make_reading(
            f"Late {day}", datetime(2016, 1, day), 1.0, file_date=date(2017, 12, 31)
        )
        for day in (1, 2, 3)
    ]
    data_dir = make_data(
        air_readings=assign_ids(
            [make_reading("Stored", NOON, 1.0), *late_rows], "line_id"
        )
    )
    run = Run.of(air_make_room, spark, data_dir, out_dir, max_rows=2)
    assert run.values("location", "is_new") == [("Late 2", True), ("Late 3", True)]
    assert {"dropped": 1, "refused": 1}.items() <= run.report("air_limited").items()


def test_latest_merge_inserts_only_new_measurements(awkward):
    merged = awkward("air_latest_merge")
    assert merged.values("location", "value") == [
        ("Corrected", 6.0),
        ("Fresh", None),
        ("Nowhere", 7.0),
    ]
    assert [row["file_path"] for row in merged.output("unreadable_pages_json")] == [
        "latest/error.json"
    ]


def test_class_breaks_are_within_rank_error(sample, awkward):
    for runs in (sample, awkward):
        expected = query_duckdb(
            """SELECT parameter, utc::DATE AS obs_date, list(value) AS all_values FROM air_readings
               WHERE parameter IS NOT NULL AND utc IS NOT NULL AND isfinite(value) GROUP BY ALL""",
            runs.data_dir,
        ).to_pylist()
        actual = {
            (row["parameter"], row["obs_date"]): row
            for row in runs("approx_air_class_breaks").result.to_pylist()
        }
        assert len(actual) == len(expected)
        for group in expected:
            row, values = (
                actual[group["parameter"], group["obs_date"]],
                group["all_values"],
            )
            assert (row["n_values"], row["min_value"], row["max_value"]) == (
                len(values),
                min(values),
                max(values),
            )
            for percent in (20, 40, 60, 80):
                assert_near_quantile(row[f"q{percent}"], values, percent / 100)


def test_unprocessed_dumps_are_loaded_when_under_row_limit(spark, make_data, out_dir):
    rows = assign_ids(
        [
            make_reading("A", datetime(2017, 12, day), 1.0)
            for day in (27, 28, 29, 30, 31)
        ],
        "line_id",
    )
    air_make_room(spark, make_data(air_readings=rows[1:3]), out_dir)
    run = Run.of(air_make_room, spark, make_data(air_readings=rows), out_dir)
    assert run.values("utc", "is_new") == [
        (row["utc"], row is rows[-1]) for row in rows
    ]


def test_date_filter_prunes_scan_after_bulk_load(spark, data_root, out_dir):
    air_history_load(spark, str(data_root / "sf0.1"), out_dir)
    history_df = Outputs(spark, out_dir).table("air_history").read()
    one_day_df = history_df.filter(
        build_date_filter([(date(2017, 12, 1) - date(1970, 1, 1)).days], "obs_date")
    )
    assert (
        0
        < count_scanned_rows(one_day_df)
        < 2 * one_day_df.count()
        < history_df.count() / 20
    )


def test_retention_selects_candidates_without_shuffle(spark, make_data, monkeypatch):
    def spy_top_rows(candidates_df, *args):
        calls.append(
            (
                len(candidates_df.collect()),
                "Exchange hashpartitioning" in get_executed_plan(candidates_df),
            )
        )
        return top_rows(candidates_df, *args)

    monkeypatch.setattr("terraloom.operators.loading.top_rows", spy_top_rows)
    calls = []
    timestamps = [datetime(2017, 12, 31) - timedelta(day) for day in range(60)]
    data_dir = make_data(
        air_readings=assign_ids(
            [make_reading("Daily", utc, 1.0) for utc in timestamps], "line_id"
        )
    )
    retained_df = air_history_retention(spark, data_dir, max_rows=3)
    assert {row.utc for row in retained_df.collect()} == set(timestamps[:3])
    assert calls == [(3, False)]


@pytest.mark.parametrize("n_stations", [600, 2400])
def test_deduplication_partition_size_stays_bounded_as_input_grows(
    spark, make_data, out_dir, monkeypatch, n_stations
):
    def spy_dated(deduplicated_df):
        partition_sizes.extend(
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return dated(deduplicated_df)

    monkeypatch.setattr("terraloom.operators.dedupe.SORTED_ROWS_PER_TASK", 200)
    monkeypatch.setattr("terraloom.plans.air.retention.dated", spy_dated)
    partition_sizes = []
    rows = [
        make_reading(f"S{n}", NOON, value)
        for value in (1.0, 2.0)
        for n in range(n_stations)
    ]
    run = Run.of(
        air_history_retention,
        spark,
        make_data(air_readings=assign_ids(rows, "line_id")),
        out_dir,
    )
    assert run.values("value") == [1.0] * n_stations
    assert sum(partition_sizes) == n_stations and max(partition_sizes) <= 200


def test_incremental_load_prefilters_join_input_to_candidate_duplicates(
    spark, make_data, out_dir, monkeypatch
):
    def spy_skew_safe_join(df, *args):
        join_input_counts.append(df.count())
        return skew_safe_join(df, *args)

    monkeypatch.setattr(
        "terraloom.plans.air.retention.skew_safe_join", spy_skew_safe_join
    )
    join_input_counts = []
    rows = [make_reading(f"S{n}", NOON, 1.0) for n in range(1000)]
    air_history_retention(
        spark, make_data(air_readings=assign_ids(rows, "line_id")), out_dir
    )
    rows += [
        make_reading(name, NOON, 2.0, file_date=date(2017, 12, 31))
        for name in ("S7", "Fresh")
    ]
    run = Run.of(
        air_history_retention,
        spark,
        make_data(air_readings=assign_ids(rows, "line_id")),
        out_dir,
    )
    assert (
        run.values("location", value=2.0) == ["Fresh"] and run.result.num_rows == 1001
    )
    assert len(join_input_counts) == 1 and 3 <= join_input_counts[0] < 30
