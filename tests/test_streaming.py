"""Test streaming queries with failures, restarts and late-arriving data."""

import os
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from terraloom.sources.inputs import SCHEMAS
from terraloom.sources.outputs import Outputs
from terraloom.sources.tables import Table
from terraloom.streaming.coverage import Coverage
from terraloom.streaming.daily_files import DailyFileSource
from terraloom.streaming.hourly_means import HourlyMeans
from terraloom.streaming.ingest import Ingest, stream_air_ingest
from terraloom.streaming.latest import LatestObservations
from terraloom.streaming.outliers import Outliers
from terraloom.streaming.sessions import Sessions, stream_reporting_sessions
from terraloom.streaming.settled_days import FinalizedDays
from tests.awkward_rows import assign_ids, make_reading
from tests.building import make_arrow_table, get_executed_plan, reports
from tests.comparing import assert_matches_sql, assert_same_rows, query_duckdb

START = datetime(2017, 12, 1)


def make_delivered_reading(day: int, location: str, hour: float, value: float) -> dict:
    return make_reading(
        location,
        START + timedelta(hours=hour),
        value,
        file_date=(START + timedelta(days=day)).date(),
    )


READINGS = assign_ids(
    [
        *(
            make_delivered_reading(
                1, "Explained", minute / 60, 50.0 if minute == 7 else 10.0
            )
            for minute in range(30)
        ),
        *(make_delivered_reading(1, "Gappy", hour, 1.0) for hour in (5, 29)),
        make_delivered_reading(1, "Exposed", 23, 50.0),
        *(
            make_delivered_reading(3, "Explained", 0.5 + minute / 60, 50.0)
            for minute in range(10)
        ),
        make_delivered_reading(3, "Gappy", 5, 99.0),
        make_delivered_reading(3, "Gappy", 17, 1.0),
        *(make_delivered_reading(4, "Exposed", 24 + hour, 10.0) for hour in range(24)),
        make_delivered_reading(4, "Gappy", 0, 1.0),
        make_delivered_reading(20, "Gappy", 1, 1.0),
        make_delivered_reading(20, "Gappy", 20 * 24, 1.0),
    ],
    "line_id",
)
FILE_DATES = sorted({row["file_date"] for row in READINGS})
CONSUMERS = {
    "stream_air_ingest": Ingest,
    "stream_daily_coverage": Coverage,
    "stream_hourly_means": HourlyMeans,
    "stream_latest_observations": lambda outputs: LatestObservations(outputs, 24),
    "stream_reporting_sessions": lambda outputs: Sessions(outputs, timedelta(hours=12)),
    "stream_settled_days": FinalizedDays,
    "stream_window_outliers": Outliers,
}


def write_daily_files(
    folder: Path, days: list, rows: list[dict] = READINGS
) -> DailyFileSource:
    folder.mkdir(exist_ok=True)
    for day in days:
        file_index = len(list(folder.iterdir()))
        path = folder / f"{file_index}.parquet"
        pq.write_table(
            make_arrow_table(
                [row for row in rows if row["file_date"] == day],
                SCHEMAS["air_readings"],
            ),
            path,
        )
        os.utime(path, (1e9 + file_index, 1e9 + file_index))
    return DailyFileSource(str(folder), max_files_per_batch=1)


@pytest.mark.parametrize("name", CONSUMERS)
def test_output_is_exactly_once_after_failure_between_write_and_commit(
    spark, make_data, tmp_path, out_dir, name
):
    failing = CONSUMERS[name](Outputs(spark, out_dir))
    handle_batch = failing.handle_batch

    def write_then_fail(batch, batch_id):
        handle_batch(batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the batch was committed")

    failing.handle_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing.follow(
            write_daily_files(tmp_path / "in", FILE_DATES[:2])
        ).awaitTermination()

    resumed = CONSUMERS[name](Outputs(spark, out_dir))
    folder = write_daily_files(tmp_path / "in", FILE_DATES[2:]).folder
    resumed.follow(DailyFileSource(folder, max_files_per_batch=2)).awaitTermination()
    assert_matches_sql(resumed.result(), name, make_data(air_readings=READINGS))


def test_later_readings_retract_outlier(spark, tmp_path, out_dir):
    outliers = Outliers(Outputs(spark, out_dir))
    outliers.follow(
        write_daily_files(tmp_path / "in", FILE_DATES[:1])
    ).awaitTermination()
    assert_same_rows(outliers.result().select("location"), [("Explained",)])
    outliers.follow(
        write_daily_files(tmp_path / "in", FILE_DATES[1:2])
    ).awaitTermination()
    assert outliers.result().isEmpty()


def test_redelivered_file_is_deduplicated(spark, tmp_path, out_dir):
    Ingest(Outputs(spark, out_dir)).follow(
        write_daily_files(tmp_path / "in", [FILE_DATES[-1]] * 2)
    ).awaitTermination()
    assert reports(out_dir, "live_history") == [
        {"batch": 0, "accepted": 1, "refused": 1, "new": 1},
        {"batch": 1, "accepted": 1, "refused": 1, "new": 0},
    ]


@pytest.mark.parametrize("n_copies, n_tasks, n_sorts", [(2, 16, 1), (500, 8, 2)])
def test_ingest_shuffles_once_and_deduplicates_skewed_keys_before_shuffle(
    spark, make_data, out_dir, monkeypatch, n_copies, n_tasks, n_sorts
):
    def spy_save(writer, folder, kind):
        plans.append(get_executed_plan(writer._df))
        Table._save(ingest.history, writer, folder, kind)

    ingest = Ingest(Outputs(spark, out_dir))
    plans = []
    monkeypatch.setattr(ingest.history, "_save", spy_save)
    monkeypatch.setattr("terraloom.operators.dedupe.SORTED_ROWS_PER_TASK", 1000)
    hours = [(day, 24 * day + hour) for day in (1, 2) for hour in range(-12, 18)]
    rows = [
        make_delivered_reading(day, f"Station {i}", hour, day)
        for day, hour in hours
        for i in range(300)
    ]
    rows += [
        make_delivered_reading(day, "Stuck", 24, value)
        for day in (1, 2)
        for value in range(n_copies)
    ]
    data_dir = make_data(air_readings=assign_ids(rows, "line_id"))
    assert_matches_sql(
        ingest.replay(data_dir, days_per_batch=1), "stream_air_ingest", data_dir
    )
    assert [
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) for plan in plans
    ] == [[str(n_tasks)]] * 2
    assert [plan.count("Sort [") for plan in plans] == [n_sorts] * 2
    assert [
        len(re.findall("SortAggregate|WindowGroupLimit", plan)) for plan in plans
    ] == [n_sorts] * 2
    dates_per_file = [
        pq.read_table(path)["obs_date"].to_pylist()
        for path in Path(ingest.history.path).rglob("part-*")
    ]
    assert dates_per_file and all(days == sorted(days) for days in dates_per_file)


def test_ingest_prunes_columns_not_needed_by_history(spark, tmp_path, out_dir, capsys):
    query = Ingest(Outputs(spark, out_dir)).follow(
        write_daily_files(tmp_path / "in", FILE_DATES[:1])
    )
    query.awaitTermination()
    query.explain()
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", capsys.readouterr().out
    )
    assert "line_id" in scanned_columns and "unit" not in scanned_columns


def test_replay_preserves_date_order_and_picks_up_newly_archived_days(
    spark, make_data, out_dir
):
    initial_rows = [row for row in READINGS if row["file_date"] <= FILE_DATES[1]]
    for rows in (initial_rows, READINGS):
        data_dir = make_data(air_readings=rows[::-1])
        assert_matches_sql(
            stream_air_ingest(spark, data_dir, out_dir, days_per_batch=1),
            "stream_air_ingest",
            data_dir,
        )
    assert [report["batch"] for report in reports(out_dir, "live_history")] == [
        0,
        1,
        2,
        3,
    ]


def test_replay_resumes_after_failure(spark, make_data, out_dir):
    data_dir = make_data(air_readings=READINGS)
    failing = Coverage(Outputs(spark, out_dir))
    handle_batch = failing.handle_batch

    def fail_on_second_batch(batch, batch_id):
        if batch_id == 1:
            raise InterruptedError("stopped midway")
        handle_batch(batch, batch_id)

    failing.handle_batch = fail_on_second_batch
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        failing.replay(data_dir, days_per_batch=1)
    result_df = Coverage(Outputs(spark, out_dir)).replay(data_dir, days_per_batch=4)
    assert_matches_sql(result_df, "stream_daily_coverage", data_dir)


def test_file_with_month_old_mtime_is_processed(spark, make_data, tmp_path, out_dir):
    coverage = Coverage(Outputs(spark, out_dir))
    coverage.follow(
        write_daily_files(tmp_path / "in", FILE_DATES[:-1])
    ).awaitTermination()
    source = write_daily_files(tmp_path / "in", FILE_DATES[-1:])
    os.utime(max((tmp_path / "in").iterdir()), (1e9 - 30 * 86400,) * 2)
    coverage.follow(source).awaitTermination()
    assert_matches_sql(
        coverage.result(), "stream_daily_coverage", make_data(air_readings=READINGS)
    )


def test_replay_picks_up_backfilled_rows_and_skips_completed_days(
    spark, make_data, out_dir
):
    coverage = Coverage(Outputs(spark, out_dir))
    data_dir = make_data(air_readings=READINGS)
    coverage.replay(make_data(air_readings=READINGS[::2]), days_per_batch=9)
    assert_matches_sql(
        coverage.replay(data_dir, days_per_batch=9), "stream_daily_coverage", data_dir
    )
    coverage.follow = lambda source: pytest.fail(
        "a finished delivery was started again"
    )
    assert_matches_sql(
        coverage.replay(data_dir, days_per_batch=2), "stream_daily_coverage", data_dir
    )


@pytest.mark.parametrize("name", CONSUMERS)
def test_progress_reports_count_each_reading_once(spark, awkward, name):
    for consumer_name in CONSUMERS:
        awkward.start(consumer_name)
    out_dir = awkward(name).out_dir
    batches = reports(
        out_dir, f"{CONSUMERS[name](Outputs(spark, out_dir)).name}_progress"
    )
    assert [batch["batch"] for batch in batches] == list(range(len(batches)))
    n_readings = len(query_duckdb("FROM air_readings", awkward.data_dir))
    assert sum(batch["accepted"] + batch["refused"] for batch in batches) == n_readings
    assert not any(batch["too_late"] for batch in batches)


@pytest.mark.parametrize(
    "name", ["stream_reporting_sessions", "stream_window_outliers"]
)
def test_timeouts_evict_state_and_late_file_is_reported(
    spark, make_data, tmp_path, out_dir, name
):
    later_rows = [
        make_delivered_reading(
            100, "Later", 100 * 24 + minute / 60, 1.0 if minute else 9.0
        )
        for minute in range(20)
    ]
    on_time_rows = [
        *READINGS,
        *(row | {"line_id": 2**62 + 1 + i} for i, row in enumerate(later_rows)),
    ]
    consumer = CONSUMERS[name](Outputs(spark, out_dir))
    folder = write_daily_files(
        tmp_path / "in", [*FILE_DATES, later_rows[0]["file_date"]], on_time_rows
    ).folder
    consumer.catch_up(DailyFileSource(folder))
    consumer.catch_up(write_daily_files(tmp_path / "in", FILE_DATES[:1]))
    first, timed_out, late = reports(out_dir, f"{consumer.name}_progress")
    assert (
        first["state_keys"] > timed_out["state_keys"] == late["state_keys"] == 1
        and late["too_late"] > 0
    )
    assert_matches_sql(consumer.result(), name, make_data(air_readings=on_time_rows))


def test_outliers_stay_exact_when_series_exceeds_state_limit(
    spark, make_data, tmp_path, out_dir
):
    extra_rows = [
        make_delivered_reading(4, "Exposed", 30 + minute / 60, 10.0)
        | {"line_id": 1000 + minute}
        for minute in range(20)
    ]
    outliers = Outliers(Outputs(spark, out_dir), most_state_rows=35)
    rows = [*READINGS, *extra_rows]
    outliers.catch_up(write_daily_files(tmp_path / "in", FILE_DATES[:1], rows))
    assert not outliers.busy.exists()
    outliers.catch_up(
        DailyFileSource(write_daily_files(tmp_path / "in", FILE_DATES[1:], rows).folder)
    )
    assert_same_rows(
        outliers.busy.read().select("location").distinct(),
        [("Explained",), ("Exposed",)],
    )
    assert_matches_sql(
        outliers.result(), "stream_window_outliers", make_data(air_readings=rows)
    )


def test_series_sharing_state_key_have_separate_windows(
    spark, make_data, tmp_path, out_dir
):
    singleton_rows = [
        make_delivered_reading(4, f"Lone {i}", 96, 1000.0 * i) for i in range(3000)
    ]
    spiked_rows = [
        make_delivered_reading(4, f"Spiked\0{i}", 96 + hour / 2, 1.0 if hour else 9.0)
        for i in range(20)
        for hour in range(20)
    ]
    outliers = Outliers(Outputs(spark, out_dir))
    rows = assign_ids([*singleton_rows, *spiked_rows], "line_id")
    outliers.catch_up(write_daily_files(tmp_path / "in", [rows[0]["file_date"]], rows))
    assert (
        reports(out_dir, "live_outliers_progress")[0]["state_keys"]
        < len(singleton_rows) / 2
    )
    assert outliers.result().count() == 20
    assert_matches_sql(
        outliers.result(), "stream_window_outliers", make_data(air_readings=rows)
    )


def test_stations_sharing_state_key_keep_separate_sessions_across_restart(
    spark, make_data, tmp_path, out_dir, configure
):
    gapped_rows = [
        make_delivered_reading(1, f"Station\0{i}", hour, 1.0)
        for i in range(2000)
        for hour in (5, 29)
    ]
    gap_filling_rows = [
        make_delivered_reading(3, f"Station\0{i}", 17, 1.0) for i in range(0, 2000, 2)
    ]
    rows = assign_ids([*gapped_rows, *gap_filling_rows], "line_id")
    for day, n_partitions in zip(FILE_DATES, ("4", "7")):
        configure("spark.sql.shuffle.partitions", n_partitions)
        sessions = Sessions(Outputs(spark, out_dir), timedelta(hours=12))
        sessions.catch_up(write_daily_files(tmp_path / "in", [day], rows))
    assert sessions.result().count() == 3000
    assert_matches_sql(
        sessions.result(), "stream_reporting_sessions", make_data(air_readings=rows)
    )
    assert all(
        batch["state_keys"] < 200
        for batch in reports(out_dir, "reporting_sessions_progress")
    )


def test_timeout_evicts_only_closed_sessions_from_shared_state_key(
    spark, make_data, out_dir
):
    closed = [make_delivered_reading(1, f"Closed {i}", 5, 1.0) for i in range(2000)]
    ongoing = [
        make_delivered_reading(day, f"Ongoing {i}", 2300 + day, 1.0)
        for day in (100, 101, 102)
        for i in range(20)
    ]
    data_dir = make_data(air_readings=assign_ids([*closed, *ongoing], "line_id"))
    sessions = stream_reporting_sessions(spark, data_dir, out_dir, days_per_batch=2)
    assert_matches_sql(sessions, "stream_reporting_sessions", data_dir)
    assert reports(out_dir, "reporting_sessions_progress")[-1]["state_keys"] <= 20


def test_timeout_does_not_fire_for_key_with_open_session(
    spark, make_data, tmp_path, out_dir
):
    rows_with_nulls = [
        make_delivered_reading(30, None, 720, 1.0),
        make_delivered_reading(30, "Timeless", 720, 1.0) | {"utc": None},
    ]
    times = [(1, 5), (30, 720), (60, 1440), (61, 1450)]
    rows = assign_ids(
        [
            *rows_with_nulls,
            *(
                make_delivered_reading(day, name, hour, 1.0)
                for day, hour in times
                for name in ("", "A")
            ),
        ],
        "line_id",
    )
    sessions = Sessions(Outputs(spark, out_dir), timedelta(hours=12))
    days = sorted({row["file_date"] for row in rows})
    query = sessions.follow(
        DailyFileSource(write_daily_files(tmp_path / "in", days[:-1], rows * 2).folder)
    )
    query.awaitTermination()
    data_updates, timeout_updates = (
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )
    assert data_updates > timeout_updates == 0
    sessions.catch_up(write_daily_files(tmp_path / "in", days[-1:], rows * 2))
    assert_matches_sql(
        sessions.result(), "stream_reporting_sessions", make_data(air_readings=rows * 2)
    )


@pytest.mark.parametrize("name", ["stream_air_ingest", "stream_reporting_sessions"])
def test_handles_fully_rejected_batch_blank_locations_and_duplicates(
    spark, make_data, out_dir, name
):
    null_utc_row = make_delivered_reading(0, "Timeless", 0, 1.0) | {"utc": None}
    rows = assign_ids(
        [
            null_utc_row,
            *(
                make_delivered_reading(1, location, 5, 1.0)
                for location in (None, "", " ", "a", "A")
            ),
        ],
        "line_id",
    )
    data_dir = make_data(air_readings=rows * 2)
    assert_matches_sql(
        CONSUMERS[name](Outputs(spark, out_dir)).replay(data_dir, days_per_batch=1),
        name,
        data_dir,
    )


def test_only_largest_series_spill_when_state_key_is_full(
    spark, make_data, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr("terraloom.streaming.outliers.N_SHARDS", 1)
    outliers = Outliers(Outputs(spark, out_dir), most_state_rows=50)
    outliers.catch_up(write_daily_files(tmp_path / "in", FILE_DATES))
    assert_same_rows(
        outliers.busy.read().select("location").distinct(), [("Explained",)]
    )
    assert_matches_sql(
        outliers.result(), "stream_window_outliers", make_data(air_readings=READINGS)
    )
