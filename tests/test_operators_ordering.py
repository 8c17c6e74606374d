"""Sort-based operators checked against brute force. Inputs are skewed so that one group holds most of the rows."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from terraloom.operators.intervals import merge_intervals
from terraloom.operators.quantiles import exact_quantiles, value_counts
from terraloom.operators.ranking import add_row_numbers, sort_into_slices, top_rows
from terraloom.operators.windows import add_row_window_aggregates, flag_window_outliers
from tests.building import make_df
from tests.comparing import assert_same_rows


def make_skewed_rows(n: int) -> list[tuple]:
    rng = random.Random(n)
    return [
        (rng.choice(["hot"] * 9 + ["a", "b", None]), i, float(rng.randint(-20, 20)))
        for i in range(n)
    ]


def group_rows(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
        )
    ]


def test_skewed_group_is_distributed_across_slices(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sliced_df = sort_into_slices(
        make_df(spark, make_skewed_rows(4000), "g string, id int, value double"),
        ["g"],
        ["id"],
    )
    assert (
        max(size for _, size in sliced_df.groupBy("_slice").count().collect())
        < 4000 / 5
    )


def test_rows_are_numbered_across_slices(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_skewed_rows(2000)
    df = make_df(spark, rows, "g string, id int, value double")
    order_by = [desc("value"), "id"]
    expected = [
        (*row, row_number)
        for group in group_rows(rows)
        for row_number, row in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1])), 1
        )
    ]
    assert_same_rows(add_row_numbers(df, order_by, "place", per=["g"]), expected)
    for n in (3, 1200):
        assert_same_rows(
            top_rows(df, order_by, n, "place", per=["g"]),
            [row for row in expected if row[3] <= n],
        )


@pytest.mark.parametrize("parts", [2, 10])
def test_exact_quantiles_match_numpy(spark, configure, parts):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*make_skewed_rows(300), ("one", 0, 4.0), ("two", 0, 1.0), ("two", 1, 2.0)]
    df = make_df(
        spark,
        [*rows, ("two", 2, None), ("none", 0, None)],
        "g string, id int, value double",
    )
    expected = [
        (
            group[0][0],
            len(group),
            np.quantile(
                [row[2] for row in group], np.linspace(0, 1, parts + 1)
            ).tolist(),
        )
        for group in group_rows(rows)
    ]
    assert_same_rows(exact_quantiles(value_counts(df, ["g"]), ["g"], parts), expected)


@pytest.mark.parametrize("block_rows", [2, 50])
def test_row_windows_span_block_boundaries(spark, block_rows):
    rows = make_skewed_rows(200)
    df = make_df(spark, rows, "g string, id int, value double")
    aggregates = {"total": F.sum("value")}
    sums_df = add_row_window_aggregates(
        df, ["g"], ["id"], aggregates, before=4, after=3, block_rows=block_rows
    )
    expected = [
        (*row, sum(window_row[2] for window_row in group[max(i - 4, 0) : i + 4]))
        for group in group_rows(rows)
        for i, row in enumerate(group)
    ]
    assert_same_rows(sums_df, expected)


def test_merges_intervals_within_max_gap(spark):
    intervals_df = make_df(
        spark,
        [(1, 0, 10), (1, 2, 3), (1, 12, 12), (1, 15, 16), (2, 1, 1)],
        "g int, a int, b int",
    )
    merged_df = merge_intervals(intervals_df, ["g"], "a", "b", 2, {"n": count("*")})
    assert_same_rows(merged_df, [(1, 0, 12, 3), (1, 15, 16, 1), (2, 1, 1, 1)])


def make_sensor_rows() -> list[tuple]:
    """Generate series with ties, rows exactly on window bounds, gaps, extreme values and tiny noise on a large baseline."""
    rng = random.Random(7)
    start = datetime(1969, 12, 29)
    samplers = {
        "noisy": lambda: rng.gauss(20, 1) + rng.choice([0] * 40 + [6, 1e13]),
        "high": lambda: 1e9 + rng.choice([0] * 30 + [0.01]),
        "stuck": lambda: 0.1,
    }
    rows = [
        (
            name,
            start + timedelta(minutes=20 * rng.choice([*range(300), *range(400, 450)])),
            sampler(),
        )
        for name, sampler in samplers.items()
        for _ in range(400)
    ]
    rows += [
        ("noisy", start + timedelta(seconds=rng.uniform(0, 4e5)), samplers["noisy"]())
        for _ in range(200)
    ]
    return [*rows, ("lonely", start, 5.0)]


def brute_force_flags(rows: list[tuple], radius: timedelta) -> list[tuple]:
    flagged_rows = []
    for group in group_rows(rows):
        times = np.array([row[1] for row in group], "M8[us]")
        values = np.array([row[2] for row in group])
        is_outlier = np.zeros(len(group), bool)
        for centre in times:
            in_window = abs(times - centre) <= np.timedelta64(radius)
            is_outlier |= in_window & (
                abs(values - values[in_window].mean())
                > 3 * values[in_window].std() + 1e-6
            )
        flagged_rows += [(*row, bool(flag)) for row, flag in zip(group, is_outlier)]
    return flagged_rows


@pytest.mark.parametrize(
    "busy_day_rows, batch_rows", [(10_000, 10_000), (10_000, 7), (50, 31)]
)
def test_window_outliers_match_brute_force(spark, configure, busy_day_rows, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rows = make_sensor_rows()
    radius = timedelta(hours=5)
    df = make_df(spark, rows, "s string, t timestamp_ntz, v double")
    daily_counts_df = df.groupBy("s", col("t").cast("date")).count()
    flagged_df = flag_window_outliers(
        df,
        ["s"],
        "t",
        "v",
        daily_counts_df,
        radius=radius,
        deviations=3,
        busy_day_rows=busy_day_rows,
    )
    expected = brute_force_flags(rows, radius)
    assert {row[0] for row in expected if row[3]} == {"noisy", "high"}
    assert_same_rows(flagged_df, expected)
