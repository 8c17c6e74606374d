"""Join, pair generation and reshape operators checked against brute force."""

import random
from datetime import datetime, timedelta
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from terraloom.operators.intervals import TIME_BUCKET_KEY, bucket_by_time
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.matching import substring_join
from terraloom.operators.pairs import pairs_within_groups
from terraloom.operators.reshape import cross_join_axis, to_long, to_wide
from terraloom.operators.series import fill_years, with_yearly_changes
from terraloom.scratch import stage
from tests.building import get_executed_plan, make_df
from tests.comparing import assert_same_rows


def test_skewed_join_key_is_split_even_before_aggregation_on_same_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 100_000, 1, 10).selectExpr(
        "if(id % 10 = 0, id % 1000, 0) AS g", "xxhash64(id) AS noise"
    )
    counts_df = stage(skewed_df.groupBy("g").count())
    result_df = (
        skew_safe_join(skewed_df, counts_df, ["g"])
        .groupBy("g")
        .agg(count("*") == F.max("count"), F.max("noise"))
    )
    assert all(row[1] for row in result_df.collect())
    assert "skew=true" in get_executed_plan(result_df)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(3)
    texts = {"".join(rng.choices("ab.\n🌍", k=rng.randint(0, 30))) for _ in range(80)}
    substrings = {
        text[start : start + rng.randint(0, 9)] for text in texts for start in (0, 5)
    } | {"zz"}
    joined_df = substring_join(
        make_df(spark, [(text,) for text in [*texts, None]], "text string"),
        "text",
        make_df(
            spark, [(substring,) for substring in [*substrings, None]], "needle string"
        ),
        "needle",
    )
    assert_same_rows(
        joined_df,
        [
            (text, substring)
            for text in texts
            for substring in substrings
            if substring in text
        ],
    )


@pytest.mark.parametrize(
    "with_self, choose", [(False, combinations), (True, combinations_with_replacement)]
)
def test_pairs_within_groups_emits_each_pair_once_across_blocks(
    spark, with_self, choose
):
    groups = {"large": range(40), "small": range(3), "single": range(1)}
    members_df = make_df(
        spark,
        [(group, n, -n) for group, ids in groups.items() for n in ids],
        "g string, n int, v int",
    )
    pairs_df = pairs_within_groups(
        members_df, ["g"], "n", with_self=with_self, block_size=6
    ).select("g", "a.n", "b.n", "b.v")
    assert_same_rows(
        pairs_df,
        [(group, a, b, -b) for group, ids in groups.items() for a, b in choose(ids, 2)],
    )


def test_time_bucket_join_matches_once_for_any_interval_length(spark):
    rng = random.Random(5)
    epoch = datetime(1970, 1, 1)
    timestamps = [epoch + timedelta(hours=hour) for hour in range(-200, 200, 4)]
    intervals = {
        (start := rng.choice(timestamps), start + timedelta(hours=4 * 5**exponent - 8))
        for exponent in [*range(9)] * 4
    }
    left_df, right_df = bucket_by_time(
        make_df(spark, [(timestamp,) for timestamp in timestamps], "t timestamp_ntz"),
        "t",
        make_df(spark, [*intervals, (epoch, None)], "a timestamp_ntz, b timestamp_ntz"),
        "a",
        "b",
    )
    assert right_df.count() <= 2 * len(intervals)
    matched_df = (
        left_df.join(right_df, TIME_BUCKET_KEY)
        .filter("t BETWEEN a AND b")
        .select("t", "a", "b")
    )
    assert_same_rows(
        matched_df, [(t, a, b) for t in timestamps for a, b in intervals if a <= t <= b]
    )


def test_to_wide_and_to_long_round_trip(spark):
    rows = [("a", 2000, 1.0), ("a", 2001, 2.0), ("b", 2001, 3.0)]
    columns = {2000: "y0", 2001: "y1", 2002: "y2"}
    wide_df = to_wide(
        make_df(spark, rows, "k string, year int, v double"),
        ["k"],
        "year",
        "v",
        columns,
    )
    assert wide_df.columns == ["k", "y0", "y1", "y2"]
    assert_same_rows(to_long(wide_df, ["k"], "year", "v", columns), rows)


@pytest.mark.parametrize("n_members", [0, 3, 25])
def test_cross_join_axis_handles_any_axis_length(spark, n_members):
    joined_df = cross_join_axis(
        spark.range(2), spark.range(n_members).toDF("member"), piece_size=4
    )
    assert_same_rows(
        joined_df, [(row, member) for row in range(2) for member in range(n_members)]
    )


@pytest.mark.parametrize(
    "pad, changes", [(True, [None, None, 0.0, 0.5, 0.0]), (False, [None] * 5)]
)
def test_pct_change_across_missing_years(spark, pad, changes):
    series_df = make_df(
        spark, [("a", 2001, 2.0), ("a", 2003, 3.0)], "k string, year int, v double"
    )
    result_df = with_yearly_changes(
        fill_years(series_df, ["k"], "year", "v", 2000, 2004), ["k"], "year", "v", pad
    )
    assert_same_rows(
        result_df.select("year", "pct_change"), zip(range(2000, 2005), changes)
    )
