"""Centred sliding windows over series, by time range or row count."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    var_pop,
)

from terraloom.functions.dates import epoch_micros, to_micros
from terraloom.functions.numbers import floor_div
from terraloom.operators import sliding
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage

# Serialize the helpers with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sliding)

# A value must exceed its limit by this much, so rounding errors can't produce outliers in a run of constant values.
TOLERANCE = 1e-6
# A series with more rows than this on any day is split across tasks. This only affects performance.
DENSE_DAY_ROWS = 2000
_MAX_PHASES = 4096
_MOMENT_COLUMNS = ["_n", "_mean", "_scatter"]
_LIMIT_COLUMNS = ["_floor", "_ceiling"]


def flag_window_outliers(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    value_col: str,
    daily_counts_df: DataFrame,
    *,
    radius: timedelta,
    deviations: float,
    busy_day_rows: int = DENSE_DAY_ROWS,
) -> DataFrame:
    """Add an `outlier` flag for rows over `deviations` standard deviations from the mean of any containing window.

    Each row is the centre of a window over its series, extending `radius` in both directions, inclusive. The
    windows containing a row are those centred within `radius` of it, so two passes suffice: one computes each
    window's limits, the other finds the tightest limits near each row. Series, time and value must not be null.

    A typical series streams through one task for both passes. `daily_counts_df` has the series columns and a
    `count` per day. It identifies dense series, which are split across tasks without changing the results.
    """
    timed_df = df.withColumn("_time", epoch_micros(time_col))
    compute_limits = partial(sliding.own_limits, deviations=deviations)
    is_outlier = coalesce(
        _exceeds_limits(col(value_col), col(value_col)), lit(False)
    ).alias("outlier")

    def flag_unsplit_series(series_df: DataFrame) -> DataFrame:
        moments_df = series_df.withColumns(
            {"_n": lit(1.0), "_mean": col(value_col), "_scatter": lit(0.0)}
        )
        limits_df = _apply_sliding_windows(
            moments_df,
            series,
            to_micros(radius),
            _MOMENT_COLUMNS,
            compute_limits,
            sliding.tightest_limits,
        )
        return limits_df.select(*df.columns, is_outlier)

    dense_days_df = daily_counts_df.filter(col("count") > busy_day_rows)
    if dense_days_df.isEmpty():
        return flag_unsplit_series(timed_df)
    # Summary rows in `_add_limits_by_phase` are quadratic in the phase count; this limits them to an eighth of the rows.
    n_phases = least(ceil(sqrt(F.max("count")) / 4), lit(_MAX_PHASES))
    dense_series_df = stage(
        dense_days_df.groupBy(*series).agg(n_phases.alias("_phases"))
    )
    dense_limits_df = _add_limits_by_phase(
        stage(timed_df.join(dense_series_df, series)),
        series,
        value_col,
        to_micros(radius),
        compute_limits,
    )
    return flag_unsplit_series(
        timed_df.join(dense_series_df, series, "left_anti")
    ).unionByName(dense_limits_df.select(*df.columns, is_outlier))


def _exceeds_limits(min_value: Column, max_value: Column) -> Column:
    return (min_value < col("_floor") - TOLERANCE) | (
        max_value > col("_ceiling") + TOLERANCE
    )


def _apply_sliding_windows(
    df: DataFrame,
    partition_cols: Sequence[str],
    radius: int,
    inputs: list[str],
    *steps: sliding.WindowStep,
) -> DataFrame:
    schema = (
        df.drop(*inputs)
        .withColumns({name: lit(None).cast("double") for name in _LIMIT_COLUMNS})
        .schema
    )
    process_partition = partial(
        sliding.slide,
        series=partition_cols,
        radius=radius,
        inputs=inputs,
        steps=steps,
        outputs=_LIMIT_COLUMNS,
    )
    return (
        df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "_time")
        .mapInArrow(process_partition, schema)
    )


def _add_limits_by_phase(
    df: DataFrame,
    series: Sequence[str],
    value_col: str,
    radius: int,
    compute_limits: sliding.WindowStep,
) -> DataFrame:
    """Add the tightest limits to the rows of dense series, or nulls for rows known to be within their limits.

    Time is split into `_phases` tiles per radius, and every `_phases`-th tile has the same phase. A window
    starts and ends in tiles with the same phase as its centre, and covers any other tile fully or not at all.
    Each phase can therefore run as a separate task, with one summary row for each tile of the other phases.
    """
    n_phases = col("_phases")
    tile_key = [*series, "_phases", "_period", "_phase"]
    tiled_df = df.withColumns(
        {
            "_period": floor_div("_time", radius),
            "_phase": floor_div(pmod("_time", radius) * n_phases, radius),
        }
    )

    def apply_step_by_phase(
        timestamp_stats_df: DataFrame,
        tile_stats_df: DataFrame,
        inputs: list[str],
        step: sliding.WindowStep,
    ) -> DataFrame:
        other_phases = array_remove(sequence(lit(0), n_phases - 1), col("_phase"))
        summaries_df = tile_stats_df.withColumn("_phase", explode(other_phases))
        combined_df = timestamp_stats_df.unionByName(
            summaries_df, allowMissingColumns=True
        )
        return _apply_sliding_windows(
            combined_df, [*series, "_phase"], radius, inputs, step
        ).filter(col("_lowest").isNotNull())

    count = F.count("*").cast("double")
    start_time = F.min("_time").alias("_time")
    moment_aggs = (
        count.alias("_n"),
        avg(value_col).alias("_mean"),
        (count * var_pop(value_col)).alias("_scatter"),
    )
    min_max_aggs = F.min(value_col).alias("_lowest"), F.max(value_col).alias("_highest")
    timestamp_stats_df = tiled_df.groupBy(*tile_key, "_time").agg(
        *moment_aggs, *min_max_aggs
    )
    window_limits_df = stage(
        apply_step_by_phase(
            timestamp_stats_df,
            tiled_df.groupBy(*tile_key).agg(start_time, *moment_aggs),
            _MOMENT_COLUMNS,
            compute_limits,
        )
    )
    tile_limits_df = window_limits_df.groupBy(*tile_key).agg(
        start_time, F.max("_floor").alias("_floor"), F.min("_ceiling").alias("_ceiling")
    )
    tightest_limits_df = apply_step_by_phase(
        window_limits_df, tile_limits_df, _LIMIT_COLUMNS, sliding.tightest_limits
    )
    violations_df = stage(
        tightest_limits_df.filter(
            _exceeds_limits(col("_lowest"), col("_highest"))
        ).select(*series, "_time", *_LIMIT_COLUMNS)
    )
    return df.join(violations_df, [*series, "_time"], "left")


def add_row_window_aggregates(
    df: DataFrame,
    series: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    before: int,
    after: int,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add `aggregates` over a frame from `before` rows preceding to `after` rows following, within each series.

    Sorted rows are split into blocks, and boundary rows are replicated to the neighbouring blocks that need them.
    """
    position = col("_position")
    block_ids = sequence(
        floor_div(position - after, block_rows),
        floor_div(position + before, block_rows),
    )
    window = (
        Window.partitionBy("_block", *series)
        .orderBy(position)
        .rowsBetween(-before, after)
    )
    return (
        add_row_numbers(df, [*series, *order_cols], "_position")
        .withColumn("_block", explode(block_ids))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_block") == floor_div(position, block_rows))
        .drop("_position", "_block")
    )
