"""Exact quantiles of groups too large for `percentile`, which holds a group's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from terraloom.functions.numbers import floor_div
from terraloom.operators.ranking import SLICE_KEY, sort_into_slices, slice_offset


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return a column's histogram as (group_cols, value, n). Negative zero is normalized to zero."""
    return df.groupBy(*group_cols, (col(value_col) + 0.0).alias("value")).agg(
        count("*").alias("n")
    )


def exact_quantiles(
    histogram: DataFrame, group_cols: Sequence[str], parts: int
) -> DataFrame:
    """Compute `n_values` and the `quantiles` 0, 1/parts, ..., 1 for each group of a `value_counts` histogram.

    Quantile q is interpolated linearly at position q * (n - 1) of the sorted values. Nulls are ignored.
    """
    sliced = sort_into_slices(
        histogram.filter(col("value").isNotNull()), group_cols, ["value"]
    )
    size = col("size")
    offset = col("before")
    total = col("n_values")
    rank = col("rank")
    slice_stats = (
        sliced.groupBy(*SLICE_KEY)
        .agg(F.sum("n").alias("size"))
        .withColumns(
            {
                "before": slice_offset(size),
                "n_values": F.sum(size).over(Window.partitionBy("_group")),
            }
        )
    )
    slice_window = Window.partitionBy(*SLICE_KEY).orderBy("value")
    start_rank = offset + col("through") - col("n")
    scaled_position = col("part") * (total - 1)
    # Each distinct value covers `n` ranks from `start_rank`, so it can only affect quantiles within these bounds.
    first_part = greatest(
        floor_div((start_rank - 1) * parts, greatest(total - 1, lit(1))), lit(0)
    )
    last_part = least(
        floor_div((start_rank + col("n")) * parts, greatest(total - 1, lit(1))),
        lit(parts),
    )
    neighbours = (
        sliced.withColumn("through", F.sum("n").over(slice_window))
        .join(slice_stats, SLICE_KEY)
        .withColumn("part", explode(sequence(first_part, last_part)))
        .withColumn(
            "rank",
            explode(
                array(
                    floor_div(scaled_position, parts),
                    -floor_div(-scaled_position, parts),
                )
            ),
        )
        .filter((rank >= start_rank) & (rank < start_rank + col("n")))
    )
    low, high = F.min("value"), F.max("value")
    return (
        neighbours.repartition(*group_cols)
        .groupBy(*group_cols, "n_values", "part")
        .agg((low + (high - low) * (scaled_position % parts / parts)).alias("quantile"))
        .groupBy(*group_cols, "n_values")
        .agg(
            sort_array(collect_list(struct("part", "quantile"))).quantile.alias(
                "quantiles"
            )
        )
    )
