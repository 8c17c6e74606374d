"""Distributed row numbering that avoids sorting a whole group in one task.

Rows are range-partitioned into slices, which are materialized so that their boundaries stay fixed in later
steps. A row's number is its position within its slice plus its group's row count in all preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from terraloom.functions import ColumnOrName
from terraloom.scratch import stage

SLICE_KEY = ["_group", "_slice"]
# Up to this many rows per group, Spark applies a window's rank limit in each task before the shuffle.
PRE_SHUFFLE_LIMIT = 1000


def sort_into_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    tiebreakers: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Range-partition, sort and stage `df`, adding `_group`, `_slice` and a `_sequence` consecutive within each slice.

    `tiebreakers` are used for sorting but not partitioning, so their possibly large values are never sampled to
    the driver.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by, *tiebreakers
    )
    indexed = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_sequence": monotonically_increasing_id()}
    )
    # Wrapping the group columns in a struct makes joins on them null-safe.
    return stage(indexed).withColumn(
        "_group", struct(*group_cols) if group_cols else lit(0)
    )


def slice_offset(size: Column) -> Column:
    """Sum `size` over the group's preceding slices. Expects one row per group and slice."""
    return F.sum(size).over(Window.partitionBy("_group").orderBy("_slice")) - size


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    per: Sequence[str] = (),
    tiebreakers: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add 1-based row numbers ordered by `order_by` then `tiebreakers`, within each `per` group or globally."""
    sliced = sort_into_slices(df, per, order_by, tiebreakers)
    offsets = (
        sliced.groupBy(*SLICE_KEY)
        .agg(count("*").alias("size"), F.min("_sequence").alias("start"))
        .select(
            *SLICE_KEY, (slice_offset(col("size")) + 1 - col("start")).alias("_shift")
        )
    )
    return sliced.join(offsets, SLICE_KEY).select(
        *df.columns, (col("_sequence") + col("_shift")).alias(output_col)
    )


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows ordered by `order_by`, per group or globally, with 1-based row numbers."""
    if n > PRE_SHUFFLE_LIMIT:
        numbered = add_row_numbers(df, order_by, output_col, per)
    else:
        candidates = df if per else df.orderBy(*order_by).limit(n)
        numbered = candidates.withColumn(
            output_col, row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        )
    return numbered.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )
