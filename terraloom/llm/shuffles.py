"""Skew-resistant joins, prefix sums and materialization helpers."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from terraloom.functions import ColumnOrName
from terraloom.operators.ranking import SLICE_KEY, sort_into_slices, slice_offset
from terraloom.scratch import stage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context, so they don't accumulate on disk during a job."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return stage(df)


def shard_count(df: DataFrame, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to average at most `shard_size` each, with at least one per core."""
    return max(
        math.ceil(total_size / shard_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_partition_id(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based int column, assigning groups to partitions round-robin to balance the tasks."""
    spark = df.sparkSession
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartitionById(min(n_groups, n_tasks), id_col).groupBy(id_col)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: ColumnOrName
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which must be unique on `join_key`, using null-safe equality.

    The hash of `salt_by` spreads each key's rows over all partitions, and a lookup row is replicated only for the
    salts that occur with its key. The replicated rows are staged, so Spark broadcasts them if they are small enough.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "_slot", struct(join_key, pmod(xxhash64(salt_by), n_salts).alias("salt"))
    )
    salted_keys = salted.select("_slot").distinct()
    replicated = salted_keys.join(
        lookup_df, salted_keys["_slot"][join_key].eqNullSafe(lookup_df[join_key])
    ).drop(join_key)
    return salted.join(stage(replicated), "_slot", "left").drop("_slot")


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `values` with its exclusive prefix sum within the row's `per` group.

    Each group is summed in range slices, so no task processes more than a slice of it.
    """
    sliced = sort_into_slices(df, per, order_by)
    offsets = (
        sliced.groupBy(*SLICE_KEY)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(*SLICE_KEY, *(slice_offset(col(name)).alias(name) for name in values))
    )
    window = (
        Window.partitionBy(*SLICE_KEY)
        .orderBy("_sequence")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = (
        (col(name) + F.sum(value).over(window) - value).alias(name)
        for name, value in values.items()
    )
    return sliced.join(offsets, SLICE_KEY).select(*df.columns, *prefix_sums)
