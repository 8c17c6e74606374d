"""Helpers for controlling where expensive column expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct

from terraloom.functions import ColumnOrName


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once and reused by downstream filters and projections.

    With `withColumns`, the optimizer inlines an expression into every filter that references it, so a parse
    runs once per predicate. A generator acts as an optimization barrier that prevents this.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(record)))


def spread(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, before a step that multiplies the row count.

    The explicit partition count stops AQE from coalescing partitions that are small now but grow downstream.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores, before expensive per-row work.

    A large input already has enough partitions and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
