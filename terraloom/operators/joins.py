"""Joins between rows and per-group lookup tables on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a staged or stored table without concentrating a hot key in a single task.

    If the table's files are small, Spark broadcasts it and `df` isn't shuffled. Otherwise both sides are
    shuffled and AQE splits the skewed partitions. This requires both sides to come directly from a shuffle,
    so `lookup_df` must be materialized rather than a lazy aggregate. It also requires that no downstream step
    relies on the join's output partitioning, which the extra hash join key ensures.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    if any(
        left.schema[key].dataType.typeName() != right.schema[key].dataType.typeName()
        for key in keys
    ):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
