"""Deduplication by key. Duplicates are partially aggregated first, so a hot key doesn't overload a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from terraloom.functions import ColumnOrName

# Rows take tens of times more space in a sort than on disk. This setting only affects speed and memory use.
SORTED_ROWS_PER_TASK = 500_000
# Number of hash buckets used to estimate skew. A bucket's row count is an upper bound for each key in it.
_KEY_HASH_BUCKETS = 1 << 14


def estimate_sort_tasks(n_rows: int, multiple_of: int) -> int | None:
    """Return the number of tasks needed to sort `n_rows` rows, or None if they fit in a single task."""
    if n_rows <= SORTED_ROWS_PER_TASK:
        return None
    return multiple_of * math.ceil(n_rows / (multiple_of * SORTED_ROWS_PER_TASK))


def key_hash_bucket(key_cols: Sequence[ColumnOrName]) -> Column:
    return pmod(xxhash64(*key_cols), _KEY_HASH_BUCKETS)


def _count_by_hash_bucket(df: DataFrame, key_cols: Sequence[ColumnOrName]) -> DataFrame:
    return df.groupBy(key_hash_bucket(key_cols)).count()


def is_skewed(bucket_counts: Sequence[int]) -> bool:
    """Return whether the largest `key_hash_bucket` count exceeds the mean by over 1% of `SORTED_ROWS_PER_TASK`."""
    return (
        max(bucket_counts, default=0) - sum(bucket_counts) / _KEY_HASH_BUCKETS
        > SORTED_ROWS_PER_TASK / 100
    )


def size_and_skew(df: DataFrame, key_cols: Sequence[ColumnOrName]) -> tuple[int, bool]:
    """Return the row count and whether the key is skewed, as defined by `is_skewed`."""
    counts = [
        bucket["count"] for bucket in _count_by_hash_bucket(df, key_cols).collect()
    ]
    return sum(counts), is_skewed(counts)


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by key into the session's shuffle partitions, which AQE may coalesce, or more if `n_rows` needs."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_rows <= n_partitions * SORTED_ROWS_PER_TASK:
        return df.repartition(*key_cols)
    return df.repartition(
        estimate_sort_tasks(n_rows, multiple_of=n_partitions), *key_cols
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[..., Column],
    sort_by: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    sort_prefix = [name for name in sort_by if name in key_cols]
    # Spark sorts by these columns. Putting a hash ahead of the keys resolves most comparisons on a single integer.
    group_cols = [
        *sort_prefix,
        xxhash64(*key_cols),
        *(name for name in key_cols if name not in sort_prefix),
    ]
    if gathered:
        # An aggregate would run its partial and final steps in the same task, and repack every row in both.
        window = Window.partitionBy(*group_cols).orderBy(
            *map(asc if agg_fn is min_by else desc, order_cols)
        )
        return (
            df.withColumn("_copy_no", row_number().over(window))
            .filter(col("_copy_no") == 1)
            .drop("_copy_no")
        )
    deduped_df = df.groupBy(*group_cols).agg(
        agg_fn(struct(*value_cols), struct(*order_cols)).alias("_chosen")
    )
    return deduped_df.select(*key_cols, "_chosen.*").select(*df.columns)


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    n_tasks: int | None = None,
    sort_by: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`.

    By default, each task sorts all the rows it scans. With `n_tasks`, keys are salted to distribute rows evenly over
    that many tasks, and the result is partitioned as by `repartition(n_tasks, *key_cols)`. If `sort_by` lists key
    columns, sorting the result's partitions by them needs no extra sort. Set `gathered` if the input is already
    partitioned by key, to skip partial aggregation and deduplicate in a single pass.
    """
    if n_tasks:
        salted_df = df.withColumn(
            "_share", pmod(xxhash64(*order_cols), n_tasks)
        ).repartition(n_tasks, *key_cols, "_share")
        df = (
            _deduplicate_by_key(salted_df, [*key_cols, "_share"], order_cols, min_by)
            .drop("_share")
            .repartition(n_tasks, *key_cols)
        )
    return _deduplicate_by_key(df, key_cols, order_cols, min_by, sort_by, gathered)


def first_per_key_auto_partitioned(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Run `first_per_key` with a task count sized to the input, regardless of the session's shuffle partitions.

    The input is counted eagerly, so it should be cheap to read twice. It is then repartitioned directly by key,
    or salted first if a key may have too many rows for one task.
    """
    n_rows, max_bucket_size = (
        _count_by_hash_bucket(df, key_cols)
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    n_tasks = estimate_sort_tasks(
        n_rows, multiple_of=df.sparkSession.sparkContext.defaultParallelism
    )
    if n_tasks and max_bucket_size <= SORTED_ROWS_PER_TASK:
        return first_per_key(df.repartition(n_tasks, *key_cols), key_cols, order_cols)
    return first_per_key(df, key_cols, order_cols, n_tasks)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols`."""
    return _deduplicate_by_key(df, key_cols, order_cols, max_by)
