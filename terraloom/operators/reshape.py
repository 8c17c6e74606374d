"""Pivoting, unpivoting and densifying tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from terraloom.scratch import stage


def to_wide(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """Pivot to one row per key, using `columns` to map labels to output column names.

    Explicit labels keep the schema fixed and avoid a pass to discover them. Duplicates resolve to the maximum value.
    """
    aggs = (
        F.max(when(col(label_col) == label, col(value_col))).alias(name)
        for label, name in columns.items()
    )
    return df.groupBy(*key_cols).agg(*aggs)


def to_long(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """Unpivot to one row per key and label, dropping null values. This is the inverse of `to_wide`."""
    entries = [
        struct(lit(label).alias(label_col), col(name).alias(value_col))
        for label, name in columns.items()
    ]
    return df.select(*key_cols, inline(array(*entries))).filter(
        col(value_col).isNotNull()
    )


def cross_join_axis(
    df: DataFrame, axis_df: DataFrame, piece_size: int = 10_000
) -> DataFrame:
    """Cross join `df` with the dimension table `axis_df`, such as a code list.

    Use this for dense outputs that need every combination, including zeros. `axis_df` is counted first: a small
    table is passed as one array in a scalar subquery, and a large one is split into chunks joined on chunk ID.
    """
    members = collect_list(struct(*axis_df.columns)).alias("_members")
    n_chunks = math.ceil(axis_df.count() / piece_size)
    if n_chunks <= 1:
        return df.select("*", inline(axis_df.agg(members).scalar()))
    chunks = axis_df.groupBy(
        pmod(xxhash64(*axis_df.columns), n_chunks).alias("_piece")
    ).agg(members)
    replicated = df.withColumn("_piece", explode(sequence(lit(0), lit(n_chunks - 1))))
    return replicated.join(stage(chunks), "_piece").select(
        *df.columns, inline("_members")
    )
