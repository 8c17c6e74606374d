"""Pair generation within groups, for outputs with one row per pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from terraloom.operators.columns import spread
from terraloom.operators.joins import skew_safe_join
from terraloom.scratch import stage


def pairs_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    *,
    with_self: bool = False,
    block_size: int = 256
) -> DataFrame:
    """Return each pair of group members as the group columns and structs `a` and `b`, where `a[id_col] < b[id_col]`.

    `df` must have one row per group and ID. The structs contain all non-group columns. `with_self` also pairs
    each member with itself.

    Large groups are split into blocks of about `block_size` members and processed by block pair, so no task
    holds or explodes a whole group. Pairs are generated after the shuffle: an aggregation that immediately
    follows is partially computed in the same task, so only each task's distinct pairs are shuffled.
    """
    a = col("a")
    b = col("b")
    block = col("_block")
    other_block = col("_other")
    member = struct(*(column for column in df.columns if column not in group_cols))
    large_groups = (
        df.groupBy(*group_cols)
        .agg(ceil(count("*") / block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    n_blocks = coalesce("_blocks", lit(1))
    replicated = (
        skew_safe_join(df, stage(large_groups), group_cols, "left")
        .withColumn("_block", pmod(xxhash64(id_col), n_blocks))
        .withColumn("_other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"_low": least(block, other_block), "_high": greatest(block, other_block)}
        )
    )
    block_pair_key = [*group_cols, "_low", "_high"]
    in_order = a[id_col] <= b[id_col] if with_self else a[id_col] < b[id_col]
    return (
        spread(replicated, *block_pair_key)
        .groupBy(*block_pair_key)
        .agg(
            collect_list(when(block == col("_low"), member)).alias("_lows"),
            collect_list(when(block == col("_high"), member)).alias("_highs"),
        )
        .withColumn("a", explode("_lows"))
        .withColumn("b", explode("_highs"))
        .filter(in_order | (col("_low") != col("_high")))
        .select(
            *group_cols,
            when(in_order, a).otherwise(b).alias("a"),
            when(in_order, b).otherwise(a).alias("b")
        )
    )


def cross_join_within_groups(
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    block_size: int = 1000,
) -> DataFrame:
    """Cross join `left_df` and `right_df` within each group, for outputs that need every combination.

    Adaptive query execution sizes a join by its input, so it would compute a group's whole product in one task.
    To avoid that, the left side is salted into blocks of about `block_size` rows and the right side is replicated
    for each block.
    """
    left_df = stage(left_df)
    block_counts = stage(
        left_df.groupBy(*group_cols).agg(ceil(count("*") / block_size).alias("_blocks"))
    )
    salted = skew_safe_join(left_df, block_counts, group_cols).withColumn(
        "_block", pmod(xxhash64(*left_df.columns), "_blocks")
    )
    block_ids = explode(sequence(lit(0), col("_blocks") - 1))
    replicated = skew_safe_join(right_df, block_counts, group_cols).withColumn(
        "_block", block_ids
    )
    left, right = (
        spread(side.drop("_blocks"), *group_cols, "_block")
        for side in (salted, replicated)
    )
    return left.join(right.hint("shuffle_merge"), [*group_cols, "_block"]).drop(
        "_block"
    )
