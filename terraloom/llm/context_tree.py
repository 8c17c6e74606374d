"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

A byte is predicted bit by bit. Each bit has a separate tree for every value of the preceding bits, and a node at
depth d represents the previous d bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT)
estimate and the product of its children's weighted probabilities. The next bit's probability is then a mixture
of the KT estimates at all depths, weighted by the posterior probability that the context ends at each depth.

A *gram* is packed into one integer: the predicted byte, followed by its context from the most recent byte to the
oldest, so a right shift truncates the context. The trees are weighted in tiers of two levels. Within a tier, a
subtree has at most 65,536 grams, so frequent contexts do not cause partition skew.
"""

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log10, pmod, shiftright, xxhash64

from terraloom.llm.shuffles import group_by_partition_id, materialize, shard_count

_BITS = range(8)
_TIER_DEPTHS = 2
_GRAMS_PER_TASK = 150_000


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the KT log probability of any sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _weight_subtrees(table: pa.Table, depth: int) -> pa.Table:
    """Weight the nodes at `depth` and their parents, for each bit of each gram.

    The bit's probability at the parent is `own` + `rest` * its probability at the next deeper tier. `below` is a
    subtree's weighted log probability, stored on just one of its grams so that subtrees can be summed. The input
    holds it for the children, unless the nodes are leaves, and the output holds it for the parents.
    """
    grams = table["gram"].to_numpy()
    counts = table["n_train"].to_numpy()
    context = grams & ((1 << 8 * depth) - 1)
    columns = {name: table[name] for name in ("gram", "n_train", "n_all")}
    for bit in _BITS:
        prefix_bits, is_one = np.divmod(grams >> (8 * depth + 7 - bit), 2)
        log_subtree = (
            table[f"below{bit}"].to_numpy()
            if f"below{bit}" in table.column_names
            else None
        )
        mixture = np.zeros(len(grams))
        residual = np.ones(len(grams))
        for levels_up in range(min(_TIER_DEPTHS, depth + 1)):
            node_keys = (prefix_bits << 8 * depth | context) >> 8 * levels_up
            _, first_idx, node_idx = np.unique(
                node_keys, return_index=True, return_inverse=True
            )
            ones = np.bincount(node_idx, counts * is_one)
            zeros = np.bincount(node_idx, counts * (1 - is_one))
            log_kt = _log_kt(zeros, ones)
            if log_subtree is None:
                log_weighted = log_kt
                weight = np.ones(len(first_idx))
            else:
                log_total = np.logaddexp(log_kt, np.bincount(node_idx, log_subtree))
                log_weighted = log_total - math.log(2)
                weight = np.exp(log_kt - log_total)
            estimate = (np.where(is_one, ones[node_idx], zeros[node_idx]) + 0.5) / (
                zeros + ones + 1
            )[node_idx]
            mixture = mixture + weight[node_idx] * (estimate - mixture)
            residual = residual * (1 - weight[node_idx])
            log_subtree = np.bincount(first_idx, log_weighted, len(grams))
        columns |= {
            f"own{bit}": mixture.astype(np.float32),
            f"rest{bit}": residual.astype(np.float32),
            f"below{bit}": log_subtree,
        }
    return pa.table(columns)


def _weight_tier(materialized_df: DataFrame, depth: int) -> DataFrame:
    n_tasks = shard_count(materialized_df, materialized_df.count(), _GRAMS_PER_TASK)
    parent_context = shiftright(F.col("gram").bitwiseAND((1 << 8 * depth) - 1), 8)
    bit_fields = ", ".join(
        f"own{bit} float, rest{bit} float, below{bit} double" for bit in _BITS
    )
    sharded_df = materialized_df.withColumn(
        "task", pmod(xxhash64(parent_context), n_tasks).cast("int")
    )
    grouped = group_by_partition_id(sharded_df, "task", n_tasks)
    schema = f"gram long, n_train long, n_all long, {bit_fields}"
    return materialize(
        grouped.applyInArrow(lambda table: _weight_subtrees(table, depth), schema)
    )


def _extend_mixture(upper: DataFrame, tier: DataFrame) -> DataFrame:
    """Extend the mixture accumulated from the root to include the levels in `tier`."""
    joined_df = tier.join(
        upper, shiftright(tier["gram"], 8 * _TIER_DEPTHS) == upper["gram"]
    )
    mixture_cols = {}
    for bit in _BITS:
        residual = upper[f"rest{bit}"].cast("double")
        mixture_cols[f"own{bit}"] = upper[f"own{bit}"] + residual * tier[f"own{bit}"]
        mixture_cols[f"rest{bit}"] = residual * tier[f"rest{bit}"]
    return joined_df.select(
        tier["gram"],
        tier["n_train"],
        tier["n_all"],
        *(col.alias(name) for name, col in mixture_cols.items()),
    )


def compute_gram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add `log10_p`, the log probability of the byte given its context, to materialized (gram, n_train, n_all) rows.

    The trees are trained on `n_train` only. Grams unseen in training still get a probability, and the
    probabilities of the 256 bytes following any context sum to 1.
    """
    tiers = [_weight_tier(counts, depth)]
    sums = [
        F.sum(name).alias(name)
        for name in ("n_train", "n_all", *(f"below{bit}" for bit in _BITS))
    ]
    for tier_depth in range(depth - _TIER_DEPTHS, -1, -_TIER_DEPTHS):
        truncated_df = (
            tiers[-1]
            .groupBy(shiftright("gram", 8 * _TIER_DEPTHS).alias("gram"))
            .agg(*sums)
        )
        tiers.append(_weight_tier(materialize(truncated_df), tier_depth))
    log10_p = reduce(add, (log10(f"own{bit}") for bit in _BITS))
    return reduce(_extend_mixture, reversed(tiers)).select(
        "gram", "n_train", "n_all", log10_p.alias("log10_p")
    )
