"""A prefix trie over conversation turns, used to measure how much work prefix sharing would save.

1. Deduplicate identical conversations into one *sequence*, weighted by count, with their ids as its terminal list.
2. Find the leaves with an anti-join that drops every sequence that is a proper prefix of another.
3. Aggregate the weighted prefixes of the sequences into nodes.

The number of stages is independent of trie depth. Texts are read once and never shuffled. Each prefix is identified
by a 128-bit key, the sum of the hashes of its (position, turn) pairs. Sums allow partial aggregation, so no task
holds all turns of a long conversation, all duplicates of a common one or all children of a high-fanout node.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    least,
    length,
    lit,
    md5,
    sha2,
    shiftright,
    size,
    sort_array,
    unhex,
    xxhash64,
    zeroifnull,
)

from terraloom.functions.text import null_to_empty
from terraloom.llm.shuffles import salted_join, materialize, with_prefix_sums
from terraloom.llm.words import extract_words
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage

# Terminal lists are paginated: ids that differ only in this many low bits share a page.
PAGE_BITS = 10
_HASH_LANE_COLUMNS = [f"lane_{i}" for i in range(4)]
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """A prefix trie. `nodes` has one row per distinct prefix, keyed by `node`, with the root at depth 0:

    - conv_id, the smallest id with this prefix (its turn at `depth` is the node's), and parent_conv_id (null at root);
    - n_convs, the number of conversations with this prefix, and n_children;
    - n_leaves and saved_tokens, totalled over its subtree. Each node saves its turn's word count * (n_convs - 1).

    `ends` holds (node, page, conv_ids): the conversations that end at each node, ascending within and across pages.
    """

    nodes: DataFrame
    ends: DataFrame


def _key(lanes: Iterable[Column]) -> Column:
    return unhex(md5(concat_ws(",", *lanes)))


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return (conv_id, depth, n_words) per turn, plus the four 32-bit hash lanes that are summed into prefix keys."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("content")
    hashed = turns.select(
        col("conv_id").cast("long"),
        "turn",
        digest,
        size(extract_words("text")).alias("n_words"),
    )
    numbered = add_row_numbers(
        stage(hashed.dropna(subset="conv_id")),
        ["turn", "content"],
        "depth",
        per=["conv_id"],
    )
    lanes = (
        shiftright(xxhash64(lit(lane), "depth", "content"), 32).alias(lane)
        for lane in _HASH_LANE_COLUMNS
    )
    return materialize(numbered.select("conv_id", "depth", "n_words", *lanes))


def _build_terminal_lists(
    steps: DataFrame, empty_convs: DataFrame | None, page_bits: int
) -> DataFrame:
    if empty_convs is not None:
        steps = steps.unionByName(
            empty_convs.select(col("conv_id").cast("long")).dropna(),
            allowMissingColumns=True,
        )
    conversations = steps.groupBy("conv_id").agg(
        _key(zeroifnull(F.sum(lane)) for lane in _HASH_LANE_COLUMNS).alias("node"),
        zeroifnull(F.sum("n_words")).alias("all_words"),
    )
    pages = conversations.groupBy(
        "node", "all_words", shiftright("conv_id", page_bits).alias("page")
    )
    return materialize(pages.agg(sort_array(collect_list("conv_id")).alias("conv_ids")))


def _build_prefixes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each sequence's prefixes, including the empty one. `words_on` counts words from their last turn onward."""
    sequence_steps = skew_safe_join(steps, sequences.drop("node"), ["conv_id"])
    sum_cols = {
        f"{name}_before": col(name) for name in [*_HASH_LANE_COLUMNS, "n_words"]
    }
    prefixes = with_prefix_sums(
        sequence_steps, ["depth"], sum_cols, per=["conv_id"]
    ).select(
        "conv_id",
        "weight",
        _key(col(f"{lane}_before") + col(lane) for lane in _HASH_LANE_COLUMNS).alias(
            "node"
        ),
        _key(col(f"{lane}_before") for lane in _HASH_LANE_COLUMNS).alias("parent"),
        "depth",
        "n_words",
        (col("all_words") - col("n_words_before")).alias("words_on"),
    )
    zero = lit(0)
    roots = sequences.select(
        "conv_id",
        "weight",
        _key(zero for _ in _HASH_LANE_COLUMNS),
        lit(None),
        zero,
        zero,
        "all_words",
    )
    return materialize(prefixes.union(roots))


def _nodes(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Aggregate the weighted prefixes into nodes with subtree totals.

    A subtree's savings are the words of all conversations within it, minus one copy of each node's words. That copy
    is charged to the node's smallest conv_id. A sequence with the smallest id at one node also has it at all its
    deeper nodes, so its charge within a subtree is the minimum of its total charge and its word count in that subtree.
    """
    internal_nodes = prefixes.select(col("parent").alias("node")).distinct()
    leaves = sequences.join(internal_nodes, "node", "left_anti").select(
        "conv_id", lit(True).alias("is_leaf")
    )
    charges = (
        prefixes.groupBy("node", "n_words")
        .agg(F.min("conv_id").alias("conv_id"))
        .drop("node")
    )
    stats = charges.unionByName(leaves, allowMissingColumns=True).groupBy("conv_id")
    stats = materialize(
        stats.agg(F.sum("n_words").alias("charge"), bool_or("is_leaf").alias("is_leaf"))
    )
    saved_tokens = col("weight") * col("words_on") - least(
        "words_on", zeroifnull("charge")
    )
    return materialize(
        skew_safe_join(prefixes, stats, ["conv_id"], "left")
        .groupBy("node", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            count_if("is_leaf").alias("n_leaves"),
            F.sum(saved_tokens).alias("saved_tokens"),
        )
    )


def build_trie(
    turns: DataFrame, empty_convs: DataFrame | None = None, page_bits: int = PAGE_BITS
) -> Trie:
    """Build a trie from (conv_id, turn, role, text) rows. Other columns are ignored.

    Turns are ordered by `turn`, nulls first. Ties are broken by a hash of role and text, so identical conversations
    get the same order. Duplicate rows count as separate turns. Null roles and texts are treated as empty, texts are
    never truncated, and rows with a null conv_id are dropped. Any conv_id in `empty_convs` that has no turns ends at
    the root. If there are no conversations, the trie has no nodes, not even a root.
    """
    steps = _hash_turns(turns)
    terminals = _build_terminal_lists(steps, empty_convs, page_bits)
    agg_exprs = F.min(col("conv_ids")[0]).alias("conv_id"), F.sum(
        size("conv_ids")
    ).alias("weight")
    sequences = materialize(terminals.groupBy("node", "all_words").agg(*agg_exprs))
    nodes = _nodes(_build_prefixes(steps, sequences), sequences)
    parents = nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    joined = (
        salted_join(nodes, parents, "parent", "node")
        .join(child_counts, "node", "left")
        .fillna({"n_children": 0})
    )
    metric_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return Trie(
        joined.select("node", "conv_id", "depth", "parent_conv_id", *metric_cols),
        terminals.drop("all_words"),
    )


def with_terminal_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hex digest of each terminal list as comma-separated decimal ids.

    SHA-256 doesn't allow partial aggregation, so a list's pages are streamed through one task in order, without
    loading the whole list into memory.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_node_digests() -> Iterator[dict]:
            pages = (
                page
                for batch in batches
                for page in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            )
            for node, node_pages in groupby(pages, lambda page: page[0]):
                hasher = hashlib.sha256(next(node_pages)[1])
                for _, ids in node_pages:
                    hasher.update(b"," + ids)
                yield {"node": node, "ends_sha256": hasher.hexdigest()}

        digests = iter_node_digests()
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    sorted_pages = trie.ends.repartition("node").sortWithinPartitions("node", "page")
    encoded_pages = sorted_pages.select(
        "node", array_join("conv_ids", ",").cast("binary").alias("ids")
    )
    digests = encoded_pages.mapInArrow(
        hash_partition, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
