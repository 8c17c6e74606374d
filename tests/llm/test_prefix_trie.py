"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import lit

from terraloom.llm.prefix_trie import build_trie, with_terminal_digests
from tests.building import make_df
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    split,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    normalized = {
        key: tuple((role or "", text or "") for role, text in turns)
        for key, turns in conversations.items()
    }
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(normalized.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    n_children = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }

    def build_row(node: tuple) -> tuple:
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(split(other[-1][1]))
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if normalized[conv_id] == node
        )
        stats = (
            len(ids_by_prefix[node]),
            n_children[node],
            sum(not n_children[other] for other in subtree),
            saved_tokens,
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        return (
            ids_by_prefix[node][0],
            len(node),
            parent,
            *stats,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return list(map(build_row, ids_by_prefix))


def test_nodes_match_reference_trie(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    choices = [("user", "a b"), ("assistant", "a b"), ("user", "c")]
    conversations = {
        rng.randrange(-300, 300): rng.choices(choices, k=rng.randrange(6))
        for _ in range(250)
    }
    conversations |= {
        1000 + i: [(None, text), ("", text)]
        for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT] * 2)
    }
    conversations |= {
        2**62: [("a", "b:c")],
        -(2**63): [("a:b", "c")],
        2000: choices[:2],
        2001: choices[1::-1],
    }
    rows = [
        (conv_id, 10 * i - 20 if i else None, role, text)
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(
        make_df(spark, [*rows, (None, 0, "user", "nobody's")], TURNS_SCHEMA)
    ).repartition(3)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["node", "depth", "weight", "content"], lit("mine"))
    )
    conv_ids_df = make_df(
        spark, [(conv_id,) for conv_id in [*conversations, None]], "conv_id long"
    )
    trie = build_trie(turns_df, conv_ids_df, page_bits=4)
    assert_same_rows(
        with_terminal_digests(trie).drop("node"), reference_trie(conversations)
    )
    pages = [ids for (ids,) in as_tuples(trie.ends.select("conv_ids"))]
    assert (
        sorted(sum(pages, [])) == sorted(conversations)
        and 1 < max(map(len, pages)) <= 16
    )


def test_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "user", text) for text in "xyx"] + [
        (2, 5, "user", text) for text in "yxx"
    ]
    nodes = build_trie(make_df(spark, rows, TURNS_SCHEMA)).nodes
    assert_same_rows(
        nodes.select("depth", "n_convs", "saved_tokens"),
        [(0, 2, 3), (1, 2, 3), (2, 2, 2), (3, 2, 1)],
    )


def test_long_conversation_is_aggregated_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (conv_id, i, "user", "two words")
        for conv_id, length in ((1, 3000), (2, 5000))
        for i in range(length)
    ]
    nodes = build_trie(make_df(spark, rows, TURNS_SCHEMA)).nodes.filter("depth > 0")
    expected = [
        (depth, 1 + (depth > 3000), 1, 2 * max(3001 - depth, 0))
        for depth in range(1, 5001)
    ]
    assert_same_rows(
        nodes.select("depth", "conv_id", "n_leaves", "saved_tokens"), expected
    )


def test_empty_turns_yield_at_most_a_root_node(spark):
    empty_df = make_df(spark, [], TURNS_SCHEMA)
    assert with_terminal_digests(build_trie(empty_df)).count() == 0
    trie = build_trie(empty_df, make_df(spark, [(4,), (4,)], "conv_id long"))
    assert_same_rows(with_terminal_digests(trie).drop("node"), reference_trie({4: []}))
