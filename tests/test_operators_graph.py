"""Graph operators checked against Kruskal's algorithm, with per-task edge limits low enough to force contraction."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list

from terraloom.operators.graph import (
    complete_graph_mst,
    connected_components,
    spanning_forest,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.graphs import kruskal


def test_connected_components_of_chain_star_and_disjoint_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1080)]
        + [(7, 7), (-1, -1)]
    )
    edges += [(n, n + 1) for n in range(2000, 2040, 2)]
    labels_df = connected_components(
        make_df(spark, edges, "u int, v int").repartition(4), task_edges=40
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, kruskal(edges)[1])
    )


@pytest.mark.parametrize("task_edges", [90, 10_000])
def test_spanning_forest(spark, task_edges):
    rng = random.Random(1)
    edges = sorted(
        (rng.randint(1, 4), a, b)
        for a, b in combinations(range(80), 2)
        if (a + b) % 2 == 0
    )
    edges_df = (
        make_df(spark, edges, "w int, a int, b int")
        .selectExpr("*", "a AS u", "b AS v")
        .repartition(4)
    )
    forest_df = spanning_forest(edges_df, ["w", "a", "b"], task_edges).select("a", "b")
    assert_same_rows(forest_df, kruskal(edge[1:] for edge in edges)[0])


@pytest.mark.parametrize(
    "n_nodes, density",
    [(1, 0.0), (6, 0.0), (6, 1.0), (20, 0.85), (140, 0.5), (140, 0.9995)],
)
def test_complete_graph_mst(spark, n_nodes, density):
    rng = random.Random(n_nodes)
    nodes = [f"n{n:03d}" for n in range(n_nodes)]
    weights = {
        pair: float(rng.randint(1, 3))
        for pair in combinations(nodes, 2)
        if rng.random() < density
    }
    mst_df = complete_graph_mst(
        make_df(spark, [(node,) for node in nodes], "node string"),
        make_df(
            spark,
            [(*pair, weight) for pair, weight in weights.items()],
            "u string, v string, weight double",
        ),
    )
    sorted_edges = sorted(
        combinations(nodes, 2), key=lambda pair: (weights.get(pair, 0), pair)
    )
    assert_same_rows(
        mst_df, [(*pair, weights.get(pair, 0.0)) for pair in kruskal(sorted_edges)[0]]
    )
