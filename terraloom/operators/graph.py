"""Connected components and spanning trees of undirected graphs, given as edge lists with endpoints `u` and `v`.

Both follow the filtering method of Lattanzi, Moseley, Suri and Vassilvitskii (2011): each partition drops
the edges it can prove redundant, and the graph is contracted with joins until the remaining edge count fits
in one task. Each iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from terraloom.operators import union_find
from terraloom.operators.columns import spread
from terraloom.operators.dedupe import first_per_key
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage

# Serialize the helpers with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(union_find)

MAX_EDGES_PER_TASK = 500_000
PIVOTS_PER_ITERATION = 64


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as (node, neighbour) rows."""
    directions = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("uv", "vu")
    )
    return edges.select(inline(array(*directions)))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their (node, component) labels and drop the resulting self-loops."""
    for endpoint in "uv":
        endpoint_labels = labels.select(
            col("node").alias(endpoint), col("component").alias("_component")
        )
        edges = (
            edges.join(endpoint_labels, endpoint)
            .withColumn(endpoint, col("_component"))
            .drop("_component")
        )
    return edges.filter(col("u") != col("v"))


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return (node, component) for every node in `edges`, where `component` is a representative node.

    Contraction assigns each node to the node with the smallest hash among itself and its neighbours. This removes
    a constant fraction of the nodes in expectation for any topology, including long chains.
    """
    endpoints = edges.select("u", "v")
    star_edges = stage(endpoints.mapInArrow(union_find.link_to_roots, endpoints.schema))
    if star_edges.count() <= task_edges:
        return stage(
            star_edges.coalesce(1)
            .mapInArrow(union_find.link_to_roots, star_edges.schema)
            .toDF("node", "component")
        )
    candidates = symmetrize_edges(star_edges).select(
        "node", explode(array("node", "neighbour")).alias("leader")
    )
    priority = struct(xxhash64("leader", lit(seed)), "leader")
    leaders = stage(
        candidates.groupBy("node").agg(F.min(priority).leader.alias("component"))
    )
    leader_components = connected_components(
        _contract_edges(star_edges, leaders).distinct(), task_edges, seed + 1
    )
    return stage(
        leaders.join(
            leader_components.toDF("component", "merged"), "component", "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    )


def spanning_forest(
    edges: DataFrame, order_cols: Sequence[str], task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the edges of the minimum spanning forest by `order_cols`, without the `u` and `v` columns.

    `order_cols` must uniquely identify an edge. Contraction uses each node's minimum edge (Boruvka's algorithm).
    """

    def drop_local_cycles(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*order_cols).mapInArrow(
            union_find.drop_cycles, df.schema
        )

    forest_parts = []
    remaining = stage(drop_local_cycles(edges))
    while remaining.count() > task_edges:
        incident_edges = remaining.withColumn("_node", explode(array("u", "v")))
        min_edges = stage(
            first_per_key(incident_edges, ["_node"], order_cols)
            .drop("_node")
            .distinct()
        )
        forest_parts.append(min_edges)
        contracted = _contract_edges(
            remaining, connected_components(min_edges, task_edges)
        )
        remaining = stage(
            drop_local_cycles(first_per_key(contracted, ["u", "v"], order_cols))
        )
    forest_parts.append(drop_local_cycles(remaining.coalesce(1)))
    return reduce(DataFrame.unionByName, forest_parts).drop("u", "v")


def _first_non_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return an edge from each zero-indexed node to the smallest other index that isn't adjacent to it.

    Neighbours are stored in a bitmap of 64-bit words, so a node adjacent to nearly all others needs no sort.
    """
    adjacency = symmetrize_edges(edges).unionByName(
        nodes.select("node", col("node").alias("neighbour"))
    )
    bit_masks = adjacency.selectExpr(
        "node", "neighbour div 64 AS word", "shiftleft(1L, int(neighbour % 64)) AS bits"
    )
    bitmaps = bit_masks.groupBy("node", "word").agg(bit_or("bits").alias("bits"))
    # The first unset bit is in word 0, in a non-empty word, or in the word after a non-empty one.
    candidate = explode(array(lit(0), "word", col("word") + 1))
    lowest_clear_bit = length(regexp_extract(F.bin("bits"), "1*$", 0))
    return (
        bitmaps.withColumn("candidate", candidate)
        .repartition("node")
        .groupBy("node", "candidate")
        .agg(
            bit_or(
                when(col("word") == col("candidate"), col("bits")).otherwise(0)
            ).alias("bits")
        )
        .filter(col("bits") != -1)
        .groupBy(col("node").alias("u"))
        .agg(F.min(col("candidate") * 64 + lowest_clear_bit).alias("v"))
    )


def _select_pivots(
    labels: DataFrame, crossing_edges: DataFrame, n_nodes: int
) -> list[int]:
    """Return the smallest `PIVOTS_PER_ITERATION` nodes that have a non-neighbour outside their component."""
    component_sizes = labels.groupBy("component").agg(count("*").alias("size"))
    degrees = (
        crossing_edges.select(explode(array("low", "high")).alias("node"))
        .groupBy("node")
        .count()
    )
    candidates = (
        skew_safe_join(labels, stage(component_sizes), ["component"])
        .join(degrees, "node", "left")
        .filter(zeroifnull("count") < n_nodes - col("size"))
    )
    return [
        node
        for (node,) in candidates.select("node")
        .orderBy("node")
        .limit(PIVOTS_PER_ITERATION)
        .collect()
    ]


def _find_complement_edges(
    labels: DataFrame, crossing_edges: DataFrame, pivots: Sequence[int]
) -> DataFrame:
    """Return the smallest complement graph edge (low, high) between each pivot and each other component."""
    adjacency = symmetrize_edges(
        crossing_edges.select(col("low").alias("u"), col("high").alias("v"))
    )
    min_edges = (
        labels.withColumn("neighbour", explode(lit(list(pivots)).cast("array<bigint>")))
        .join(
            adjacency.filter(col("neighbour").isin(*pivots)),
            ["node", "neighbour"],
            "left_anti",
        )
        .groupBy(col("neighbour").alias("u"), "component")
        .agg(F.min("node").alias("v"))
    )
    return _contract_edges(
        min_edges.selectExpr("u", "v", "least(u, v) AS low", "greatest(u, v) AS high"),
        labels,
    )


def complete_graph_mst(
    nodes: DataFrame, edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the minimum spanning tree (u, v, weight), u < v, of a complete graph where unlisted edges have weight 0.

    `nodes` has a `node` column; `edges` lists pairs u < v with a positive `weight`. Ties are broken by u, then v.
    The complement graph is never materialized, so the cost scales with the number of listed edges:

    1. Connect each node to its smallest non-neighbour, which gives its minimum edge.
    2. While complement edges remain between components, process their smallest endpoints in batches,
       as in Kruskal's algorithm.
    3. Connect the remaining components with listed edges.
    """
    # Relabel nodes with zero-based indices; `low` and `high` preserve an edge's endpoints through contraction.
    node_to_index = stage(
        add_row_numbers(nodes, ["node"], "component").withColumn(
            "component", col("component") - 1
        )
    )
    n_nodes = node_to_index.count()
    indexed_nodes = node_to_index.select(col("component").alias("node"))
    indexed_edges = stage(
        _contract_edges(edges, node_to_index).withColumns(
            {"low": col("u"), "high": col("v")}
        )
    )

    tree_parts = [
        stage(
            _first_non_neighbours(indexed_nodes, indexed_edges).filter(
                col("v") < n_nodes
            )
        )
    ]
    self_loops = indexed_nodes.select(col("node").alias("u"), col("node").alias("v"))
    labels = connected_components(
        spread(tree_parts[0].unionByName(self_loops), "u"), task_edges
    )
    crossing_edges = stage(_contract_edges(indexed_edges, labels))
    while pivots := _select_pivots(labels, crossing_edges, n_nodes):
        complement_edges = first_per_key(
            _find_complement_edges(labels, crossing_edges, pivots),
            ["low", "high"],
            ["u"],
        )
        tree_parts.append(
            stage(
                spanning_forest(complement_edges, ["low", "high"], task_edges).toDF(
                    "u", "v"
                )
            )
        )
        labels = connected_components(tree_parts[-1].union(labels), task_edges)
        crossing_edges = stage(
            _contract_edges(
                crossing_edges.withColumns({"u": col("low"), "v": col("high")}), labels
            )
        )

    zero_weight_edges = reduce(DataFrame.unionByName, tree_parts).selectExpr(
        "least(u, v) AS u", "greatest(u, v) AS v"
    )
    mst_edges = zero_weight_edges.distinct().withColumn("weight", lit(0.0))
    if not crossing_edges.isEmpty():
        forest = spanning_forest(crossing_edges, ["weight", "low", "high"], task_edges)
        mst_edges = mst_edges.union(forest.select("low", "high", "weight"))
    index_to_node = node_to_index.select("component", "node").toDF("node", "component")
    return _contract_edges(mst_edges, index_to_node).select("u", "v", "weight")
