import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from terraloom.llm.permutation_index import (
    InvertedFiles,
    build_index,
    tune_search_params,
    find_nearest_neighbours,
)
from terraloom.llm.queries import embedding_neighbours, read_table
from tests.building import make_df
from tests.llm.corpora import by_id, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def assert_high_recall(neighbours_df, vectors):
    """Assert that every 20th vector has 20 ranked neighbours with exact scores, and overall recall is at least 90%."""
    vectors = np.asarray(vectors, np.float32).astype(np.float64)
    hits = 0
    rows = sorted(neighbours_df.collect())
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        _, ranks, ids, actual_scores = zip(
            *(row for row in rows if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 21)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * len(rows)


def test_inverted_files_compute_spearman_footrule():
    rng = np.random.default_rng(5)
    prefixes = np.array([rng.permutation(30)[:6] for _ in range(40)])
    ranks = np.full((40, 30), 6)
    np.put_along_axis(ranks, prefixes, np.arange(6), axis=1)
    assert (
        InvertedFiles(prefixes, 30).footrule(prefixes[7]).tolist()
        == np.abs(ranks - ranks[7]).sum(axis=1).tolist()
    )


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = [
        row["embedding"]
        for row in by_id(read_table(spark, data_dir, "embeddings"), "vec_id")
    ]
    assert_high_recall(embedding_neighbours(spark, data_dir), vectors)


def test_recall_with_clusters_varying_norms_and_multiple_blocks(spark):
    rng = np.random.default_rng(6)
    directions = (
        rng.normal(size=(12, 24))[rng.integers(12, size=3000)]
        + rng.normal(size=(3000, 24)) / 2
    )
    vectors = directions * rng.lognormal(sigma=0.7, size=(3000, 1))
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, n_pivots=256, prefix=24, shard_size=300)
    queries = df.filter(col("vec_id") % 20 == 0)
    assert_high_recall(
        find_nearest_neighbours(index, queries, n_trials=40, block_size=60), vectors
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(7)
    vectors = (
        rng.normal(size=(40, 24)).repeat(50, axis=0) + rng.normal(size=(2000, 24)) / 10
    )
    df = make_df(
        spark,
        list(enumerate((vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist())),
        SCHEMA,
    )
    index = build_index(df, n_pivots=128, prefix=16, shard_size=50)
    n_probes, _ = tune_search_params(
        index, df.filter("vec_id % 20 = 0"), k=20, recall=0.97
    )
    assert index.pivots.n_regions == 40 and n_probes <= 5


def test_probe_count_stays_low_with_more_regions_than_pivots(spark):
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(120, 24)).repeat(50, axis=0) + rng.normal(size=(6000, 24)) / 10
    )
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, n_pivots=32, prefix=16, shard_size=50)
    queries = df.filter("vec_id % 20 = 0")
    n_probes, _ = tune_search_params(
        index, queries.filter("vec_id % 140 = 0"), k=20, recall=0.97
    )
    assert index.pivots.n_regions == 120 and n_probes <= 5
    assert_high_recall(find_nearest_neighbours(index, queries, n_trials=60), vectors)


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (4, [2, 9]),
        (6, [-1]),
        (6, [-1]),
        (7, [1, 0, 8]),
        (None, [9, 9]),
    ]
    rows += enumerate([None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]], 10)
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    actual = sorted(find_nearest_neighbours(build_index(df), df).collect())
    assert {row.query_id for row in actual} == {0, 4, 5, 6, 7}
    assert [row[1:] for row in actual if row.query_id == 0] == [
        (1, 4, 2),
        (2, 5, 2),
        (3, 7, 1),
        (4, 6, -1),
        (5, 6, -1),
    ]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    df = make_df(
        spark, [(n, [1, 1] if n % 3 else [n / 9000, 0]) for n in range(900)], SCHEMA
    )
    actual = sorted(
        find_nearest_neighbours(build_index(df), df.filter("vec_id = 1"), k=4).collect()
    )
    assert [row.vec_id for row in actual] == [2, 4, 5, 7]


def test_duplicate_high_dimensional_vectors_tie_regardless_of_position(spark):
    vector = np.random.default_rng(9).normal(size=767).tolist()
    df = make_df(spark, [(n, vector) for n in range(900)], SCHEMA)
    actual = sorted(
        find_nearest_neighbours(build_index(df), df.filter("vec_id = 0")).collect()
    )
    assert [row.vec_id for row in actual] == list(range(1, 21))


def test_empty_index_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(
            build_index(make_df(spark, [], SCHEMA)), make_df(spark, [(0, [1])], SCHEMA)
        ).count()
        == 0
    )
