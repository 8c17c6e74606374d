import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terraloom.llm.batches import sizes_to_offsets
from terraloom.llm.best_position import ImpactLists, Leaders
from terraloom.llm.lexical_search import Bm25, LexicalIndex, index_documents, search
from terraloom.llm.queries import benchmark_matches
from tests.building import make_df
from tests.comparing import as_tuples, assert_matches_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string"
QUERIES = "query_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_rank(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def score(counts: Counter, query_terms: set[bytes]) -> int:
        norm = 10 + 90 * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
            for term in query_terms & counts.keys()
        )

    rows = []
    for query_id in {query_id for query_id, _ in queries} - {None}:
        query_terms = {
            term
            for other_id, text in queries
            if other_id == query_id
            for term in terms(text)
        }
        ranked = sorted(
            (-score(counts, query_terms), doc_id) for doc_id, counts in term_counts
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return sorted(rows)


def make_impact_lists(matrix: np.ndarray, first_id: int = 0) -> ImpactLists:
    """Build impact lists from a list-by-document impact matrix, where 0 means the document is not in the list."""
    list_indices, doc_indices = np.nonzero(matrix)
    offsets = sizes_to_offsets(np.count_nonzero(matrix, axis=1))
    return ImpactLists(
        first_id + np.arange(matrix.shape[1]),
        offsets,
        doc_indices,
        matrix[list_indices, doc_indices],
    )


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.integers(1, 120),
    st.integers(1, 12),
    st.integers(2, 30),
)
def test_best_position_search_matches_brute_force(seed, n_lists, n_docs, k, n_levels):
    shards = (
        np.random.default_rng(seed)
        .integers(-n_levels // 2, n_levels, (2, n_lists, n_docs))
        .clip(0)
    )
    shards[:, :, 0] += 1
    top_k = Leaders()
    for shard_id in (1, 0):
        top_k = make_impact_lists(shards[shard_id], shard_id * n_docs).search(
            np.arange(n_lists), top_k, k
        )
    ranked = sorted(
        (-score, doc_id)
        for doc_id, score in enumerate(shards.sum(axis=1).ravel())
        if score
    )
    assert list(zip(-top_k.scores, top_k.doc_ids)) == ranked[:k]


def test_positions_seen_through_other_lists_lower_the_threshold():
    # The same eight documents rank highest in all eight lists, rotated, so one access per list covers all of them.
    matrix = np.ones((8, 1000), np.int64)
    matrix[:, :8] = [np.roll(np.arange(100, 92, -1), shift) for shift in range(8)]
    shard = make_impact_lists(matrix)
    assert shard.search(np.arange(8), Leaders(), 3).doc_ids.tolist() == [0, 1, 2]
    assert shard.n_scored == 8


def test_prunes_shard_below_top_k_threshold_but_not_on_tie():
    shard = make_impact_lists(np.full((2, 50), 5))
    list_indices = np.arange(2)
    assert (
        shard.search(list_indices, Leaders(np.array([99]), np.array([11])), 1).doc_ids
        == [99]
        and not shard.n_scored
    )
    assert shard.search(
        list_indices, Leaders(np.array([99]), np.array([10])), 1
    ).doc_ids == [0]


def test_length_norms_do_not_overflow():
    assert Bm25().norms(np.array([10**9]), n_docs=10**11, n_terms=10**14) == [
        10 + 90 * 10**6
    ]


@pytest.mark.parametrize("shard_terms, block_terms", [(1 << 21, 1 << 17), (1, 5000)])
def test_ranking_matches_brute_force_on_edge_case_rows(spark, shard_terms, block_terms):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a-b_c.D9 ÉÉ",
        *["many copies w1"] * 40,
        *(random_text(i, i, 60) for i in range(90)),
    ]
    docs = [
        *enumerate(texts, -5),
        (None, "one"),
        (3, "two rows under one id"),
        (500, "twice"),
        (500, "twice"),
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "copies",
        "twice TWICE",
        "d9 éé",
        "unheard",
        *(random_text(i, 7, 80) for i in range(9)),
    ]
    queries = [*enumerate(query_texts), (None, "one"), (3, "two"), (3, "one")]
    index = index_documents(
        with_conflicting_columns(make_df(spark, docs, DOCS)).repartition(5), shard_terms
    )
    actual = search(
        index,
        with_conflicting_columns(make_df(spark, queries, QUERIES)),
        6,
        block_terms=block_terms,
    )
    assert sorted(as_tuples(actual)) == brute_force_rank(docs, queries, 6)


def test_splits_partition_exceeding_shard_document_limit(spark):
    docs = [(i, f"w{i % 70_000} common") for i in range(80_000)]
    index = index_documents(make_df(spark, docs, DOCS).coalesce(1))
    queries = [(0, "w69999 w3 common")]
    assert index.lists.select("shard").distinct().count() > 1
    assert sorted(
        as_tuples(search(index, make_df(spark, queries, QUERIES)))
    ) == brute_force_rank(docs, queries, 10)


def test_index_is_searchable_after_parquet_round_trip(spark, tmp_path):
    texts = [random_text(i, 20, 30) for i in range(20)]
    queries = [(1, "w1 w2")]
    index_documents(documents(spark, texts)).lists.write.parquet(
        str(tmp_path / "index")
    )
    actual = search(
        LexicalIndex.of(spark.read.parquet(str(tmp_path / "index"))),
        make_df(spark, queries, QUERIES),
    )
    assert sorted(as_tuples(actual)) == brute_force_rank(
        list(enumerate(texts)), queries, 10
    )


def test_empty_inputs_return_no_rows(spark):
    assert (
        search(
            index_documents(documents(spark, [])), make_df(spark, [(1, "a")], QUERIES)
        ).count()
        == 0
    )
    assert (
        search(
            index_documents(documents(spark, ["a", "b"])), make_df(spark, [], QUERIES)
        ).count()
        == 0
    )


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_matches(spark, sample_dir), "benchmark_matches", sample_dir
    )
