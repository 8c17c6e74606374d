"""Test prefix-filter similarity joins against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from terraloom.operators.similarity import (
    index_sets,
    most_similar_pairs,
    join_on_prefix_tokens,
    similar_pairs,
)
from tests.building import make_df
from tests.comparing import assert_same_rows


def indexed(spark, sets: list[set], page_tokens: int = 4096):
    token_rows = [
        (set_id, token, len(tokens))
        for set_id, tokens in enumerate(sets)
        for token in tokens
    ]
    return index_sets(
        make_df(spark, token_rows, "id long, token long, n long").coalesce(2),
        page_tokens,
    )


def all_pairs(sets: list[set]) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [(a, b, n, n / max(len(sets[a]), len(sets[b]))) for a, b, n in overlaps if n]


def top_k_pairs(sets: list[set], k: int) -> list[tuple]:
    non_identical = sorted(
        (pair for pair in all_pairs(sets) if pair[3] < 1), key=lambda pair: -pair[3]
    )
    return [pair for pair in non_identical if pair[3] >= non_identical[:k][-1][3]]


def test_similar_pairs_match_brute_force_across_set_sizes_and_pages(spark):
    rng = random.Random(1)
    sets = [
        set(
            rng.choices(range(60), range(60, 0, -1), k=rng.choice([1, 2, 3, 6, 20, 90]))
        )
        for _ in range(150)
    ]
    index = indexed(spark, sets, page_tokens=8)
    for threshold in (1 / 3, 0.5):
        assert_same_rows(
            similar_pairs(index, threshold),
            [pair for pair in all_pairs(sets) if pair[3] > threshold],
        )


def test_top_k_prunes_most_candidates_when_all_similarities_are_low(spark):
    rng = random.Random(2)
    # Every set contains tokens -1 and -2, so all pairs overlap.
    sets = [{-1, -2, *rng.sample(range(4000), 18)} for _ in range(400)]
    index = indexed(spark, sets)
    expected = top_k_pairs(sets, 20)
    assert expected[0][3] <= 0.3
    assert_same_rows(most_similar_pairs(index, 20), expected)
    naive_join_rows = sum(
        n * (n - 1) // 2
        for n in Counter(token for tokens in sets for token in tokens).values()
    )
    assert join_on_prefix_tokens(index, expected[-1][3]).count() < naive_join_rows / 20


@pytest.mark.parametrize("sets", [[], [{1}, {1}, {1, 2, 3}, {4}]], ids=len)
def test_top_k_returns_all_pairs_when_fewer_than_k_exist(spark, sets):
    assert_same_rows(
        most_similar_pairs(indexed(spark, sets), 20), top_k_pairs(sets, 20)
    )
