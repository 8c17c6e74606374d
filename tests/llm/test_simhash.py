import numpy as np
import pytest
import xxhash

from terraloom.llm.queries import simhash_groups
from terraloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    find_near_pairs,
)
from terraloom.llm.vantage_tree import HALF_MASKS, ShardTree
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    shingles,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles(text, 3)],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(points, max_distance=3):
    """Label each point with the lowest index in its connected component."""
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    labels = np.arange(len(points), dtype=np.int16)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(points)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels.tolist()


@pytest.fixture(scope="module")
def points():
    """Random fingerprints with near neighbours, one dense cluster with many duplicates, and a chain."""
    rng = np.random.default_rng(3)

    def make_flip_masks(n_points, n_bits):
        return np.bitwise_xor.reduce(
            1 << rng.integers(64, size=(n_bits, n_points), dtype=np.uint64)
        )

    base_points = rng.integers(2**64, size=1500, dtype=np.uint64)
    neighbours = [
        base_points[n_bits::6] ^ make_flip_masks(250, n_bits) for n_bits in range(6)
    ]
    cluster = [base_points[0] ^ make_flip_masks(150, n_bits) for n_bits in range(6)]
    return np.concatenate(
        [
            base_points,
            *neighbours,
            *cluster,
            np.bitwise_xor.accumulate(make_flip_masks(200, 3)),
        ]
    )


@pytest.fixture(scope="module")
def printed(spark, points):
    return make_df(
        spark,
        list(enumerate(points.view(np.int64).tolist())),
        "doc_id long, fingerprint long",
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_near_pairs_match_brute_force(points, printed, max_distance):
    distinct = np.unique(points)
    left_idx, right_idx = np.nonzero(
        np.triu(np.bitwise_count(distinct[:, None] ^ distinct) <= max_distance, 1)
    )
    signed = distinct.view(np.int64)
    actual = [
        (row.u, row.v) for row in find_near_pairs(printed, max_distance).collect()
    ]
    assert sorted(actual) == sorted(
        zip(signed[left_idx].tolist(), signed[right_idx].tolist())
    )


def test_components_match_brute_force(points, printed):
    assert [
        row["component_id"] for row in by_id(cluster_fingerprints(printed))
    ] == reference_components(points)


def test_shards_are_balanced_with_bounded_replication():
    points = np.random.default_rng(4).integers(2**64, size=200_000, dtype=np.uint64)
    sizes = [
        len(members)
        for _, members in ShardTree(points[::16], HALF_MASKS[0], 3, 125).route(points)
    ]
    assert max(sizes) < 2 * len(points) / 100 and sum(sizes) < 4 * len(points)


def test_dense_cluster_is_split_into_bounded_shards_without_losing_pairs():
    flip_masks = 1 << np.random.default_rng(5).integers(
        64, size=(3, 4000), dtype=np.uint64
    )
    cluster = np.unique(np.bitwise_xor.reduce(flip_masks))
    trees = [ShardTree(cluster, half_mask, 3, 200) for half_mask in HALF_MASKS]
    colocated = np.zeros((len(cluster), len(cluster)), bool)
    for members in (members for tree in trees for _, members in tree.route(cluster)):
        assert len(members) < 2.4 * 200
        colocated[np.ix_(*[np.searchsorted(cluster, members)] * 2)] = True
    assert (
        trees[0].n_blocks
        and colocated[np.bitwise_count(cluster[:, None] ^ cluster) <= 3].all()
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " more", "two words"]
    docs = make_df(
        spark,
        [*enumerate(texts), (3, "one"), (None, "no id")],
        "doc_id long, text string",
    )
    actual = by_id(find_near_duplicate_groups(with_conflicting_columns(docs)))
    assert [row["fingerprint"] % 2**64 for row in actual] == [
        reference_fingerprint(row["text"]) for row in by_id(docs)
    ]
    assert [row["component_id"] for row in actual] == [
        0,
        0,
        0,
        3,
        3,
        4,
        5,
        6,
        7,
        7,
        4,
        None,
    ]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                random_text(1, 900),
                random_text(2, 50),
                random_text(1, 900).upper(),
                None,
                "",
            ],
        )
    )
    assert by_id(drop_near_duplicates(docs.union(docs))) == [
        by_id(docs)[i] for i in (0, 1, 3)
    ]


def test_deduplication_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    rows = [
        (1, random_text(1, 50)),
        (1, random_text(2, 50)),
        (None, random_text(3, 50)),
        (None, random_text(4, 50)),
        (None, random_text(1, 50)),
    ]
    assert_same_rows(
        drop_near_duplicates(make_df(spark, rows, "doc_id long, text string")), rows[:4]
    )


def test_empty_input_yields_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_data_matches_brute_force(spark, sample_dir, sample_docs):
    docs = by_id(sample_docs)
    actual = by_id(simhash_groups(spark, sample_dir))
    expected = [reference_fingerprint(row["text"]) for row in docs]
    assert [row["fingerprint"] for row in actual] == [
        f"{value:016x}" for value in expected
    ]
    root_indices = reference_components(np.array(expected, np.uint64))
    assert [row["component_id"] for row in actual] == [
        docs[i]["doc_id"] for i in root_indices
    ]
