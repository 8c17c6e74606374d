"""Near-duplicate detection using SimHash fingerprints and exact neighbor search with vantage-point trees."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    isnull,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from terraloom.llm.batches import annotate, carried, offsets_to_group_ids
from terraloom.llm.sharing import share
from terraloom.llm.shuffles import salted_join, shard_count
from terraloom.llm.vantage_tree import (
    HALF_MASKS,
    ShardTree,
    close_pairs,
    spanning_pairs,
)
from terraloom.llm.words import TokenizedTexts
from terraloom.operators.columns import spread
from terraloom.operators.graph import connected_components
from terraloom.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1 << 18
# The shard trees are built from a 1-in-16 sample of the distinct fingerprints, capped at 8 MB.
_SAMPLE_DIVISOR = 16
_MAX_SAMPLE_SIZE = 1 << 20
_MIN_SAMPLES_PER_SHARD = 16
_BATCHES_PER_ROUTING_GROUP = 100
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, counted with per-byte histograms."""
    n_texts = len(offsets) - 1
    bin_offsets = 256 * offsets_to_group_ids(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * n_texts).reshape(
            n_texts, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc_id, fingerprint) for each row, using the SimHash of its ASCII-lowercased shingles.

    A text shorter than `shingle_words` is a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            _majority_bits(
                *TokenizedTexts(batch["text"], lower=True).shingle_hashes(shingle_words)
            )
        ]

    return annotate(docs, fingerprint_batch, "fingerprint bigint", ["doc_id"])


def _search_shards(
    distinct: DataFrame, search_fn: Callable, max_distance: int, shard_size: int
) -> DataFrame:
    """Route distinct fingerprints to their shards, and return the pairs (u, v) that `search_fn` finds in each."""
    n_points = distinct.count()
    n_shards = shard_count(distinct, n_points, shard_size)
    n_sampled = min(n_points // _SAMPLE_DIVISOR, _MAX_SAMPLE_SIZE)
    sampled = distinct.filter(
        pmod(xxhash64("fingerprint"), max(n_points, 1)) < n_sampled
    ).select("fingerprint")
    sample = np.sort(sampled.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    leaf_size = max(len(sample) / n_shards, _MIN_SAMPLES_PER_SHARD)
    trees = [
        ShardTree(sample, half_mask, max_distance, leaf_size)
        for half_mask in HALF_MASKS
    ]
    load_trees = share(distinct.sparkSession, trees)

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            batch["fingerprint"].to_numpy().view(np.uint64)
            for batch in batches
            if len(batch)
        )
        while buffered := list(islice(arrays, _BATCHES_PER_ROUTING_GROUP)):
            for half, tree in enumerate(load_trees()):
                shards, shard_points = zip(*tree.route(np.concatenate(buffered)))
                serialized = [points.tobytes() for points in shard_points]
                yield pa.record_batch(
                    {
                        "half": [half] * len(shards),
                        "shard": shards,
                        "points": serialized,
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(
            np.frombuffer(b"".join(shard["points"].to_pylist()), np.uint64)
        )
        blocks = search_fn(points, HALF_MASKS[shard["half"][0].as_py()], max_distance)
        pairs = np.hstack([np.empty((2, 0), np.uint64), *map(np.stack, blocks)]).view(
            np.int64
        )
        return pa.table({"u": pairs[0], "v": pairs[1]})

    routed = distinct.select("fingerprint").mapInArrow(
        route_to_shards, "half bigint, shard bigint, points binary"
    )
    return (
        spread(routed, "half", "shard")
        .groupBy("half", "shard")
        .applyInArrow(search_shard, "u long, v long")
    )


def find_near_pairs(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return distinct fingerprint pairs (u, v, distance) within Hamming distance `max_distance`; u < v as unsigned."""
    distinct = stage(df.select("fingerprint").dropna().distinct())
    pairs = _search_shards(distinct, close_pairs, max_distance, shard_size).distinct()
    return pairs.withColumn("distance", bit_count(col("u").bitwiseXOR(col("v"))))


def _compute_component_ids(
    df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return (fingerprint, component_id) for each distinct fingerprint.

    Fingerprints are deduplicated before the search, and each shard returns only the edges needed to connect its
    fingerprints, so groups of exact or near duplicates are never expanded into all pairs.
    """
    distinct = stage(df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    edges = _search_shards(distinct, spanning_pairs, max_distance, shard_size)
    nodes = stage(
        connected_components(stage(edges))
        .toDF("fingerprint", "component")
        .join(distinct, "fingerprint")
    )
    representatives = nodes.groupBy("component").agg(F.min("first_id").alias("leader"))
    labeled = salted_join(nodes, representatives, "component", "fingerprint").select(
        "fingerprint", "leader"
    )
    return distinct.join(labeled, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first_id").alias("component_id")
    )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add `component_id`, the connected component's smallest doc_id, to materialized (doc_id, fingerprint) rows."""
    return salted_join(
        df,
        _compute_component_ids(df, max_distance, shard_size),
        "fingerprint",
        "doc_id",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs`, ignoring any extra columns.

    Null and empty texts have fingerprint 0 and are clustered like any other text. Duplicate rows are preserved.
    Null doc_ids are ignored when choosing a component_id, so it is null only if all doc_ids in the group are null.
    Texts are never truncated, and empty input returns an empty result.
    """
    return cluster_fingerprints(
        stage(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`: the one with the smallest doc_id.

    Null IDs sort last. Ties are broken by text hash, then by the other columns. Rows with the same ID are not
    necessarily in the same group.
    """
    key_exprs = {
        "nameless": isnull("doc_id"),
        "number": zeroifnull("doc_id"),
        "tie": xxhash64("text"),
    }
    key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
    fingerprints = stage(
        compute_fingerprints(
            docs.select(struct(*key_cols).alias("doc_id"), "text"), shingle_words
        )
    )
    representatives = (
        _compute_component_ids(fingerprints, max_distance)
        .select("component_id.*")
        .distinct()
    )
    # The rank limit drops duplicate rows within each task, and the join reuses its shuffle.
    rank = row_number().over(Window.partitionBy(*key_exprs).orderBy("others"))
    tiebreaker = to_json(carried(docs.columns, ["text"])).alias("others")
    deduped = (
        docs.select(*key_cols, tiebreaker, carried(docs.columns))
        .withColumn("place", rank)
        .filter(col("place") == 1)
    )
    return deduped.join(representatives, list(key_exprs)).select("carried.*")
