"""Approximate maximum inner product search using a permutation index (Amato and Savino, 2008).

Each vector is represented by the ordered list of its nearest pivots and added to each of those pivots' posting
lists, along with the pivot's rank. A query scans the posting lists of its own nearest pivots to rank the vectors
by Spearman's footrule distance, and the top fraction of candidates is reranked by exact inner product.

Vectors are partitioned into regions around sampled centroids, whose number grows with the data. Each region is split
into shards of bounded size with their own inverted index, and queries probe their nearest regions in blocks. The
number of probes and the rerank fraction are tuned against brute-force search on a sample of the queries, and can
grow to an exhaustive search if the data require it.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    hypot,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from terraloom.llm.batches import lists, sizes_to_offsets
from terraloom.llm.sharing import share
from terraloom.llm.shuffles import group_by_partition_id, shard_count
from terraloom.operators.ranking import top_rows
from terraloom.scratch import stage

log = logging.getLogger("terraloom")

_PRODUCTS_PER_BATCH = 1 << 20
_CACHED_VALUES = 1 << 15
# Size limit for the broadcast centroids. Beyond it, regions get multiple shards instead.
_MAX_CENTROID_BYTES = 1 << 25
_BLOCK_SIZE = 1 << 14


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to `width` columns."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ascontiguousarray(matrix[:, :width])


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _find_nearest(
    points: np.ndarray, vectors: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of up to `n_nearest` nearest points for each vector, nearest first."""

    def rank_points(block: np.ndarray) -> np.ndarray:
        distances = -block @ points[:, : block.shape[1]].T
        if n_nearest >= len(points):
            return np.argsort(distances)
        nearest = np.argpartition(distances, n_nearest - 1)[:, :n_nearest]
        return np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
        )

    blocks = np.array_split(
        vectors, len(vectors) * len(points) // _PRODUCTS_PER_BATCH + 1
    )
    return np.vstack([rank_points(block) for block in blocks])


@dataclass(frozen=True)
class Pivots:
    """Pivot points on a unit sphere where maximum inner product search reduces to nearest neighbour search.

    Indexed vectors are divided by the maximum norm and augmented with an extra dimension that gives them unit norm.
    Queries are 0 in that dimension. The region centroids (`centres`) lie on the same sphere.
    """

    points: np.ndarray
    prefix: int
    centres: np.ndarray

    @property
    def n_regions(self) -> int:
        return len(self.centres)

    @property
    def width(self) -> int:
        return self.points.shape[1] - 1

    @staticmethod
    def lift(vectors: np.ndarray, max_norm: float) -> np.ndarray:
        scaled = vectors / max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of the nearest pivots for each lifted vector or query, nearest first."""
        return _find_nearest(self.points, vectors, self.prefix).astype(np.int16)

    def region(self, vectors: np.ndarray) -> np.ndarray:
        return _find_nearest(self.centres, vectors, 1).ravel().astype(np.int32)


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index. `rows` is a staged table of (vec_id, embedding, permutation, region)."""

    rows: DataFrame
    pivots: Pivots
    region_sizes: np.ndarray
    shard_size: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    prefix: int = 64,
    shard_size: int = 1 << 15,
) -> PermutationIndex:
    """Index each valid (vec_id, embedding) row by its `prefix` nearest pivots out of `n_pivots` sampled vectors.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    norm = aggregate("embedding", lit(0.0), lambda acc, value: hypot(acc, value))
    n_rows, width, max_norm = (
        valid_df.agg(count("*"), F.max(F.size("embedding")), F.max(norm))
        .fillna(1)
        .first()
    )
    n_shards = shard_count(vectors, n_rows, shard_size)
    n_regions = min(n_shards, math.ceil(_MAX_CENTROID_BYTES / (8 * (width + 1))))
    # Oversample so that enough distinct points remain even if most rows are duplicates of one vector.
    sample = (
        valid_df.orderBy(xxhash64("vec_id"), "embedding")
        .limit(max(4 * n_pivots, 2 * n_regions))
        .toArrow()
    )
    sampled = _to_matrix(sample["embedding"].combine_chunks(), width)
    points = Pivots.lift(
        sampled[np.sort(np.unique(sampled, axis=0, return_index=True)[1])], max_norm
    )
    pivots = Pivots(
        points[:n_pivots], min(prefix, n_pivots, len(points)), points[:n_regions]
    )
    get_pivots = share(vectors.sparkSession, pivots)

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted = Pivots.lift(_to_matrix(batch["embedding"], width), max_norm)
            indexed = batch.append_column(
                "permutation", _matrix_to_lists(get_pivots().nearest(lifted))
            )
            yield indexed.append_column("region", pa.array(get_pivots().region(lifted)))

    schema = StructType(
        [*valid_df.schema, *StructType.fromDDL("permutation array<short>, region int")]
    )
    rows = stage(valid_df.mapInArrow(index_batches, schema))
    region_sizes = np.zeros(pivots.n_regions, np.int64)
    for region, size in rows.groupBy("region").count().collect():
        region_sizes[region] = size
    return PermutationIndex(
        rows, pivots, region_sizes, max(math.ceil(n_rows / n_shards), 1)
    )


class InvertedFiles:
    """Inverted index from each pivot to the vectors whose prefix contains it, weighted by prefix length minus rank."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, self._prefix = permutations.shape
        vector_indices, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._prefix
        )
        offsets = sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )
        self._sizes = np.diff(offsets)
        self._vectors = np.split(vector_indices, offsets[1:-1])
        self._leads = np.split((self._prefix - ranks).astype(np.int16), offsets[1:-1])

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to `permutation`. Pivots outside a prefix rank just after it."""
        pivots = permutation.tolist()
        query_weights = np.repeat(
            np.arange(self._prefix, 0, -1, dtype=np.int16), self._sizes[permutation]
        )
        min_weights = np.minimum(
            np.concatenate([self._leads[pivot] for pivot in pivots]), query_weights
        )
        postings = np.concatenate([self._vectors[pivot] for pivot in pivots])
        overlap = np.bincount(postings, min_weights, self._n_vectors).astype(np.int32)
        return self._prefix * (self._prefix + 1) - 2 * overlap


def _inner_products(
    vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Score `candidates` in cache-sized chunks. Unlike a matrix product, this gives duplicates identical scores."""
    step = max(_CACHED_VALUES // len(query), 1)
    scores = np.empty(len(candidates))
    for i in range(0, len(candidates), step):
        np.einsum(
            "ij,j->i",
            vectors.take(candidates[i : i + step], axis=0),
            query,
            out=scores[i : i + step],
        )
    return scores


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, breaking ties by ascending id. Scores below the kth aren't sorted."""
    below_kth = (
        scores < np.partition(scores, -k)[-k]
        if len(scores) > k
        else np.zeros(len(scores), bool)
    )
    candidates = np.flatnonzero(~below_kth)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _search_shard(
    shard: pa.Table, queries: pa.Table, pivots: Pivots, k: int, rerank_fraction: float
) -> pa.Table:
    """Return each query's top `k` matches. `depth` is the fraction of the shard with a smaller footrule distance."""
    results = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2]
    if len(shard) and len(queries):
        ids = shard["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        vectors, query_vectors = (
            _to_matrix(t["embedding"].combine_chunks(), pivots.width)
            for t in (shard, queries)
        )
        permutations = (
            shard["permutation"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        inverted_index = InvertedFiles(permutations, len(pivots.points))
        cutoff = min(max(math.ceil(rerank_fraction * len(ids)), k), len(ids) - 1)
        for i, permutation in enumerate(pivots.nearest(query_vectors)):
            distances = inverted_index.footrule(permutation)
            candidates = np.flatnonzero(
                (distances <= np.partition(distances, cutoff)[cutoff])
                & (ids != query_ids[i])
            )
            scores = _inner_products(vectors, candidates, query_vectors[i])
            top_k = _top_k_indices(ids[candidates], scores, k)
            depths = np.searchsorted(
                np.sort(distances[candidates]), distances[candidates[top_k]]
            ) / len(ids)
            results.append(
                (np.full(len(top_k), i), ids[candidates[top_k]], scores[top_k], depths)
            )
    query_indices, *columns = (np.concatenate(parts) for parts in zip(*results))
    query_columns = queries.select(["vec_id", "probe"]).take(query_indices).columns
    return pa.table(
        [*query_columns, *columns], ["query_id", "probe", "vec_id", "score", "depth"]
    )


def _plan_probes(
    index: PermutationIndex, queries: DataFrame, k: int, n_probes: int
) -> DataFrame:
    """Route each query to its `n_probes` nearest regions, or more if they hold too few vectors. `probe` is 0-based."""
    get_metadata = share(queries.sparkSession, (index.pivots, index.region_sizes))

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, sizes = get_metadata()
        non_empty = np.flatnonzero(sizes).astype(np.int32)
        centroids = pivots.centres[non_empty]
        n_nearest = max(n_probes, 2 * k + 1)
        step = math.ceil(_PRODUCTS_PER_BATCH / n_nearest)
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            regions = non_empty[
                _find_nearest(
                    centroids, _to_matrix(chunk["embedding"], pivots.width), n_nearest
                )
            ]
            n_preceding = sizes[regions].cumsum(axis=1) - sizes[regions]
            is_probed = (np.arange(regions.shape[1]) < n_probes) | (
                n_preceding <= 2 * k
            )
            yield chunk.append_column(
                "regions",
                lists(regions[is_probed], sizes_to_offsets(is_probed.sum(axis=1))),
            )

    routed = queries.mapInArrow(
        route_queries,
        StructType([*queries.schema, *StructType.fromDDL("regions array<int>")]),
    )
    return routed.select(
        *queries.columns, posexplode("regions").alias("probe", "region")
    )


def _search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    rerank_fraction: float,
    block_size: int,
) -> DataFrame:
    probes = stage(_plan_probes(index, queries, k, n_probes))
    # Split each region's queries into blocks. Each (shard, block) pair is one partition, identified by `cell`.
    n_shards = -(-index.region_sizes // index.shard_size)
    n_blocks = np.zeros(index.pivots.n_regions, np.int64)
    for region, n_queries in probes.groupBy("region").count().collect():
        n_blocks[region] = math.ceil(n_queries / block_size)
    cell_offsets = sizes_to_offsets(n_shards * n_blocks)

    def lookup_by_region(values: np.ndarray) -> Column:
        return get(lit(values.astype(np.int32)), col("region").cast("int"))

    def group_by_cell(df: DataFrame, hash_col: str, replicate_col: str) -> GroupedData:
        counts = {
            "shard": lookup_by_region(n_shards),
            "block": lookup_by_region(n_blocks),
        }
        cell = (
            lookup_by_region(cell_offsets)
            + col("shard") * counts["block"]
            + col("block")
        )
        replicated = (
            df.filter(lookup_by_region(n_shards * n_blocks) > 0)
            .withColumn(
                hash_col,
                pmod(xxhash64("vec_id", lit(hash_col)), counts[hash_col]).cast("int"),
            )
            .withColumn(
                replicate_col, explode(sequence(lit(0), counts[replicate_col] - 1))
            )
        )
        return group_by_partition_id(
            replicated.withColumn("cell", cell), "cell", max(int(cell_offsets[-1]), 1)
        )

    get_pivots = share(queries.sparkSession, index.pivots)
    matches = (
        group_by_cell(index.rows, "shard", "block")
        .cogroup(group_by_cell(probes, "block", "shard"))
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, get_pivots(), k, rerank_fraction
            ),
            "query_id long, probe int, vec_id long, score double, depth double",
        )
    )
    return top_rows(matches, [desc("score"), "vec_id"], k, "rank", per=["query_id"])


def tune_search_params(
    index: PermutationIndex, sample_queries: DataFrame, k: int, recall: float
) -> tuple[int, float]:
    """Return the number of probes and the rerank fraction needed to reach `recall` on `sample_queries`.

    A third of the allowed misses is allocated to regions that aren't probed.
    """
    ground_truth = _search(
        index, sample_queries, k, index.pivots.n_regions, 1.0, _BLOCK_SIZE
    )
    miss_budget = (1 - recall) / 3
    param_exprs = ceil(percentile("probe", 1 - miss_budget)) + 1, percentile(
        "depth", 1 - 2 * miss_budget
    )
    return tuple(ground_truth.agg(*map(zeroifnull, param_exprs)).first())


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    n_trials: int = 200,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours by inner product as (query_id, rank, vec_id, score).

    Search parameters are tuned to reach `recall` on `n_trials` sampled queries.
    Scores are exact, in double precision; ties are broken by ascending vec_id. A query never matches its own vec_id,
    and matches all other vectors if there are at most `k`. Queries are filtered as in `build_index` and deduplicated
    by id, keeping the smallest vector. Indexed rows aren't deduplicated, so each duplicate can be returned.
    The result is empty if there are no vectors or no queries.
    """
    deduped = stage(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    sample_queries = stage(
        deduped.orderBy(xxhash64("vec_id", lit("trial"))).limit(n_trials)
    )
    n_probes, fraction = tune_search_params(index, sample_queries, k, recall)
    log.info(
        "Visiting %d of %d regions, reranking %.1f%% of each.",
        n_probes,
        index.pivots.n_regions,
        100 * fraction,
    )
    return _search(index, deduped, k, n_probes, fraction, block_size).select(
        "query_id", "rank", "vec_id", "score"
    )
