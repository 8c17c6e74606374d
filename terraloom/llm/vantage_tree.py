"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node computes the distance from every fingerprint to its vantage point. By the triangle inequality, these
distances differ by at most `reach` for two fingerprints within `reach` of each other. The inner branch takes
distances up to radius + reach and the outer branch takes those above the radius, so every such pair shares at
least one branch and no cross-branch comparisons are needed.

A smaller reach means less overlap. Two fingerprints within distance d are within d // 2 on one of their halves,
so one tree per half, with that smaller reach, finds the same pairs as a tree on all bits at a much lower cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from terraloom.llm.words import mix64

HALF_MASKS = (0x00000000_FFFFFFFF, 0xFFFFFFFF_00000000)
_ALL_BITS = 0xFFFFFFFF_FFFFFFFF
_LEAF_SIZE = 256
_CANDIDATES = 8
_TRIAL_POINTS = 512
# Maximum ratio of the comparisons in a split's two branches to those in the unsplit node.
_MAX_SPLIT_COST_RATIO = 0.9
_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Split:
    vantage: int
    mask: int
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


def _find_best_split(points: np.ndarray, half: int, max_distance: int) -> Split | None:
    """Return the lowest-cost split over sampled vantage points and all radii, or None if none saves enough work.

    Falls back to splitting on all bits if the points are too similar on the `half` mask.
    """
    rng = np.random.default_rng(len(points))
    sample = (
        points
        if len(points) <= _TRIAL_POINTS
        else points[rng.integers(len(points), size=_TRIAL_POINTS)]
    )
    vantages = sample[rng.integers(len(sample), size=_CANDIDATES)]
    for mask, reach in ((half, max_distance // 2), (_ALL_BITS, max_distance)):
        bins = (
            np.bitwise_count((sample ^ vantages[:, None]) & mask)
            + 65 * np.arange(_CANDIDATES)[:, None]
        )
        cdf = np.bincount(bins.ravel(), minlength=65 * _CANDIDATES).reshape(
            -1, 65
        ).cumsum(axis=1) / len(sample)
        costs = cdf[:, reach:] ** 2 + (1 - cdf[:, : 65 - reach]) ** 2
        if costs.min() <= _MAX_SPLIT_COST_RATIO:
            best_index, radius = np.unravel_index(costs.argmin(), costs.shape)
            return Split(int(vantages[best_index]), mask, int(radius), reach)
    return None


class ShardTree:
    """The top levels of a tree, built by splitting a sample until each leaf (shard) has at most `leaf_size` points.

    Node IDs start at 0; `nodes` maps each internal node to its split and the ID of its first child.
    A cluster too dense to split is hash-partitioned into blocks of that size, with one shard per pair of blocks.
    """

    def __init__(
        self, sample: np.ndarray, half: int, max_distance: int, leaf_size: float
    ):
        self.nodes: dict[int, tuple[Split, int]] = {}
        self.n_blocks: dict[int, int] = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and (
                split := _find_best_split(points, half, max_distance)
            ):
                first_child = 2 * len(self.nodes) + 1
                self.nodes[node] = split, first_child
                stack += enumerate(split.branches(points), first_child)
            elif len(points) > 2 * leaf_size:
                self.n_blocks[node] = math.ceil(len(points) / leaf_size)

    def route(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (shard ID, fingerprints). Fingerprints near a boundary are replicated to the shards on both sides."""
        stack = [(0, fingerprints)]
        while stack:
            node, points = stack.pop()
            if len(points) and node in self.nodes:
                split, first_child = self.nodes[node]
                stack += enumerate(split.branches(points), first_child)
            elif len(points) and node in self.n_blocks:
                block_ids = mix64(points) % self.n_blocks[node]
                blocks = [
                    points[block_ids == block_id]
                    for block_id in range(self.n_blocks[node])
                ]
                block_pairs = enumerate(map(np.concatenate, combinations(blocks, 2)))
                yield from (
                    (pair_id << 32 | node, members)
                    for pair_id, members in block_pairs
                    if len(members)
                )
            elif len(points):
                yield node, points


def _compare_all_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(points))
    for offset in range(0, len(points), batch_size):
        remaining = points[offset:]
        matches = np.flatnonzero(
            np.bitwise_count(remaining[:batch_size, None] ^ remaining) <= max_distance
        )
        left, right = np.divmod(matches, len(remaining))
        if (is_ordered := left < right).any():
            yield remaining[left[is_ordered]], remaining[right[is_ordered]]


def close_pairs(
    shard: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within `max_distance` by recursively splitting a shard's sorted fingerprints.

    Every such pair that is close on `half` is found, but the output may contain duplicates.
    """
    stack = [shard]
    while stack:
        points = stack.pop()
        if len(points) > _LEAF_SIZE and (
            split := _find_best_split(points, half, max_distance)
        ):
            stack += split.branches(points)
        else:
            yield from _compare_all_pairs(points, max_distance)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def spanning_pairs(
    shard: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield at most one pair per fingerprint, preserving the connected components of `close_pairs`."""
    parents = np.arange(len(shard))
    for pairs in close_pairs(shard, half, max_distance):
        endpoints = np.searchsorted(shard, pairs)
        while endpoints.size:
            endpoints = _find_roots(parents, endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
    roots = shard[_find_roots(parents, np.arange(len(shard)))]
    yield roots[roots != shard], shard[roots != shard]
