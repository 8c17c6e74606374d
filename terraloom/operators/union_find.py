"""Per-partition logic for the graph operators, over Arrow batches of edges with endpoints `u` and `v`."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_EDGE_BATCH_SIZE = 1 << 19


def _contract_components(edges: pa.Table) -> tuple[pa.Table, pa.Array, np.ndarray]:
    """Return the spanning forest that prefers earlier edges, the node array, and the index of each node's root.

    Each round, all components select their earliest outgoing edge (Boruvka's algorithm), at least halving their count.
    """
    encoded = pa.concat_arrays(
        [edges[side].combine_chunks() for side in "uv"]
    ).dictionary_encode(null_encoding="encode")
    endpoints = encoded.indices.to_numpy().reshape(2, -1)
    edge_ids = np.arange(len(edges))
    nodes = roots = np.arange(len(encoded.dictionary))
    in_forest = np.zeros(len(edges), bool)
    while (is_outgoing := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_outgoing]
        edge_ids = edge_ids[is_outgoing]
        min_edge_idx = np.full(len(nodes), len(edge_ids))
        for side in endpoints:
            np.minimum.at(min_edge_idx, side, np.arange(len(edge_ids)))
        active_roots = np.flatnonzero(min_edge_idx < len(edge_ids))
        in_forest[edge_ids[min_edge_idx[active_roots]]] = True
        parents = nodes.copy()
        parents[active_roots] = (
            endpoints[:, min_edge_idx[active_roots]].sum(axis=0) - active_roots
        )
        # When two components select each other, the one with the lower index becomes the root.
        parents = np.where(
            (parents[parents] == nodes) & (nodes < parents), nodes, parents
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots = parents[roots]
        endpoints = parents[endpoints]
    return edges.filter(in_forest), encoded.dictionary, roots


def _reduce_batches(
    batches: Iterable[pa.RecordBatch], reduce_fn: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Buffer edges, applying `reduce_fn` whenever the buffer exceeds an adaptive limit and once at the end."""
    buffer = []
    n_buffered = 0
    buffer_limit = _EDGE_BATCH_SIZE
    for batch in batches:
        buffer.append(pa.table(batch))
        n_buffered += len(batch)
        if n_buffered > buffer_limit:
            buffer = [reduce_fn(pa.concat_tables(buffer))]
            n_buffered = len(buffer[0])
            buffer_limit = 2 * len(buffer[0]) + _EDGE_BATCH_SIZE
    if n_buffered:
        yield from reduce_fn(pa.concat_tables(buffer)).to_batches()


def drop_cycles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop edges that form a cycle with earlier edges."""
    return _reduce_batches(batches, lambda edges: _contract_components(edges)[0])


def link_to_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges with one edge per node, from node `u` to the root `v` of its connected component."""

    def build_star_edges(edges: pa.Table) -> pa.Table:
        _, nodes, roots = _contract_components(edges)
        return pa.table([nodes, nodes.take(roots)], schema=edges.schema)

    return _reduce_batches(batches, build_star_edges)
