"""Brute-force graph algorithms."""

from collections.abc import Iterable


def kruskal(sorted_edges: Iterable[tuple]) -> tuple[list[tuple], set[frozenset]]:
    """Return the spanning forest edges and the connected components, processing edges in the given order."""
    component_by_node, forest_edges = {}, []
    for a, b in sorted_edges:
        component_a = component_by_node.setdefault(a, frozenset([a]))
        component_b = component_by_node.setdefault(b, frozenset([b]))
        if b not in component_a:
            forest_edges.append((a, b))
            component_by_node.update(
                dict.fromkeys(merged := component_a | component_b, merged)
            )
    return forest_edges, set(component_by_node.values())
