"""Brute-force reference implementations of the graph and distance computations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in km between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def linked_groups(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))
