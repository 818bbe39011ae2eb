"""Brute-force reference implementations of the algorithms that the library runs at scale."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    previous_costs[column] + 1,
                    costs[-1] + 1,
                    previous_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def trigram_set(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def bfs_depths(start: Hashable, adjacency: Mapping) -> dict:
    depths, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - depths.keys():
            depths[neighbour] = depths[node] + 1
            queue.append(neighbour)
    return depths


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of ``nodes``, ignoring edges with an endpoint outside ``nodes``."""
    unvisited = set(nodes)
    adjacency = build_adjacency(edge for edge in edges if unvisited.issuperset(edge))
    result = set()
    while unvisited:
        component = frozenset(bfs_depths(unvisited.pop(), adjacency))
        unvisited -= component
        result.add(component)
    return result


def group_by_label(labels: Mapping) -> set[frozenset]:
    """Group the keys into sets that share a label."""
    groups = defaultdict(set)
    for key, label in labels.items():
        groups[label].add(key)
    return set(map(frozenset, groups.values()))


def assert_valid_clusters(
    labels: Mapping, links: set[tuple], conflicts: set[tuple]
) -> None:
    """Assert that clusters are conflict-free and connected, and linked clusters are unmerged only if they conflict."""
    assert all(labels[src] != labels[dst] for src, dst in conflicts)
    intra_cluster_links = [
        (src, dst) for src, dst in links if labels[src] == labels[dst]
    ]
    assert components(labels, intra_cluster_links) == group_by_label(labels)
    linked_clusters, conflicting_clusters = (
        {frozenset(map(labels.get, pair)) for pair in pairs}
        for pairs in (links, conflicts)
    )
    assert {
        clusters for clusters in linked_clusters if len(clusters) == 2
    } <= conflicting_clusters
