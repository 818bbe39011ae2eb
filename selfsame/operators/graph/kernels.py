"""In-memory graph algorithms that solve a bounded batch of small components in one task. See ``passes``."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from graphlib import TopologicalSorter

import numpy as np
import pyarrow as pa


def label_components(edges: pa.Table) -> pa.Table:
    """Label each node with the smallest node in its connected component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return pa.table({"node": nodes, "label": nodes[root]})


def breadth_first_search(edges: pa.Table) -> pa.Table:
    """Resume a breadth-first search, using the edges with a non-null depth as the initial frontier."""
    adjacency = defaultdict(list)
    frontier = []
    visited = {}
    for src, dst, via, depth in _iter_rows(edges, "src", "dst", "via", "depth"):
        if depth is None:
            adjacency[src].append((dst, via))
        else:
            frontier.append((dst, depth, via))
    while frontier:
        current_level, frontier = sorted(frontier), []
        for node, depth, via in current_level:
            if node not in visited:
                visited[node] = (node, depth, via)
                frontier.extend(
                    (dst, depth + 1, label) for dst, label in adjacency[node]
                )
    return _to_arrow_table(visited.values(), "node", "depth", "via")


def weigh_pieces(rows: pa.Table) -> pa.Table:
    """Compute the weights of the components left by removing each node, using Hopcroft-Tarjan depth-first search."""
    neighbours = defaultdict(list)
    weight = defaultdict(int)
    for src, dst, node_weight in _iter_rows(rows, "src", "dst", "weight"):
        if dst is None:
            weight[src] = node_weight
        else:
            neighbours[src].append(dst)
            neighbours[dst].append(src)

    piece_weights, preorder, low_link = [], {}, {}
    for root in neighbours:
        if root in preorder:
            continue
        preorder[root] = low_link[root] = len(preorder)
        subtree_weight, detached_weight = {root: weight[root]}, defaultdict(int)
        stack = [root]
        while stack:
            node = stack[-1]
            if neighbours[node]:
                neighbour = neighbours[node].pop()
                if neighbour not in preorder:
                    preorder[neighbour] = low_link[neighbour] = len(preorder)
                    subtree_weight[neighbour] = weight[neighbour]
                    stack.append(neighbour)
                low_link[node] = min(low_link[node], preorder[neighbour])
            elif stack.pop() != root:
                parent = stack[-1]
                low_link[parent] = min(low_link[parent], low_link[node])
                subtree_weight[parent] += subtree_weight[node]
                if low_link[node] >= preorder[parent]:
                    piece_weights.append((parent, subtree_weight[node]))
                    detached_weight[parent] += subtree_weight[node]
        piece_weights.extend(
            (node, subtree_weight[root] - weight[node] - detached_weight[node])
            for node in subtree_weight
            if node != root
        )
    return _to_arrow_table(piece_weights, "node", "piece_weight")


def merge_without_conflict(rows: pa.Table) -> pa.Table:
    """Run the passes of ``constrained`` in memory, with identical merges so that both give the same clusters."""
    links_by_kind = defaultdict(lambda: defaultdict(set))
    conflicts = defaultdict(set)
    rank = {}
    for node, node_rank, kind, link, conflict in _iter_rows(
        rows, "node", "rank", "kind", "link", "enemy"
    ):
        rank[node] = node_rank
        if link is None:
            conflicts[node].add(conflict)
        else:
            links_by_kind[kind][link].add(node)

    labels = {node: node for node in rank}
    for kind in sorted(links_by_kind):
        links = [
            set(map(labels.get, members)) for members in links_by_kind[kind].values()
        ]
        while links:
            proposals, merges = {}, {}
            for members in links:
                target = min(members, key=rank.get)
                candidates = members - conflicts[target] - {target}
                proposals.update(
                    {
                        candidate: min(
                            proposals.get(candidate, target), target, key=rank.get
                        )
                        for candidate in candidates
                    }
                )
                if not candidates:
                    members.remove(target)
            for node, target in proposals.items():
                competing_nodes = (
                    conflict
                    for conflict in conflicts[node]
                    if proposals.get(conflict) == target
                )
                if target not in proposals and all(
                    rank[other] > rank[node] for other in competing_nodes
                ):
                    merges[node] = target
            for node, target in merges.items():
                for conflict in conflicts.pop(node):
                    conflicts[conflict].remove(node)
                    conflicts[conflict].add(target)
                    conflicts[target].add(conflict)
            labels = {node: merges.get(label, label) for node, label in labels.items()}
            links = [
                {merges.get(node, node) for node in members}
                for members in links
                if members
            ]
    return _to_arrow_table(labels.items(), "node", "label")


def find_followers(edges: pa.Table) -> pa.Table:
    """Return the nodes that have a leader among their higher-priority (``senior``) neighbours."""
    predecessors, followers = defaultdict(list), set()
    for predecessor, successor in _iter_rows(edges, "senior", "junior"):
        predecessors[successor].append(predecessor)
    for node in TopologicalSorter(predecessors).static_order():
        if not followers.issuperset(predecessors[node]):
            followers.add(node)
    return pa.table({"node": pa.array(followers, edges["junior"].type)})


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns))


def _to_arrow_table(rows: Iterable[tuple[int, ...]], *columns: str) -> pa.Table:
    values = np.array(list(rows), dtype=np.int64).reshape(-1, len(columns))
    return pa.table(dict(zip(columns, values.T)))
