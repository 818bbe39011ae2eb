"""Test graph algorithms against brute force, using both the in-task strategy and iterative joins for large components."""

from itertools import combinations
from random import Random

import pytest
from selfsame.operators.graph.components import connected_components, star_edges
from selfsame.operators.graph.constrained import split_components
from selfsame.operators.graph.cuts import component_weights_after_removal
from selfsame.operators.graph.leaders import find_followers
from selfsame.operators.graph.passes import MAX_TASK_ROWS
from tests.brute_force import (
    assert_valid_clusters,
    components,
    group_by_label,
    build_adjacency,
)
from tests.support import make_df, listed, collect_as_dict

pytestmark = pytest.mark.usefixtures("scalable_plans")

parametrize_strategies = pytest.mark.parametrize(
    "task_rows", [MAX_TASK_ROWS, 12], ids=["in tasks", "by joins"]
)


def random_edges(seed):
    """Return the edges of a sparse random graph with cycles and bridges, a star, a triangle and an isolated edge."""
    sparse_edges = Random(seed).sample(list(combinations(range(-5, 25), 2)), 42)
    return [
        *sparse_edges,
        *((100, leaf) for leaf in range(101, 120)),
        (200, 201),
        (201, 202),
        (200, 202),
        (300, 301),
    ]


def expected_component_labels(edges):
    return {
        node: min(nodes)
        for nodes in components(build_adjacency(edges), edges)
        for node in nodes
    }


def test_shared_value_produces_star_edges_instead_of_all_pairs(spark):
    df = spark.range(100).selectExpr("id AS node", "greatest(id, 89) AS value")
    assert listed(star_edges(df, ["value"])) == [(node, 0) for node in range(1, 90)]


@parametrize_strategies
def test_connected_components_match_brute_force(spark, task_rows):
    edges = [
        *random_edges(0),
        *((node, node + 1) for node in range(1000, 1200)),
        (7000, 7000),
        (301, 300),
    ]
    labels_df = connected_components(
        make_df(spark, edges, "src bigint, dst bigint"), task_rows
    )
    actual = collect_as_dict(labels_df, "node", "label")
    assert group_by_label(actual) == group_by_label(expected_component_labels(edges))
    assert all(actual[label] == label for label in actual.values())


@parametrize_strategies
def test_component_weights_after_removal_match_brute_force(spark, task_rows):
    edges = random_edges(2)
    roots = expected_component_labels(edges)
    weights = {node: node % 7 for node in roots}
    result_df = component_weights_after_removal(
        make_df(
            spark,
            [(roots[src], src, dst) for src, dst in edges],
            "component bigint, src bigint, dst bigint",
        ),
        make_df(
            spark,
            [(roots[node], node, weight) for node, weight in weights.items() if weight],
            "component bigint, node bigint, weight bigint",
        ),
        task_rows,
    )
    assert listed(result_df) == sorted(
        (node, sum(map(weights.get, subcomponent)))
        for nodes in group_by_label(roots)
        for node in nodes
        for subcomponent in components(nodes - {node}, edges)
    )


@parametrize_strategies
def test_find_followers_matches_greedy_leader_selection(spark, task_rows):
    edges = [*random_edges(3), *((node, node + 1) for node in range(1000, 1018))]
    neighbours = build_adjacency(edges)
    leaders = set()
    for node in sorted(neighbours):
        if not neighbours[node] & leaders:
            leaders.add(node)
    followers_df = find_followers(
        make_df(spark, edges, "senior bigint, junior bigint"), task_rows
    )
    assert listed(followers_df) == [
        (node,) for node in sorted(neighbours.keys() - leaders)
    ]


def test_split_components_respects_conflicts_and_link_priority_for_any_task_size(spark):
    rng = Random(4)
    groups = [rng.sample(range(16), size) for size in (6, 4, 3, 3, 2, 2, 2, 2)]
    sampled_nodes = sorted({node for group in groups for node in group})
    conflicts = {
        *combinations(groups[0][:3], 2),
        *rng.sample(list(combinations(sampled_nodes, 2)), 3),
    }
    # The outer nodes of each triple conflict, so the middle node can keep either its kind 0 or its kind 1 link.
    confirmed_links = [[node, node + 1] for node in range(100, 220, 3)]
    groups += [[node + 1, node + 2] for node, _ in confirmed_links] + confirmed_links
    conflicts |= {(node, node + 2) for node, _ in confirmed_links}
    members = [
        (0, node, link, int(group not in confirmed_links))
        for link, group in enumerate(groups)
        for node in group
    ]

    def compute_labels(task_rows):
        clusters_df = split_components(
            make_df(
                spark, members, "component bigint, node bigint, link bigint, kind int"
            ),
            make_df(
                spark,
                [(0, *pair) for pair in conflicts],
                "component bigint, src bigint, dst bigint",
            ),
            task_rows,
        )
        return collect_as_dict(clusters_df, "node", "label")

    labels = compute_labels(MAX_TASK_ROWS)
    assert sorted(labels) == [*sampled_nodes, *range(100, 220)]
    assert_valid_clusters(
        labels, {pair for group in groups for pair in combinations(group, 2)}, conflicts
    )
    assert all(labels[src] == labels[dst] for src, dst in confirmed_links)
    assert compute_labels(5) == labels
