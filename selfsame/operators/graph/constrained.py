"""Clustering of linked nodes under cannot-link constraints: conflicting nodes never share a cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by

from selfsame.operators.graph import kernels
from selfsame.operators.graph.passes import (
    MAX_TASK_ROWS,
    compose_labels,
    node_priority,
    relabel,
    solve_in_passes,
)
from selfsame.operators.graph.search import both_ways
from selfsame.operators.relational import count_by, lookup_join, union_all
from selfsame.sources.scratch import materialise


def split_components(
    members: DataFrame, conflicts: DataFrame, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Assign a cluster ``label`` to each ``node`` in ``members``. The label is one of the cluster's nodes.

    Every cluster is connected and conflict-free, and two linked clusters remain separate only if they conflict.
    Links are processed in ascending ``kind`` order, with ties broken by a fixed random node ordering, so the
    result does not depend on ``task_rows``.

    Args:
        members: ``component``, ``node``, ``link`` and its ``kind``. All nodes sharing a link are mutually connected.
        conflicts: ``component``, ``src`` and ``dst``, where the endpoints are distinct nodes of that component.
    """
    conflict_pairs = both_ways(conflicts).withColumnsRenamed(
        {"src": "node", "dst": "enemy"}
    )
    rows = _with_rank(union_all([members, conflict_pairs]))
    schema = "node bigint, label bigint"
    return compose_labels(
        solve_in_passes(
            rows, kernels.merge_without_conflict, schema, _merge_once, task_rows
        )
    )


def _rank(node_col: str) -> Column:
    return node_priority(node_col, seed=0)


def _with_rank(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", _rank("node"))


def _merge_once(rows: DataFrame, _seed: int) -> tuple[DataFrame, DataFrame]:
    """Pick a representative (``host``) per link of a component's lowest kind and merge non-conflicting members into it.

    A host that conflicts with every other member is permanently removed from the link, as conflicts only accumulate.
    """
    members = rows.filter(isnotnull("link")).select("component", "node", "link", "kind")
    conflicts = rows.filter(isnull("link")).select("component", "node", "enemy")

    min_kinds = members.groupBy("component").agg(F.min("kind").alias("kind"))
    eligible_members = lookup_join(
        members, min_kinds, ["component", "kind"], "left_semi"
    )
    hosts = materialise(
        eligible_members.groupBy("link").agg(
            min_by("node", _rank("node")).alias("host")
        )
    )
    pairs = lookup_join(members, hosts, ["link"], "inner").filter("node != host")
    candidates = materialise(
        lookup_join(
            pairs,
            conflicts.withColumnRenamed("enemy", "host"),
            ["node", "host"],
            "left_anti",
        )
    )
    merges = _conflict_free_moves(candidates, conflicts)
    labels = materialise(
        relabel(
            members.select("node", col("node").alias("label")).distinct(),
            "label",
            merges,
        )
    )

    blocked = hosts.join(
        candidates.select("link").distinct(), "link", "left_anti"
    ).withColumnRenamed("host", "node")
    merged = materialise(
        relabel(
            lookup_join(members, blocked, ["link", "node"], "left_anti"), "node", labels
        ).distinct()
    )
    active = materialise(
        lookup_join(
            merged,
            count_by(merged, ["link"]).filter("row_count > 1"),
            ["link"],
            "left_semi",
        )
    )
    for endpoint in ("node", "enemy"):
        active_nodes = active.select(col("node").alias(endpoint)).distinct()
        conflicts = lookup_join(
            relabel(conflicts, endpoint, labels), active_nodes, [endpoint], "left_semi"
        )
    return labels, _with_rank(union_all([active, conflicts.distinct()]))


def _conflict_free_moves(candidates: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Pick a host per node as ``label``, unless it is also merging or a higher-priority conflicting node picks it."""
    proposals = candidates.groupBy("node").agg(
        min_by("host", _rank("host")).alias("label")
    )
    feasible = materialise(
        lookup_join(
            proposals,
            proposals.select(col("node").alias("label")),
            ["label"],
            "left_anti",
        )
    )
    lower_priority = lookup_join(
        conflicts.filter(_rank("node") > _rank("enemy")), feasible, ["node"], "inner"
    )
    rejected = lookup_join(
        lower_priority,
        feasible.withColumnRenamed("node", "enemy"),
        ["enemy", "label"],
        "left_semi",
    )
    return feasible.join(rejected.select("node").distinct(), "node", "left_anti")
