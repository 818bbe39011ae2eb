"""Articulation point analysis: how a connected component splits when a single node is removed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    nullif,
    zeroifnull,
)

from selfsame.operators.graph import kernels
from selfsame.operators.graph.components import connected_components
from selfsame.operators.graph.passes import MAX_TASK_ROWS, relabel, solve_in_passes
from selfsame.operators.graph.search import both_ways, breadth_first
from selfsame.operators.relational import lookup_join, union_all
from selfsame.sources.scratch import as_table, materialise


def component_weights_after_removal(
    edges: DataFrame, weights: DataFrame, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """For each non-isolated ``node``, return one ``piece_weight`` row per subcomponent left by its removal.

    Args:
        edges: ``component``, ``src`` and ``dst``, with no self-loops.
        weights: ``component``, ``node`` and ``weight``. Missing nodes have weight zero.
    """
    rows = union_all([edges, weights.withColumnRenamed("node", "src")])
    step = partial(_component_weights_by_spanning_tree, task_rows=task_rows)
    return union_all(
        solve_in_passes(
            rows,
            kernels.weigh_pieces,
            "node bigint, piece_weight bigint",
            step,
            task_rows,
        )
    )


def _component_weights_by_spanning_tree(
    rows: DataFrame, _seed: int, task_rows: int
) -> tuple[DataFrame, None]:
    """Compute subcomponent weights for components of any size, following Tarjan and Vishkin (1985).

    Two spanning tree edges share a *block* (biconnected component) if they lie on a common cycle. When a node is
    removed, child subtrees stay connected if their parent edges share a block; those in the block of the node's own
    parent edge stay connected to the rest of the tree. The number of passes is logarithmic in the tree depth.
    """
    edges = rows.filter(isnotnull("dst")).select("component", "src", "dst")
    roots = edges.groupBy("component").agg(
        F.min("src").alias("node"), F.min("src").alias("via")
    )
    nodes = (
        rows.select(
            "component",
            explode(array_compact(array("src", "dst"))).alias("node"),
            "weight",
        )
        .groupBy("component", "node")
        .agg(F.sum(zeroifnull("weight")).alias("weight"))
    )
    tree = materialise(
        breadth_first(both_ways(edges).withColumn("via", col("src")), roots, task_rows)
        .select("node", "depth", nullif("via", "node").alias("parent"))
        .join(nodes, "node")
    )

    ancestor_tables = _build_ancestor_tables(tree)
    chords = _non_tree_edges(edges, tree)
    children = tree.join(
        _aggregate_subtrees(
            tree, _common_ancestor_depths(chords, ancestor_tables), ancestor_tables
        ),
        "node",
    ).filter(isnotnull("parent"))
    # Link the parent edges of each chord's endpoints, and those of a node and its parent if a cycle extends above both.
    parent_links = children.filter("top < depth - 1").selectExpr(
        "node AS src", "parent AS dst"
    )
    blocks = materialise(
        connected_components(
            union_all([chords.select("src", "dst"), parent_links]), task_rows
        )
    )
    children = children.withColumns(
        {"block": col("node"), "upper_block": col("parent")}
    )
    detached_weights = materialise(
        relabel(relabel(children, "block", blocks), "upper_block", blocks)
        .filter("block != upper_block")
        .groupBy("parent", "block")
        .agg(F.sum("subtree").alias("piece_weight"))
        .select(col("parent").alias("node"), "piece_weight")
    )

    component_totals = tree.groupBy("component").agg(F.sum("weight").alias("total"))
    detached_totals = detached_weights.groupBy("node").agg(
        F.sum("piece_weight").alias("lost")
    )
    remaining_weights = (
        lookup_join(tree.filter(isnotnull("parent")), component_totals, ["component"])
        .join(detached_totals, "node", "left")
        .select(
            "node",
            (col("total") - col("weight") - zeroifnull("lost")).alias("piece_weight"),
        )
    )
    return union_all([detached_weights, remaining_weights]), None


def _build_ancestor_tables(tree: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables mapping each ``node`` to its ``ancestor`` 1, 2, 4, ... levels up, while any exist."""
    ancestors = as_table(
        tree.filter(isnotnull("parent")).selectExpr("node", "parent AS ancestor")
    )
    ancestor_tables = []
    while not ancestors.isEmpty():
        ancestor_tables.append(ancestors)
        next_ancestors = lookup_join(
            ancestors, ancestors.toDF("ancestor", "further"), ["ancestor"], "inner"
        )
        ancestors = as_table(next_ancestors.selectExpr("node", "further AS ancestor"))
    return ancestor_tables


def _non_tree_edges(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the non-tree edges (chords), each of which closes a cycle, with the depth and parent of both endpoints."""
    for side in ("src", "dst"):
        edges = lookup_join(
            edges,
            tree.select("node", "depth", "parent").toDF(
                side, f"{side}_depth", f"{side}_parent"
            ),
            [side],
        )
    return as_table(edges.filter("NOT (src_parent <=> dst OR dst_parent <=> src)"))


def _common_ancestor_depths(
    chords: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Return each chord endpoint as ``node``, with the depth of the endpoints' lowest common ancestor as ``top``.

    In a BFS tree, the endpoints are at most one level apart. After aligning their depths, binary lifting applies
    every jump that keeps them distinct, largest first, leaving them as siblings.
    """
    pairs = chords.selectExpr(
        "array(src, dst) AS ends",
        "if(src_depth > dst_depth, src_parent, src) AS one",
        "if(dst_depth > src_depth, dst_parent, dst) AS other",
        "least(src_depth, dst_depth) AS depth",
    )
    for power, ancestors in reversed(list(enumerate(ancestor_tables))):
        for side in ("one", "other"):
            pairs = lookup_join(pairs, ancestors.toDF(side, f"{side}_above"), [side])
        updates = {
            "one": "one_above",
            "other": "other_above",
            "depth": f"depth - {2**power}",
        }
        update_exprs = (
            f"if(one_above != other_above, {value}, {name}) AS {name}"
            for name, value in updates.items()
        )
        pairs = as_table(pairs.selectExpr("ends", *update_exprs))
    return pairs.selectExpr("explode(ends) AS node", "depth - 1 AS top")


def _aggregate_subtrees(
    tree: DataFrame, lca_depths: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Compute the total weight (``subtree``) and minimum ``top`` per subtree. Each pass doubles the depth covered."""

    def aggregate_by_node(*dfs: DataFrame) -> DataFrame:
        return as_table(
            union_all(dfs)
            .groupBy("node")
            .agg(F.sum("subtree"), F.min("top"))
            .toDF(*columns)
        )

    columns = ["node", "subtree", "top"]
    stats = aggregate_by_node(tree.selectExpr("node", "weight AS subtree"), lca_depths)
    for ancestors in ancestor_tables:
        stats = aggregate_by_node(
            stats,
            stats.join(ancestors, "node")
            .select("ancestor", "subtree", "top")
            .toDF(*columns),
        )
    return stats
