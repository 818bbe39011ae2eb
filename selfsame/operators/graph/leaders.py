"""Greedy maximal independent set: select leaders by rank so that no two leaders are adjacent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from selfsame.operators.graph import kernels
from selfsame.operators.graph.passes import MAX_TASK_ROWS, solve_in_passes
from selfsame.operators.relational import lookup_join, union_all
from selfsame.sources.scratch import materialise


def find_followers(edges: DataFrame, task_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Return each non-leader ``node``. A node is a leader if and only if no higher-priority neighbour is a leader.

    ``edges`` should be materialised, with ``senior`` preceding ``junior`` in some total order.
    """
    initial_followers, remaining_edges = _select_leaders(
        edges.select("senior", "junior", lit(0).alias("component")), 0
    )
    pass_results = solve_in_passes(
        remaining_edges,
        kernels.find_followers,
        initial_followers.schema.toDDL(),
        _select_leaders,
        task_rows,
    )
    return union_all([initial_followers, *pass_results])


def _select_leaders(edges: DataFrame, _seed: int) -> tuple[DataFrame, DataFrame]:
    """Select nodes with no undecided predecessor as leaders. Return their followers and the edges touching neither."""
    successors = edges.select(col("junior").alias("senior")).distinct()
    followers = materialise(
        lookup_join(edges, successors, ["senior"], "left_anti")
        .select(col("junior").alias("node"))
        .distinct()
    )
    for endpoint in ("senior", "junior"):
        edges = lookup_join(edges, followers.toDF(endpoint), [endpoint], "left_anti")
    return followers, edges
