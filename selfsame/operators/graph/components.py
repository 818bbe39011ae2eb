"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass assigns every node to its first neighbour in a random ordering and contracts the resulting groups.
The graph shrinks geometrically, so the number of passes is logarithmic regardless of its diameter.
High-degree nodes do not cause skew problems: their edges only go through an aggregation and joins Spark can split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from selfsame.operators.graph import kernels
from selfsame.operators.graph.passes import (
    MAX_TASK_ROWS,
    compose_labels,
    node_priority,
    relabel,
    solve_in_passes,
)
from selfsame.operators.relational import lookup_join
from selfsame.sources.scratch import materialise


def star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node with the same keys, instead of generating all pairs."""
    centres = (
        df.groupBy(*keys)
        .agg(F.min("node").alias("dst"), F.max("node").alias("last"))
        .filter("dst < last")
    )
    return (
        lookup_join(df, centres, keys, "inner")
        .select(col("node").alias("src"), "dst")
        .filter("src != dst")
    )


def connected_components(edges: DataFrame, task_rows: int = MAX_TASK_ROWS) -> DataFrame:
    """Assign each ``node`` a representative of its component as ``label``. ``src`` and ``dst`` must be bigint."""
    first_labels, contracted = _contract_edges(
        materialise(edges.select("src", "dst")), seed=0
    )
    labels = solve_in_passes(
        contracted,
        kernels.label_components,
        "node bigint, label bigint",
        _contract_edges,
        task_rows,
    )
    return compose_labels([first_labels, *labels])


def with_component(
    df: DataFrame,
    edges: DataFrame,
    node_col: str = "node",
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add the ``component`` of ``node_col`` and materialise the result. Isolated nodes form singleton components."""
    labels = connected_components(edges, task_rows)
    return materialise(
        relabel(df.withColumn("component", col(node_col)), "component", labels)
    )


def _contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    min_endpoint = when(
        node_priority("src", seed) < node_priority("dst", seed), col("src")
    ).otherwise(col("dst"))
    labels = materialise(
        edges.select(
            explode(array("src", "dst")).alias("node"), min_endpoint.alias("label")
        )
        .groupBy("node")
        .agg(min_by("label", node_priority("label", seed)).alias("label"))
    )
    cross_group_edges = relabel(relabel(edges, "src", labels), "dst", labels).filter(
        "src != dst"
    )
    # Components are not known yet, so assign all remaining edges to one placeholder component.
    contracted = cross_group_edges.select(
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
        lit(0).alias("component"),
    )
    return labels, contracted.distinct()
