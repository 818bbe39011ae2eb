"""Shared driver loop for the iterative graph algorithms.

Identity graphs consist of many small components and a few huge ones caused by shared values. Joining the whole
graph once per hop of the longest path would be slow, and a huge component does not fit in a single task.
Each pass therefore solves components up to a fixed size in hashed batches, and advances the larger ones by one
step of joins and aggregations until what remains is small enough too. Both approaches give exact results.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from selfsame.operators.graph import kernels
from selfsame.operators.relational import count_by, lookup_join, union_all
from selfsame.sources.scratch import as_table

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

# Maximum size, in rows, of a component that is solved in a single task.
MAX_TASK_ROWS = 500_000

Kernel = Callable[[pa.Table], pa.Table]

# Takes the rows of the large components and a seed; returns the results so far and the remaining rows.
Step = Callable[[DataFrame, int], tuple[DataFrame, DataFrame | None]]


def solve_in_passes(
    df: DataFrame, kernel: Kernel, schema: str, step: Step, task_rows: int
) -> list[DataFrame]:
    """Process ``df`` iteratively and return the result of each pass. Requires a ``component`` column."""
    results, remaining_df = [], df
    while remaining_df is not None:
        small_df, large_df, small_row_count = _split_by_size(
            as_table(remaining_df), task_rows
        )
        num_batches = max(
            math.ceil(small_row_count / task_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        batched = small_df.withColumn(
            "batch", pmod(xxhash64("component"), lit(num_batches))
        ).groupBy("batch")
        pass_results = [batched.applyInArrow(kernel, schema)]
        remaining_df = None
        if large_df is not None:
            step_result, remaining_df = step(large_df, len(results) + 1)
            pass_results.append(step_result)
        results.append(union_all(pass_results))
    return results


def _split_by_size(
    df: DataFrame, task_rows: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the small-component rows, the large-component rows (or None), and the small-component row count."""
    sizes = count_by(df, ["component"], "size")
    is_large = col("size") > task_rows
    totals = dict(sizes.groupBy(is_large).sum("size").collect())
    small_row_count = totals.get(False, 0)
    if True not in totals:
        return df, None, small_row_count
    if not small_row_count:
        return df.limit(0), df, 0
    large_components = as_table(sizes.filter(is_large))
    return (
        lookup_join(df, large_components, ["component"], "left_anti"),
        lookup_join(df, large_components, ["component"], "left_semi"),
        small_row_count,
    )


def node_priority(node_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom priority. There are no ties, as the hash permutes the 64-bit integers."""
    return xxhash64(lit(seed), node_col)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unlabelled nodes unchanged."""
    joined_df = lookup_join(
        df,
        labels.select(col("node").alias(column), col("label").alias("_label")),
        [column],
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def compose_labels(labels_by_pass: list[DataFrame]) -> DataFrame:
    """Return the final label of each node in the first pass, where each pass relabels the previous pass's labels."""
    labels = labels_by_pass[-1]
    for previous_labels in reversed(labels_by_pass[:-1]):
        labels = relabel(previous_labels, "label", labels)
    return labels
