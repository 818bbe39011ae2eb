"""Jaccard set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With each set sorted by ascending element frequency, two similar sets must share an element early enough to still
reach the required overlap. Only these prefix elements are used as join keys, which excludes the frequent tokens
shared by every row of a large block.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    isnotnull,
    least,
    row_number,
    size,
    xxhash64,
)

from selfsame.functions.logic import all_of
from selfsame.functions.similarity import (
    fingerprint,
    jaccard_from_counts,
    may_reach_jaccard_threshold,
)
from selfsame.operators.layout import with_columns_evaluated_once
from selfsame.operators.ordering import with_unique_id
from selfsame.operators.similarity.buckets import (
    TILE_ROWS,
    candidate_pairs,
    in_shared_buckets,
)
from selfsame.sources.scratch import materialise


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    blocking_keys: Sequence[str],
    threshold: Fraction,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return row pairs ``a``, ``b`` in the same block whose ``set_col`` has a ``similarity`` of at least ``threshold``.

    Each pair appears once, in arbitrary order.
    """
    df = with_unique_id(df.withColumn("print", fingerprint(set_col)), "id")
    signatures = df.select(
        "id",
        "print",
        xxhash64(*blocking_keys).alias("block"),
        explode(set_col).alias("element"),
    )
    shared_buckets = in_shared_buckets(
        signatures.select("id", "print", xxhash64("block", "element").alias("bucket"))
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("bucket_rows"), "bucket")
    ranked_df = shared_buckets.withColumn(
        "from_here", row_number().over(frequency_window)
    )

    # The larger set of each pair is the probe side. The smaller set is indexed, and only needs a shorter prefix.
    overlap_ratio = threshold / (1 + threshold)
    probe_df = materialise(
        ranked_df.filter(_meets_ratio(col("from_here"), threshold, col("print.size")))
    )
    index_df = probe_df.filter(
        _meets_ratio(col("from_here"), 2 * overlap_ratio, col("print.size"))
    )
    size_a = col("a.print.size")
    size_b = col("b.print.size")
    candidate_filter = (
        ((size_a < size_b) | ((size_a == size_b) & (col("a.id") < col("b.id"))))
        & _meets_ratio(
            least("a.from_here", "b.from_here"), overlap_ratio, size_a + size_b
        )
        & may_reach_jaccard_threshold(col("a.print"), col("b.print"), threshold)
    )
    a, b = col("a"), col("b")
    candidates = candidate_pairs(index_df, probe_df, candidate_filter, df, tile_rows)
    return (
        with_columns_evaluated_once(
            candidates, {"common": size(array_intersect(a[set_col], b[set_col]))}
        )
        .filter(all_of(a[column].eqNullSafe(b[column]) for column in blocking_keys))
        .select(
            a,
            b,
            jaccard_from_counts(col("common"), size_a, size_b, threshold).alias(
                "similarity"
            ),
        )
        .filter(isnotnull("similarity"))
    )


def _meets_ratio(count: Column, ratio: Fraction, total: Column) -> Column:
    return count * ratio.denominator >= total * ratio.numerator
