"""Find all pairs of strings within a given edit distance.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings therefore only need comparing within their segment buckets.
A bucket that is still oversized, such as one first name at a collection point, is split recursively with the
shared segment removed. No pairs are missed, and the work scales linearly rather than quadratically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count_if,
    equal_null,
    least,
    length,
    levenshtein,
    split,
    struct,
    when,
    xxhash64,
)

from selfsame.functions.logic import all_of
from selfsame.functions.similarity import fingerprint, is_adjacent_transposition
from selfsame.operators.layout import with_columns_evaluated_once
from selfsame.operators.relational import lookup_join, union_all
from selfsame.sources.scratch import as_table

# Buckets with more than this many strings on both sides are split instead of compared pairwise.
BUCKET_SPLIT_THRESHOLD = 256


def find_pairs_within_edit_distance(
    df: DataFrame,
    max_edits: int,
    blocking_keys: Sequence[str] = (),
    crowd: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return row pairs ``a``, ``b`` in the same block whose ``text`` has an edit ``distance`` of 1 to ``max_edits``.

    ``df`` must have one row per block and text. Each pair appears once, with ``a.text < b.text``.
    """
    candidates = _candidate_pairs(df, blocking_keys, max_edits, gap=0, crowd=crowd)
    same_block = all_of(
        equal_null(f"a.{column}", f"b.{column}") for column in blocking_keys
    )
    distance = when(same_block, levenshtein("a.text", "b.text", max_edits))
    pairs = with_columns_evaluated_once(candidates, {"distance": distance})
    return _deduplicate_pairs(pairs.filter(col("distance") > 0))


def find_single_edit_pairs(
    df: DataFrame, crowd: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Like ``find_pairs_within_edit_distance`` for a single edit, which may also be an adjacent transposition."""
    # Leave a gap of one code point between the two segments so that a transposition cannot affect both.
    candidates = _candidate_pairs(df, (), max_edits=1, gap=1, crowd=crowd)
    is_single_edit = (
        levenshtein("a.text", "b.text", 1) == 1
    ) | is_adjacent_transposition(col("a.text"), col("b.text"))
    return _deduplicate_pairs(
        with_columns_evaluated_once(candidates, {"is_slip": is_single_edit})
        .filter("is_slip")
        .drop("is_slip")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    in_order = col("a.text") < col("b.text")
    a, b = col("a"), col("b")
    return pairs.withColumns(
        {"a": when(in_order, a).otherwise(b), "b": when(in_order, b).otherwise(a)}
    ).distinct()


def _candidate_pairs(
    df: DataFrame, blocking_keys: Sequence[str], max_edits: int, gap: int, crowd: int
) -> DataFrame:
    """Return pairs that share a bucket and have nearly identical character fingerprints.

    Each string is indexed by its length, and probes for strings of equal or shorter length.
    """
    roles = [(False, 0)] + [(True, length_diff) for length_diff in range(max_edits + 1)]
    indexed_length = length("rest") - col("surplus")
    char_fingerprint = fingerprint(array_remove(split("text", ""), ""))["bits"]
    entries = (
        df.select(
            struct(*df.columns).alias("item"),
            char_fingerprint.alias("letters"),
            col("text").alias("rest"),
        )
        .selectExpr("*", _rows_generator_sql(roles, "is_probe, surplus"))
        .withColumn(
            "bucket",
            xxhash64(
                indexed_length, *(col("item")[column] for column in blocking_keys)
            ),
        )
    )
    can_split = indexed_length >= (max_edits + 1) * (gap + 1)
    must_split = (col("smaller_side") > crowd) & can_split

    leaf_buckets = []
    while True:
        entries = as_table(_filter_shared_buckets(entries))
        leaf_buckets.append(entries.filter(~must_split))
        if entries.filter(must_split).isEmpty():
            break
        entries = _split_buckets(entries.filter(must_split), max_edits, gap)

    buckets = union_all(leaf_buckets)
    index_df = buckets.filter("NOT is_probe").selectExpr(
        "bucket", "item AS a", "letters AS a_letters"
    )
    probe_df = buckets.filter("is_probe").selectExpr(
        "bucket", "surplus", "item AS b", "letters AS b_letters"
    )
    # An edit flips at most two fingerprint bits. This prunes most pairs far more cheaply than a full comparison.
    candidate_filter = f"bit_count(a_letters ^ b_letters) <= {2 * max_edits} AND (surplus > 0 OR a.text < b.text)"
    return index_df.join(probe_df, "bucket").filter(candidate_filter).select("a", "b")


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets that can produce a pair, adding the row count of each bucket's ``smaller_side``."""
    probe_count = count_if("is_probe")
    index_count = count_if(~col("is_probe"))
    bucket_counts = entries.groupBy("bucket").agg(
        least(probe_count, index_count).alias("smaller_side"),
        probe_count.alias("probes"),
    )
    # An indexed string always probes its own bucket, so a pair requires at least two probes.
    return lookup_join(
        entries,
        bucket_counts.filter("smaller_side > 0 AND probes > 1").drop("probes"),
        ["bucket"],
        "inner",
    )


def _split_buckets(entries: DataFrame, max_edits: int, gap: int) -> DataFrame:
    """Assign each entry to its segment buckets, removing the corresponding segment from ``rest``.

    Segment i only needs probing at offsets reachable with i edits before it and the remaining edits after it.
    """
    segment_shifts = [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    start = f"segment * (length(rest) - surplus) div {max_edits + 1}"
    end = f"(segment + 1) * (length(rest) - surplus) div {max_edits + 1} - if(segment < {max_edits}, {gap}, 0)"
    return (
        entries.selectExpr("*", _rows_generator_sql(segment_shifts, "segment, shift"))
        .filter(
            f"if(is_probe, abs(surplus - shift) <= {max_edits} - segment, shift = 0)"
        )
        .selectExpr(
            "*", f"int({start} + shift) AS cut_from", f"int({end} + shift) AS cut_to"
        )
        .selectExpr(
            "item",
            "letters",
            "left(rest, cut_from) || substr(rest, cut_to + 1) AS rest",
            "is_probe",
            "surplus",
            "xxhash64(bucket, segment, substr(rest, cut_from + 1, cut_to - cut_from)) AS bucket",
        )
    )


def _rows_generator_sql(values: Sequence[tuple], column_names: str) -> str:
    """Build a SQL generator expression that emits the given rows."""
    return f"inline(array({', '.join(map(str, values))})) AS ({column_names})"
