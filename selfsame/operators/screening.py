"""Bloom filter joins for lookup tables that match few rows but grow with the input and so cannot be broadcast.

A fixed-size Bloom filter excludes rows that cannot match, so only candidates are shuffled for the exact join.
The false positive rate rises beyond roughly a hundred million keys, but there are never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from selfsame.functions.similarity import bit_at
from selfsame.operators.relational import lookup_join, union_all

# Number of 64-bit words in the Bloom filter, which is also the maximum number of rows broadcast.
_FILTER_WORDS = 1 << 21


def flag_candidates(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's keys are definitely not in ``lookup_df`` (null-safe)."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    # Cast the keys, because equal values only have equal hashes if their types match.
    lookup_keys = lookup_df.select(
        *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_at(key_hash)).alias("_bits")
    )
    joined_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined_df.withColumn(
        flag_col, bit_at(key_hash).bitwiseAND(zeroifnull("_bits")) != 0
    ).drop("_word", "_bits")


def filter_candidates(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``lookup_df``, plus any Bloom filter false positives."""
    return (
        flag_candidates(rows, lookup_df, keys, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def prefiltered_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but shuffles only candidate rows. Materialise both inputs, as they may be read twice."""
    joined_df = lookup_join(
        filter_candidates(rows, lookup_df, keys), lookup_df, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    unmatched_df = (
        flag_candidates(rows, lookup_df, keys, "_candidate")
        .filter("NOT _candidate")
        .drop("_candidate")
    )
    return union_all([joined_df, unmatched_df])
