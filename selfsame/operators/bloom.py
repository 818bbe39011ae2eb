"""Bloom filter stored as a table, so it can be built and probed in parallel at any scale.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each value sets one bit per word in a single row.
At 16 bits per value, the false positive rate is about 0.1%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from selfsame.functions.logic import all_of, is_true
from selfsame.functions.similarity import bit_at
from selfsame.operators.relational import lookup_join

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
VALUES_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a column. Duplicates set the same bits, so there is no need to deduplicate first."""
    (n_distinct,) = df.agg(approx_count_distinct(column)).first()
    n_blocks = n_distinct // VALUES_PER_BLOCK + 1
    return (
        df.groupBy(_block_index(column, n_blocks))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()))
        .withColumn("blocks", lit(n_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, column: str, stored_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the value is definitely not in the filter, true if it might be."""
    first_row = stored_filter.select("blocks").first()
    indexed_df = df.select(
        "*", _block_index(column, first_row.blocks if first_row else 1)
    )
    all_set = all_of(
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
    )
    return lookup_join(indexed_df, stored_filter, ["block"]).select(
        *df.columns, is_true(all_set).alias(output_col)
    )


def _block_index(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), column), lit(n_blocks)).alias("block")


def _bit_masks(column: str) -> dict[str, Column]:
    value_hash = xxhash64(lit("bits"), column)
    return {
        word: bit_at(shiftright(value_hash, 6 * i))
        for i, word in enumerate(WORD_COLUMNS)
    }
