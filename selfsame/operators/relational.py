"""Skew-resistant joins and aggregations."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    named_struct,
    negative,
    pmod,
    struct,
    when,
    xxhash64,
)

# Ids that differ only in this many low bits are shuffled to the same partition in join_on_dense_id.
_RUN_BITS = 6


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Use this join when ``df`` may have skewed keys. Adaptive query execution (AQE) splits a skewed partition
    only if both sides come straight from a shuffle and nothing downstream reuses it. A plain join with an
    aggregate reuses the aggregate's partitioning, leaving the hot key in one task, whereas a null-safe join
    always has its own shuffles. There is no broadcast hint: Spark broadcasts ``lookup_df`` when its runtime
    size allows.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join_where(
    df: DataFrame, can_match: Column, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``lookup_join``, but rows where ``can_match`` is false bypass the shuffle.

    ``can_match`` must never be null, and ``df`` should be materialised.
    """
    return union_all(
        [lookup_join(df.filter(can_match), lookup_df, keys), df.filter(~can_match)]
    )


def join_on_dense_id(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys``, where the last key is an id assigned in sort order.

    Ranges of consecutive ids are shuffled together so that similar adjacent rows still compress well. Each row is
    compared with the ``lookup_df`` rows in its range. The merge hint prevents a broadcast, as the size of sorted
    tables is underestimated.
    """
    aliases = {key: f"_joined_{key}" for key in keys}
    *other_keys, (id_col, id_alias) = aliases.items()
    same_id_range = (
        f"shiftright(`{id_col}`, {_RUN_BITS}) = shiftright(`{id_alias}`, {_RUN_BITS})"
    )
    # Compare ids with XOR, because an equality would make them part of the shuffle key.
    conditions = [
        same_id_range,
        *(f"`{key}` = `{alias}`" for key, alias in other_keys),
        f"(`{id_col}` ^ `{id_alias}`) = 0",
    ]
    renamed_df = lookup_df.withColumnsRenamed(aliases).hint("merge")
    return df.join(renamed_df, expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_col: str = "row_count"
) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each group's row count. Uses a join because a window would send each whole group to one task."""
    return lookup_join(df, count_by(df, keys, output_col), keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group in the total order ``order_by``, with their 1-based rank as ``turn``.

    For small ``n``, Spark applies the limit within each task before the shuffle. For larger ``n``, a preliminary
    ranking over salted subgroups does the same, so that no task processes a whole group.
    """

    def rank_and_limit(input_df: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return input_df.withColumn("turn", row_number).filter(col("turn") <= n)

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            pmod(
                xxhash64(*df.columns),
                lit(int(conf.get("spark.sql.shuffle.partitions"))),
            ),
        )
    return rank_and_limit(df)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key, treating null keys as equal.

    In batch mode the greatest row is kept, which prefers non-null values and is deterministic across task
    retries. In streaming mode the first row to arrive is kept. Both modes reduce duplicates before the shuffle.
    """
    if df.isStreaming:
        return drop_duplicates_within_batches(df).dropDuplicates(list(keys))
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(struct(*value_cols)).alias("survivor")
    )
    return deduplicated_df.selectExpr(
        *(column if column in keys else f"survivor.{column}" for column in df.columns)
    )


def drop_duplicates_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch. In a stream or sort, Spark would shuffle them all to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def max_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by the smallest value."""
    entry = named_struct(lit("rank"), negative(weight), lit("value"), value)
    return F.min(when(isnotnull(value), entry))["value"]
