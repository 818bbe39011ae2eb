"""Partitioning and bucketing helpers for steps whose cost Spark cannot estimate from data size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, pmod, struct

# Number of hash buckets in a stored table. A list of bucket ids stays small regardless of the row count.
NUM_BUCKETS = 4096


def hash_bucket(*keys: str) -> Column:
    return pmod(F.hash(*keys), lit(NUM_BUCKETS)).alias("bucket")


def in_buckets_of(df: DataFrame) -> Column:
    """Build a predicate matching the ``bucket`` values in ``df`` that supports row group and page pruning."""
    buckets = [str(bucket) for (bucket,) in df.select("bucket").distinct().collect()]
    return expr(f"bucket IN ({', '.join(buckets)})") if buckets else lit(False)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by evenly distributed ``keys`` before expensive per-row work, preventing AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once, and only for the rows of ``df``.

    Spark would inline a plain column into each filter that uses it, and push that down ahead of cheaper predicates.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
