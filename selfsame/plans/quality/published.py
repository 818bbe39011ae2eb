"""Integrity checks and manual review sampling for the published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from selfsame.functions.logic import all_of
from selfsame.model import IDENTITY_COLUMNS, PUBLISHED_KEY
from selfsame.operators.relational import count_by, top_n_per_group, union_all
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.warehouse import read_table

INTEGRITY_CHECKS = (
    "orphan_details",
    "unused_customers",
    "repeated_identities",
    "id_gaps",
)


def published_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check each date for orphan details, customers without details, duplicate identities and ID gaps."""
    customers = read_table(spark, source, PUBLISHED_CUSTOMERS)
    details = read_table(spark, source, PUBLISHED_DETAILS)
    # Emit a successor marker at each customer's previous ID to detect gaps without sorting each date's rows.
    previous_id = try_subtract("customer_id", lit(1)).alias("customer_id")
    id_references = union_all(
        [
            customers.select(*PUBLISHED_KEY, lit(1).alias("customers")),
            customers.select("record_date", previous_id, lit(1).alias("successors")),
            details.select(*PUBLISHED_KEY, lit(1).alias("details")),
        ]
    )
    counts_by_id = id_references.groupBy(*PUBLISHED_KEY).agg(
        *(
            count(column).alias(column)
            for column in ("customers", "successors", "details")
        )
    )
    is_customer = col("customers") > 0
    id_range_count = count_if(is_customer & (col("successors") == 0))
    daily_stats = counts_by_id.groupBy("record_date").agg(
        F.sum("customers").alias("customer_rows"),
        F.sum("details").alias("detail_rows"),
        F.sum(when(is_customer, 0).otherwise(col("details"))).alias("orphan_details"),
        count_if(is_customer & (col("details") == 0)).alias("unused_customers"),
        greatest(id_range_count - 1, lit(0)).alias("id_gaps"),
    )
    identity_counts = count_by(
        customers.select("record_date", *IDENTITY_COLUMNS).distinct(),
        ["record_date"],
        "identities",
    )
    return (
        daily_stats.join(identity_counts, "record_date", "left")
        .withColumn(
            "repeated_identities", col("customer_rows") - zeroifnull("identities")
        )
        .select("record_date", "customer_rows", "detail_rows", *INTEGRITY_CHECKS)
        .withColumn("is_sound", all_of(col(check) == 0 for check in INTEGRITY_CHECKS))
    )


def review_sample(
    spark: SparkSession, source: str, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of customers for steward review, stratified by date and detail count.

    Rows are ranked by a seeded hash of the customer key, so the sample is independent of input order and partitioning.
    """
    customers = count_by(
        read_table(spark, source, PUBLISHED_DETAILS), PUBLISHED_KEY, "detail_rows"
    )
    size = col("detail_rows")
    banded = customers.withColumn(
        "size_band", when(size == 1, "single").when(size <= 4, "few").otherwise("many")
    )
    stratum_cols = ["record_date", "size_band"]
    sample_order = [xxhash64(lit(seed), *PUBLISHED_KEY), "customer_id"]
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        top_n_per_group(banded, stratum_cols, sample_order, per_stratum)
        .withColumnRenamed("turn", "draw_no")
        .join(count_by(banded, stratum_cols, "stratum_size"), stratum_cols)
        .select(
            *stratum_cols,
            "draw_no",
            "customer_id",
            "detail_rows",
            "stratum_size",
            weight.alias("weight")
        )
    )
