"""Detect changes between published snapshots. Each run reassigns customer ids, so they cannot be compared."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    row_number,
    when,
)

from selfsame.model import IDENTITY_COLUMNS, SOURCE_LINE_KEY
from selfsame.operators.dates import date_at, date_index, distinct_dates
from selfsame.operators.relational import count_by, lookup_join
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import open_warehouse, read_table

IDENTITY_HISTORY = "identity_history"


def snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return a change feed of the identities added and removed between consecutive published dates."""
    customers = read_table(spark, source, PUBLISHED_CUSTOMERS)
    dates = distinct_dates(customers)
    # Comparison n diffs snapshot n against snapshot n - 1, so each row is used in up to two comparisons.
    snapshot = col("snapshot")
    comparison = col("comparison")
    compared_identities = (
        customers.withColumn("snapshot", date_index(dates))
        .withColumn("comparison", explode(array(snapshot, snapshot + 1)))
        .filter(comparison.between(1, len(dates) - 1))
        .groupBy(*IDENTITY_COLUMNS, comparison)
        .agg(
            F.min(when(snapshot < comparison, col("customer_id"))).alias("old_id"),
            F.min(when(snapshot == comparison, col("customer_id"))).alias("new_id"),
        )
    )
    return compared_identities.filter(isnull("old_id") | isnull("new_id")).select(
        date_at(dates, comparison).alias("record_date"),
        date_at(dates, comparison - 1).alias("previous_date"),
        when(isnull("old_id"), "added").otherwise("removed").alias("change_type"),
        coalesce("old_id", "new_id").alias("customer_id"),
        *IDENTITY_COLUMNS,
    )


def identity_validity_periods(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``identity_history``, with one row per identity and range of consecutive snapshots that contain it."""
    customers = read_table(spark, source, PUBLISHED_CUSTOMERS)
    dates = distinct_dates(customers)
    identity_snapshots = customers.select(
        *IDENTITY_COLUMNS, date_index(dates).alias("snapshot")
    ).distinct()
    # Gaps-and-islands grouping. Each window partition has at most one row per run date.
    island_id = col("snapshot") - row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy("snapshot")
    )
    valid_to = date_at(dates, F.max("snapshot") + 1)
    periods = (
        identity_snapshots.withColumn("stretch", island_id)
        .groupBy(*IDENTITY_COLUMNS, "stretch")
        .agg(
            date_at(dates, F.min("snapshot")).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            count("*").alias("snapshot_count"),
        )
    )
    return open_warehouse(spark, target).overwrite(
        IDENTITY_HISTORY, periods.drop("stretch")
    )


def customer_id_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Map each run's ids to those of the next through their shared source lines, showing splits and merges."""
    details = read_table(spark, source, PUBLISHED_DETAILS)
    dates = distinct_dates(details)
    snapshot = col("snapshot")
    source_lines = materialise(
        details.select(
            date_index(dates).alias("snapshot"), *SOURCE_LINE_KEY, "customer_id"
        )
        .dropna()
        .distinct()
    )
    previous_lines = source_lines.withColumn(
        "snapshot", snapshot + 1
    ).withColumnRenamed("customer_id", "old_id")
    shared_lines = previous_lines.join(
        source_lines.withColumnRenamed("customer_id", "new_id"),
        ["snapshot", *SOURCE_LINE_KEY],
    )
    links = materialise(
        count_by(shared_lines, ["snapshot", "old_id", "new_id"], "shared_lines")
    )

    flagged = links
    for id_col, flag_col in (("old_id", "splits"), ("new_id", "merges")):
        multi_match_ids = count_by(links, ["snapshot", id_col], flag_col).filter(
            col(flag_col) > 1
        )
        flagged = lookup_join(flagged, multi_match_ids, ["snapshot", id_col])
    is_split = isnotnull("splits")
    is_merge = isnotnull("merges")
    relation = (
        when(is_split & is_merge, "many_to_many")
        .when(is_split, "split")
        .when(is_merge, "merge")
    )
    return flagged.select(
        date_at(dates, snapshot).alias("record_date"),
        date_at(dates, snapshot - 1).alias("previous_date"),
        "old_id",
        "new_id",
        "shared_lines",
        relation.otherwise("one_to_one").alias("relation"),
    )
