"""Weekly cohort retention by acquisition source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    lit,
    struct,
    weekday,
)

from selfsame.functions.digests import identity_digest
from selfsame.functions.logic import has_lineage, is_true
from selfsame.functions.times import utc_date
from selfsame.model import LINEAGE_KEY
from selfsame.operators.ordering import with_unique_id
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import lookup_join
from selfsame.plans.clusters.identity import cluster_customers
from selfsame.sources.feeds import read_feeds
from selfsame.sources.scratch import materialise

COHORT_KEY = ["cohort_week", "first_source"]

# The identity columns used for linking. The identity digest is sufficient for the rest.
_LINKING_COLUMNS = ["std_lname", "std_fname", "std_post_code", "std_email_id"]


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention and cross-source activity for cohorts defined by first week and first source.

    A person is a cluster of identities, as in ``identity_clusters``, and a visit is one of their records. Identities
    with a hub email and no name are excluded. Weeks begin on Monday, in UTC.
    """
    reconciled = materialise(
        reconcile_feeds(read_feeds(spark, source)).select(
            *LINEAGE_KEY, *_LINKING_COLUMNS, identity_digest()
        )
    )
    identities = with_unique_id(
        reconciled.select("identity_digest", *_LINKING_COLUMNS).distinct(),
        "customer_id",
    )
    undated = identities.withColumn("record_date", lit(None).cast("date"))
    members = cluster_customers(undated, keep=["identity_digest", "std_lname"])
    people = members.filter(isnotnull("std_lname") | ~is_true("is_hub")).select(
        "identity_digest", "component"
    )

    visit_date = utc_date("dl_file_timestamp")
    weekly_activity = (
        lookup_join(
            reconciled.filter(has_lineage()), people, ["identity_digest"], "inner"
        )
        .groupBy(
            "component",
            date_sub(visit_date, weekday(visit_date)).alias("active_week"),
            "dl_file_prefix",
        )
        .agg(F.min("dl_file_timestamp").alias("first_visit"))
    )
    # In both windows a partition has at most one row per week and source, regardless of visit or person counts.
    first_visit = F.min(struct("first_visit", "dl_file_prefix", "active_week")).over(
        Window.partitionBy("component")
    )
    cohort_activity = (
        weekly_activity.withColumns(
            {
                "cohort_week": first_visit["active_week"],
                "first_source": first_visit["dl_file_prefix"],
            }
        )
        .groupBy("component", *COHORT_KEY, "active_week")
        .agg(
            bool_or(col("dl_file_prefix") != col("first_source")).alias(
                "went_elsewhere"
            )
        )
        .groupBy(*COHORT_KEY, "active_week")
        .agg(
            count("*").alias("active_people"),
            count_if("went_elsewhere").alias("other_source_people"),
        )
    )
    # The whole cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy(*COHORT_KEY))
    count_cols = [
        cohort_size.alias("cohort_size"),
        "active_people",
        "other_source_people",
    ]
    return cohort_activity.select(
        *COHORT_KEY,
        "active_week",
        *count_cols,
        (col("active_people") / cohort_size).alias("retention")
    )
