"""Maintenance of the exclusion list of non-identifying email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from selfsame.functions.emails import standard_email
from selfsame.functions.text import empty_to_null, is_present, lower_trim
from selfsame.model import LINEAGE_KEY, MAX_SURNAMES
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import count_by, lookup_join
from selfsame.operators.standardise import (
    drop_excluded_emails,
    normalise_exclusions,
    filter_usable_emails,
    with_email_parts,
)
from selfsame.sources.feeds import read_feeds
from selfsame.sources.warehouse import open_warehouse

EXCLUDED_CONTACTS = "excluded_contacts"


def exclusion_list_hits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the contacts that each exclusion list entry removes, and those it misses due to stray punctuation.

    The excluded contact rows are written to ``excluded_contacts``.
    """
    feeds = read_feeds(spark, source)
    join_key = ["email_address"]
    exclusions = normalise_exclusions(feeds.exclusions, "email_address")

    matched = lookup_join(
        feeds.contacts.withColumn("email_address", lower_trim("email_id")),
        exclusions,
        join_key,
        "left_semi",
    )
    excluded = open_warehouse(spark, target).overwrite(EXCLUDED_CONTACTS, matched)
    usable = with_email_parts(filter_usable_emails(feeds.contacts, feeds.exclusions))
    missed = lookup_join(
        usable.withColumn("email_address", standard_email()),
        exclusions,
        join_key,
        "left_semi",
    )

    def count_contacts(df: DataFrame, count_col: str) -> DataFrame:
        return count_by(
            df.select(*join_key, *LINEAGE_KEY, lower_trim("email_id")).distinct(),
            join_key,
            count_col,
        )

    return (
        count_by(exclusions, join_key, "list_rows")
        .join(count_contacts(excluded, "excluded_contacts"), join_key, "left")
        .join(count_contacts(missed, "escaped_contacts"), join_key, "left")
        .fillna(0)
    )


def exclusion_candidates(
    spark: SparkSession, source: str, max_surnames: int = MAX_SURNAMES
) -> DataFrame:
    """Find emails that are shared by more than ``max_surnames`` surnames and are not yet on the exclusion list."""
    feeds = read_feeds(spark, source)
    email_stats = (
        reconcile_feeds(feeds)
        .filter(is_present("email_id"))
        .groupBy("std_email_id")
        .agg(
            count_distinct(empty_to_null("std_lname")).alias("surname_count"),
            count_distinct("std_post_code").alias("post_code_count"),
            count("*").alias("row_count"),
        )
    )
    return drop_excluded_emails(
        email_stats.filter(col("surname_count") > max_surnames),
        "std_email_id",
        feeds.exclusions,
    )
