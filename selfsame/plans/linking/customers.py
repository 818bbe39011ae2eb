"""Deterministic links between customers, and from customers to their source systems and phone numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from selfsame.functions.logic import all_present, any_of, has_lineage
from selfsame.functions.phones import standard_phone
from selfsame.functions.text import is_present
from selfsame.model import (
    REVERSED_IDENTITY_COLUMNS,
    IDENTITY_COLUMNS,
    LINEAGE_KEY,
    PHONES,
    PUBLISHED_KEY,
)
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import (
    count_by,
    max_by_weight,
    lookup_join,
    lookup_join_where,
    union_all,
)
from selfsame.operators.screening import flag_candidates
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table

NAME_ADDRESS_KEY = ["std_lname", "std_fname", "std_addr_lines", "std_post_code"]
NAME_EMAIL_KEY = ["std_lname", "std_fname", "std_email_id"]
EMAIL_KEY = ["std_email_id"]


def link_to_published_customers(spark: SparkSession, source: str) -> DataFrame:
    """Match today's identities to the latest published customers, using the first of four rules that applies.

    The rules are 1: full identity; 2: name and address; 3: name and email; 4: an email unique to one customer.
    Candidates are aggregated by join key first, so duplicate keys cause no fan-out. Each rule joins only the
    identities that are still unmatched, have all its key columns, and pass a prefilter on the published keys.
    """
    published = read_table(spark, source, PUBLISHED_CUSTOMERS)
    latest = published.filter(
        col("record_date") == published.agg(F.max("record_date")).first()[0]
    )
    unmatched = (
        reconcile_feeds(read_feeds(spark, source)).select(*IDENTITY_COLUMNS).distinct()
    )
    matched = []
    for rule_id, join_keys in enumerate(
        [REVERSED_IDENTITY_COLUMNS, NAME_ADDRESS_KEY, NAME_EMAIL_KEY, EMAIL_KEY],
        start=1,
    ):
        is_eligible = (
            lit(True)
            if join_keys == REVERSED_IDENTITY_COLUMNS
            else all_present(*join_keys)
        )
        candidates = (
            latest.filter(is_eligible)
            .groupBy(*join_keys, lit(rule_id).alias("match_rule_id"))
            .agg(
                F.min("customer_id").alias("customer_id"),
                count("*").alias("candidate_count"),
            )
        )
        if join_keys == EMAIL_KEY:
            candidates = candidates.filter("candidate_count = 1")
        flagged = flag_candidates(unmatched, latest, join_keys, "may_match")
        joined = materialise(
            lookup_join_where(
                flagged, is_eligible & col("may_match"), candidates, join_keys
            )
        )
        matched.append(joined.filter("match_rule_id IS NOT NULL").drop("may_match"))
        unmatched = joined.filter("match_rule_id IS NULL").select(*IDENTITY_COLUMNS)
    return union_all([*matched, unmatched]).fillna({"candidate_count": 0})


def attach_email_only_customers(spark: SparkSession, source: str) -> DataFrame:
    """Attach each email-only customer to the named customer with that email, if only one name uses it."""
    join_keys = ["record_date", "std_email_id"]
    customers = read_table(spark, source, PUBLISHED_CUSTOMERS).filter(
        is_present("std_email_id")
    )
    names_per_email = (
        customers.filter(isnotnull("std_lname"))
        .groupBy(*join_keys)
        .agg(
            count_distinct(struct("std_lname", "std_fname")).alias("name_count"),
            F.min("customer_id").alias("first_id"),
        )
    )
    name_count = zeroifnull("name_count")
    return lookup_join(
        customers.filter(isnull("std_lname")), names_per_email, join_keys
    ).select(
        *PUBLISHED_KEY,
        "std_email_id",
        name_count.alias("name_count"),
        when(name_count == 0, "unmatched")
        .when(name_count == 1, "attached")
        .otherwise("ambiguous")
        .alias("status"),
        when(name_count == 1, col("first_id")).alias("attached_to"),
    )


def customer_phones(spark: SparkSession, source: str) -> DataFrame:
    """Return each identity's latest valid mobile, daytime and evening numbers, with empty strings where missing."""
    feeds = read_feeds(spark, source)
    phone_numbers = (
        feeds.contacts.filter(
            has_lineage() & any_of(is_present(phone) for phone in PHONES)
        )
        .groupBy(*LINEAGE_KEY)
        .agg(*(F.min(standard_phone(phone)).alias(phone) for phone in PHONES))
    )
    recency = unix_micros("dl_file_timestamp")
    return (
        lookup_join(reconcile_feeds(feeds), phone_numbers.hint("merge"), LINEAGE_KEY)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*(max_by_weight(phone, recency).alias(phone) for phone in PHONES))
        .fillna("", PHONES)
    )


def source_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity for each pair of source systems.

    Each customer is reduced to the set of systems it appears in. There are only a few distinct sets, so the
    pair counts are derived from the customer count per set.
    """
    customer_sources = (
        reconcile_feeds(read_feeds(spark, source))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(array_sort(collect_set("dl_file_prefix")).alias("sources"))
    )
    source_set_counts = materialise(
        count_by(customer_sources, ["sources"], "customers")
    )
    overlap_counts = (
        source_set_counts.select(_explode_pairs(col("sources")), "customers")
        .groupBy(col("a").alias("source_a"), col("b").alias("source_b"))
        .agg(F.sum("customers").alias("shared_customers"))
    )
    source_pairs = (
        source_set_counts.select(explode("sources").alias("name"), "customers")
        .groupBy("name")
        .agg(F.sum("customers").alias("customers"))
        .agg(array_sort(collect_list(struct("name", "customers"))).alias("sources"))
        .select(_explode_pairs(col("sources")))
        .select("a.name", "b.name", "a.customers", "b.customers")
        .toDF("source_a", "source_b", "customers_a", "customers_b")
    )
    union_size = col("customers_a") + col("customers_b") - col("shared_customers")
    return (
        source_pairs.join(overlap_counts, ["source_a", "source_b"], "left")
        .fillna({"shared_customers": 0})
        .withColumn("jaccard", col("shared_customers") / union_size)
    )


def _explode_pairs(items: Column) -> Column:
    """Explode an array into one row per pair of elements ``a``, ``b``, where ``a`` precedes ``b``."""

    def pair_with_later_items(item: Column, index: Column) -> Column:
        later_items = F.slice(items, index + 2, size(items))
        return transform(
            later_items, lambda other: struct(item.alias("a"), other.alias("b"))
        )

    return inline(flatten(transform(items, pair_with_later_items)))
