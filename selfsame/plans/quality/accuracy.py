"""Accuracy of the daily run's customer matching, measured against data steward reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, to_json

from selfsame.model import IDENTITY_COLUMNS, LINEAGE_KEY
from selfsame.operators.reconcile import reconcile
from selfsame.operators.relational import count_by, union_all
from selfsame.operators.reviews import REVIEW_KEYS
from selfsame.operators.standardise import (
    match_emails,
    match_locations,
    match_names,
    match_names_by_sound,
)
from selfsame.plans.matching.customers import PHONETIC_IDENTITY
from selfsame.sources.feeds import Feeds, read_feeds
from selfsame.sources.schemas import REVIEWED_PAIRS
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table

# Maps each match method to its name-matching function and identity columns.
MATCH_METHODS = {
    "exact": (match_names, IDENTITY_COLUMNS),
    "phonetic": (match_names_by_sound, PHONETIC_IDENTITY),
}


def customer_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision and recall of exact and phonetic matching on the labelled review pairs.

    A method matches two records if they share a customer; a record without a customer matches nothing.
    These metrics are the baseline for evaluating fuzzier matching methods.
    """
    labelled_pairs = read_table(spark, source, REVIEWED_PAIRS).filter(
        "is_match IS NOT NULL"
    )
    reviewed_keys = union_all(
        labelled_pairs.select(*key).toDF(*LINEAGE_KEY) for key in REVIEW_KEYS.values()
    )
    customers = materialise(
        _get_identities_by_method(read_feeds(spark, source).of_records(reviewed_keys))
    )
    matched_pairs = (
        labelled_pairs.join(
            customers.toDF(*REVIEW_KEYS["a"], "method", "identity"), REVIEW_KEYS["a"]
        )
        .join(
            customers.toDF(*REVIEW_KEYS["b"], "method", "identity"),
            [*REVIEW_KEYS["b"], "method", "identity"],
        )
        .select("review_id", "method", "is_match")
        .distinct()
    )
    totals = count_by(labelled_pairs, ["is_match"], "reviews").withColumn(
        "method", explode(lit(list(MATCH_METHODS)))
    )
    return (
        totals.join(
            count_by(matched_pairs, ["method", "is_match"], "joins"),
            ["method", "is_match"],
            "left",
        )
        .fillna({"joins": 0})
        .groupBy("method")
        .agg(
            expr("sum(if(is_match, joins, 0)) AS true_joins"),
            expr("sum(if(is_match, 0, joins)) AS false_joins"),
            expr("sum(if(is_match, reviews - joins, 0)) AS missed"),
        )
        .withColumn(
            "pair_precision", expr("try_divide(true_joins, true_joins + false_joins)")
        )
        .withColumn("pair_recall", expr("try_divide(true_joins, true_joins + missed)"))
    )


def _get_identities_by_method(feeds: Feeds) -> DataFrame:
    """Return each record's distinct identities per ``method``, encoded as JSON to preserve field boundaries."""
    addresses = match_locations(feeds.locations)
    emails = match_emails(feeds.contacts, feeds.exclusions)
    return union_all(
        reconcile(match_fn(feeds.accounts, addresses), emails).select(
            *LINEAGE_KEY,
            lit(method).alias("method"),
            to_json(array(*identity_cols)).alias("identity")
        )
        for method, (match_fn, identity_cols) in MATCH_METHODS.items()
    ).distinct()
