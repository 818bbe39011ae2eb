"""Typo detection and canonical spellings for surnames and email domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length

from selfsame.functions.logic import all_present, is_true
from selfsame.functions.phonetic import match_rating, match_rating_code, minimum_rating
from selfsame.functions.text import is_not_blank, is_present, upper_trim
from selfsame.operators.graph.leaders import find_followers
from selfsame.operators.relational import count_by, max_by_weight, lookup_join
from selfsame.operators.similarity.edits import (
    find_single_edit_pairs,
    find_pairs_within_edit_distance,
)
from selfsame.plans.matching.stages import email_match
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, RAW_ACCOUNT
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table


def match_rating_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Phonetically compare an email's surnames with its most frequent one, to tell typos from different people."""
    email_key = ["std_email_id"]
    customers = read_table(spark, source, PUBLISHED_CUSTOMERS).filter(
        all_present("std_email_id", "std_lname")
    )
    surname_counts = materialise(count_by(customers, [*email_key, "std_lname"]))
    top_surnames = (
        surname_counts.groupBy(*email_key)
        .agg(
            max_by_weight("std_lname", "row_count").alias("lead_name"),
            count("*").alias("surnames"),
        )
        .filter("surnames > 1")
    )
    code = col("code")
    lead_code = col("lead_code")
    return (
        lookup_join(surname_counts, top_surnames, email_key, "inner")
        .filter("std_lname != lead_name")
        .select(*email_key, "std_lname", "lead_name")
        .withColumns(
            {
                "code": match_rating_code("std_lname"),
                "lead_code": match_rating_code("lead_name"),
            }
        )
        .withColumn("rating", match_rating(code, lead_code))
        .withColumn(
            "sounds_alike", is_true(col("rating") >= minimum_rating(code, lead_code))
        )
    )


def email_domain_typos(spark: SparkSession, source: str, factor: int = 20) -> DataFrame:
    """Suggest a correction for each domain one edit away from a domain with at least ``factor`` times its rows."""
    emails = email_match(spark, source).filter(is_present("std_email_domain"))
    domain_counts = materialise(
        count_by(emails, [col("std_email_domain").alias("text")], "rows")
    )
    return (
        find_single_edit_pairs(domain_counts)
        .selectExpr("stack(2, a, b, b, a) AS (rare, usual)")
        .filter(col("usual.rows") >= col("rare.rows") * factor)
        .groupBy(
            col("rare.text").alias("std_email_domain"),
            col("rare.rows").alias("row_count"),
        )
        .agg(
            max_by_weight("usual.text", "usual.rows").alias("suggested_domain"),
            F.max("usual.rows").alias("suggested_rows"),
        )
    )


def canonical_surnames(
    spark: SparkSession, source: str, min_length: int = 5
) -> DataFrame:
    """Map each surname to the most frequent cluster leader within one edit, or to itself if it is a leader.

    A surname is a leader unless a more frequent leader is within one edit. Matches are not transitive, so a
    chain of small edits never merges unrelated names. Surnames shorter than ``min_length`` map to themselves.
    """
    accounts = read_table(spark, source, RAW_ACCOUNT).filter(is_not_blank("last_name"))
    surname_counts = materialise(
        count_by(accounts, [upper_trim("last_name").alias("text")])
    )
    # Break ties in favour of the text that sorts first, which is always side a.
    edges = materialise(
        find_pairs_within_edit_distance(
            surname_counts.filter(length("text") >= min_length), max_edits=1
        ).selectExpr(
            "if(a.row_count >= b.row_count, a.text, b.text) AS senior",
            "if(a.row_count >= b.row_count, b.text, a.text) AS junior",
            "greatest(a.row_count, b.row_count) AS senior_rows",
        )
    )
    leaders = (
        lookup_join(
            edges, find_followers(edges).toDF("senior"), ["senior"], "left_anti"
        )
        .groupBy(col("junior").alias("text"))
        .agg(max_by_weight("senior", "senior_rows").alias("leader"))
    )
    mapping = materialise(
        surname_counts.join(leaders, "text", "left").select(
            col("text").alias("surname"),
            "row_count",
            coalesce("leader", "text").alias("canonical"),
        )
    )
    return lookup_join(
        mapping,
        mapping.groupBy("canonical").agg(F.sum("row_count").alias("group_rows")),
        ["canonical"],
    )
