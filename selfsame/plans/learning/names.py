"""Detect swapped names and learn first name variants from the account data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    struct,
)

from selfsame.functions.logic import exact_product
from selfsame.functions.text import is_not_blank, upper_trim
from selfsame.operators.relational import count_by, lookup_join
from selfsame.sources.schemas import RAW_ACCOUNT
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table

NAME = ["first_name", "last_name"]


def swapped_name_detection(
    spark: SparkSession, source: str, min_odds: int = 10
) -> DataFrame:
    """Find names that are at least ``min_odds`` times more likely with the first and last name swapped.

    A word's frequency in each position is the number of distinct names that have it there, with add-one smoothing.
    """
    names = materialise(count_by(_read_account_names(spark, source), NAME))
    position_counts = materialise(
        names.selectExpr(
            "stack(2, first_name, true, last_name, false) AS (word, is_first)"
        )
        .groupBy("word")
        .agg(
            struct(
                (count_if("is_first") + 1).alias("first"),
                (count_if(~col("is_first")) + 1).alias("last"),
            )
        )
        .toDF("word", "usage")
    )
    for column in NAME:
        names = lookup_join(
            names, position_counts.toDF(column, f"{column}_as"), [column]
        )
    swapped_score = exact_product(col("first_name_as.last"), col("last_name_as.first"))
    original_score = exact_product(col("first_name_as.first"), col("last_name_as.last"))
    odds = swapped_score.cast("double") / original_score.cast("double")
    return names.filter(swapped_score >= original_score * min_odds).select(
        *NAME, odds.alias("swap_odds"), "row_count"
    )


def first_name_variants(
    spark: SparkSession,
    source: str,
    min_support: int = 3,
    min_confidence: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Learn nicknames and alternative spellings from users that appear with exactly two first names.

    A user is a login and surname pair. Those with more than two first names are treated as shared and excluded.
    """
    users = (
        _read_account_names(spark, source)
        .filter(isnotnull("user_id"))
        .distinct()
        .groupBy("user_id", "last_name")
        .agg(
            F.min("first_name").alias("a"),
            F.max("first_name").alias("b"),
            count("*").alias("names"),
        )
        .filter("names <= 2")
    )
    pair_counts = materialise(count_by(users, ["a", "b"], "support"))
    name_counts = (
        pair_counts.select(
            explode(array_distinct(array("a", "b"))).alias("name"), "support"
        )
        .groupBy("name")
        .sum("support")
    )
    pairs = pair_counts.filter("a != b")
    for side in "ab":
        pairs = lookup_join(pairs, name_counts.toDF(side, f"{side}_holders"), [side])

    support = col("support")
    variant_user_count = least("a_holders", "b_holders")
    meets_min_confidence = (
        support * min_confidence.denominator
        >= variant_user_count * min_confidence.numerator
    )
    return pairs.select(
        expr("if(a_holders >= b_holders, b, a) AS variant"),
        expr("if(a_holders >= b_holders, a, b) AS usual_name"),
        support,
        (support / variant_user_count).alias("confidence"),
        ((support >= min_support) & meets_min_confidence).alias("accepted"),
    )


def _read_account_names(spark: SparkSession, source: str) -> DataFrame:
    accounts = read_table(spark, source, RAW_ACCOUNT).filter(
        is_not_blank("first_name") & is_not_blank("last_name")
    )
    return accounts.select(
        "user_id", *(upper_trim(column).alias(column) for column in NAME)
    )
