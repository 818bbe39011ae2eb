"""Fuzzy matching of near-duplicate names, addresses and customers that exact matching misses."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    greatest,
    least,
    sort_array,
    struct,
)

from selfsame.functions.logic import all_present
from selfsame.functions.similarity import words
from selfsame.functions.text import is_present
from selfsame.model import IDENTITY_COLUMNS, PUBLISHED_KEY, STD_ADDRESS
from selfsame.operators.ordering import sorted_neighbour_pairs
from selfsame.operators.relational import count_by
from selfsame.operators.similarity.edits import find_pairs_within_edit_distance
from selfsame.operators.similarity.jaccard import find_similar_sets
from selfsame.operators.similarity.minhash import find_similar_rows
from selfsame.operators.standardise import (
    filter_usable_locations,
    with_standard_address,
)
from selfsame.plans.matching.stages import name_exact_match
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, RAW_LOCATION
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table

COMPARED_FIELDS = ("title", "fname", "mnames", "addr_lines", "post_code", "email_id")


def similar_name_pairs(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Find all pairs of full names in the same postcode within ``max_edits`` edits, with each name's row count."""
    people = name_exact_match(spark, source).filter(
        all_present("upr_fname", "upr_lname")
    )
    full_name = concat_ws(" ", "upr_fname", "upr_lname").alias("text")
    name_counts = materialise(count_by(people, ["std_post_code", full_name], "rows"))
    return find_pairs_within_edit_distance(
        name_counts, max_edits, ["std_post_code"]
    ).selectExpr(
        "a.std_post_code",
        "a.text AS name_a",
        "b.text AS name_b",
        "distance",
        "a.rows AS rows_a",
        "b.rows AS rows_b",
    )


def similar_address_pairs(
    spark: SparkSession, source: str, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find all similar address pairs by word-level Jaccard similarity, blocking on postcode and address numbers."""
    addresses = (
        with_standard_address(
            filter_usable_locations(read_table(spark, source, RAW_LOCATION))
        )
        .select(*STD_ADDRESS)
        .distinct()
        .filter(col("std_addr_lines").rlike("[0-9]"))
        .withColumn("words", words("std_addr_lines"))
        .withColumn(
            "numbers", sort_array(F.filter("words", lambda word: word.rlike("[0-9]")))
        )
    )
    return find_similar_sets(
        addresses, "words", ["std_post_code", "numbers"], threshold
    ).select(
        "a.std_post_code",
        least("a.std_addr_lines", "b.std_addr_lines").alias("address_a"),
        greatest("a.std_addr_lines", "b.std_addr_lines").alias("address_b"),
        "similarity",
    )


def approx_similar_customers(
    spark: SparkSession, source: str, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find published customers with similar names and addresses using MinHash; no field has to match exactly.

    There are no false positives, but a few percent of the pairs right at the threshold may be missed.
    """
    customers = (
        read_table(spark, source, PUBLISHED_CUSTOMERS)
        .filter(all_present("std_fname", "std_lname", *STD_ADDRESS))
        .select(
            concat_ws(" ", "std_fname", "std_lname").alias("name"),
            concat_ws(" ", "std_addr_lines", "std_post_code").alias("place"),
        )
        .distinct()
    )
    pair_structs = [struct(f"{side}.name", f"{side}.place") for side in "ab"]
    first = least(*pair_structs)
    second = greatest(*pair_structs)
    return find_similar_rows(customers, {"name": 4, "place": 2}, threshold).select(
        first["name"].alias("name_a"),
        first["place"].alias("place_a"),
        second["name"].alias("name_b"),
        second["place"].alias("place_b"),
        "name_similarity",
        "place_similarity",
    )


def sorted_neighbourhood_pairs(
    spark: SparkSession, source: str, window: int = 4
) -> DataFrame:
    """Generate candidate pairs with agreement flags from a sliding window over published customers sorted by name."""
    columns = [*PUBLISHED_KEY, *IDENTITY_COLUMNS]
    customers = (
        read_table(spark, source, PUBLISHED_CUSTOMERS)
        .filter(is_present("std_lname"))
        .select(*columns)
    )
    sort_keys = [
        "record_date",
        "std_lname",
        "std_fname",
        "std_post_code",
        "customer_id",
    ]
    agreements = [
        expr(
            f"(a.std_{field} = b.std_{field} AND a.std_{field} != '') IS TRUE AS same_{field}"
        )
        for field in COMPARED_FIELDS
    ]
    return (
        sorted_neighbour_pairs(customers, sort_keys, columns, reach=window - 1)
        .filter("a.record_date = b.record_date")
        .select(
            "a.record_date",
            col("a.customer_id").alias("id_a"),
            col("b.customer_id").alias("id_b"),
            "gap",
            *agreements,
        )
    )
