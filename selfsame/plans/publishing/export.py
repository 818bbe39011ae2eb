"""Export the published customers to analysts in pseudonymised form, without names or addresses."""

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count_distinct, left, length, lit

from selfsame.functions.text import (
    ASCII_WHITE_SPACE,
    delete_characters,
    empty_to_null,
    is_present,
)
from selfsame.model import PUBLISHED_KEY
from selfsame.operators.relational import lookup_join, lookup_join_where, union_all
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS
from selfsame.sources.scratch import as_table, scratch_scope
from selfsame.sources.warehouse import open_warehouse, read_table

CUSTOMER_EXPORT = "customer_export"

# For demos only. Anyone can compute the tokens for this secret.
EXAMPLE_SECRET = "example-secret"

# Number of trailing postcode characters dropped at each generalisation level.
AREA_TRIM_LENGTHS = (0, 2, 3)


@scratch_scope()
def pseudonymised_customer_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    secret: str = EXAMPLE_SECRET,
    min_names: int = 10,
) -> DataFrame:
    """Write the published customers to ``customer_export`` with tokenised emails and generalised postcodes.

    Tokens are keyed with ``secret``, so they can be joined but not guessed. Each postcode is generalised until its
    area has at least ``min_names`` distinct names on that date; if even the coarsest has fewer, the area is null.
    """
    postcode = delete_characters("std_post_code", ASCII_WHITE_SPACE)
    customers = read_table(spark, source, PUBLISHED_CUSTOMERS).withColumn(
        "code", postcode
    )
    areas = _generalise_postcodes(customers.filter(is_present("code")), min_names)
    customers_with_area = lookup_join_where(
        customers, is_present("code"), areas, ["record_date", "code"]
    )
    token = _hmac_token(col("std_email_id"), secret).alias("email_token")
    export = customers_with_area.select(*PUBLISHED_KEY, token, "area", "area_level")
    return open_warehouse(spark, target).overwrite(CUSTOMER_EXPORT, export)


def _generalise_postcodes(customers: DataFrame, min_names: int) -> DataFrame:
    """Assign ``area`` and ``area_level`` per date and postcode. Assigned postcodes do not count towards wider areas."""
    unassigned = as_table(
        customers.select("record_date", "code", "std_lname", "std_fname").distinct()
    )
    assigned = []
    area_key = ["record_date", "area"]
    for level, trim_length in enumerate(AREA_TRIM_LENGTHS):
        candidates = unassigned.withColumn(
            "area", empty_to_null(left("code", length("code") - trim_length))
        )
        name_counts = (
            candidates.dropna()
            .groupBy(*area_key)
            .agg(count_distinct("std_lname", "std_fname").alias("names"))
        )
        eligible_areas = name_counts.filter(col("names") >= min_names).select(
            *area_key, lit(level).alias("area_level")
        )
        joined = as_table(lookup_join(candidates, eligible_areas, area_key))
        assigned.append(
            joined.filter("area_level IS NOT NULL").select(
                "code", *area_key, "area_level"
            )
        )
        unassigned = joined.filter("area_level IS NULL").drop("area", "area_level")
    return union_all(assigned).distinct()


def _hmac_token(column: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 of a string column, or null for null or empty values.

    Uses a UDF because built-in functions would need the key as a literal, exposing it in query plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @arrow_udf("string")
    def token(values: pa.Array) -> pa.Array:
        messages = values.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                hmac.digest(key, data, "sha256").hex() if data else None
                for data in messages
            ],
            pa.string(),
        )

    return token(column)
