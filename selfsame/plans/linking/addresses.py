"""Address parsing and postcode recovery, so formats, abbreviations and invalid postcodes don't split customers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    levenshtein,
    posexplode,
    zeroifnull,
)

from selfsame.functions.addresses import (
    is_usable_post_code,
    concat_address_lines,
    standardise_address,
    clean_post_code,
)
from selfsame.functions.logic import has_lineage
from selfsame.functions.text import is_present, remove_spaces
from selfsame.model import ADDRESS_LINES, LINEAGE_KEY
from selfsame.operators.premises import PREMISES, premises_key, split_at_street
from selfsame.operators.relational import count_by, max_by_weight, lookup_join
from selfsame.sources.schemas import RAW_LOCATION
from selfsame.sources.scratch import as_table, materialise
from selfsame.sources.warehouse import read_table


def address_component_parsing(spark: SparkSession, source: str) -> DataFrame:
    """Parse each record's distinct addresses into flat, house number, street, district, town and other components.

    ``address_key`` identifies the premises regardless of format, and is null without a street or postcode. Towns
    and street typos are inferred from the feed: the town is the place that most often appears as an address's only
    place, and a rare street is a typo if it is within a few edits of its postcode's most frequent street.
    """
    locations = read_table(spark, source, RAW_LOCATION).select(
        *LINEAGE_KEY, *ADDRESS_LINES, "addr_locality_code"
    )
    raw_lines = concat_address_lines(*ADDRESS_LINES).alias("orig_addr_lines")
    post_code = remove_spaces(clean_post_code("addr_locality_code")).alias("post_code")
    addresses = materialise(
        split_at_street(locations.distinct()).select(
            *LINEAGE_KEY, raw_lines, *PREMISES, "places", post_code, "note"
        )
    )
    town_index = col("town_index")
    corrected = lookup_join(
        addresses, _find_street_corrections(addresses), ["post_code", "street"]
    )
    corrected = corrected.withColumn("street", coalesce("usual_street", "street"))
    return lookup_join(corrected, _infer_town_indexes(addresses), ["places"]).select(
        *LINEAGE_KEY,
        "orig_addr_lines",
        *PREMISES,
        get("places", town_index - 1).alias("district"),
        get("places", town_index).alias("town"),
        get("places", town_index + 1).alias("county"),
        "post_code",
        "note",
        premises_key().alias("address_key"),
    )


def _find_street_corrections(
    addresses: DataFrame, max_edits: int = 2, factor: int = 4
) -> DataFrame:
    """Map misspellings to their postcode's most frequent street, if it has at least ``factor`` times their rows."""
    street_counts = count_by(
        addresses.dropna(subset=["post_code", "street"]), ["post_code", "street"]
    )
    top_streets = street_counts.groupBy("post_code").agg(
        max_by_weight("street", "row_count").alias("usual_street"),
        F.max("row_count").alias("usual_rows"),
    )
    is_rare = col("row_count") * factor <= col("usual_rows")
    is_near_match = levenshtein("street", "usual_street", max_edits) > 0
    typos = lookup_join(street_counts, top_streets, ["post_code"]).filter(
        is_rare & is_near_match
    )
    return as_table(typos.select("post_code", "street", "usual_street"))


def _infer_town_indexes(addresses: DataFrame) -> DataFrame:
    """For each ``places`` array, return the index of the place that most often appears alone, or else the first."""
    array_counts = count_by(addresses, ["places"])
    singletons = array_counts.filter("size(places) = 1").selectExpr(
        "places[0] AS place", "row_count AS alone"
    )
    exploded = lookup_join(
        array_counts.select("places", posexplode("places").alias("index", "place")),
        singletons,
        ["place"],
    )
    return as_table(
        exploded.groupBy("places").agg(
            max_by_weight("index", zeroifnull("alone")).alias("town_index")
        )
    )


def recovered_post_codes(
    spark: SparkSession, source: str, min_confidence: Fraction = Fraction(2, 3)
) -> DataFrame:
    """Impute postcodes for addresses the daily run drops for lacking one, using other records at the same address.

    Addresses and postcodes are compared ignoring spaces, and placeholders such as ``N/A`` are not counted. The most
    frequent postcode is suggested in its most frequent spelling, if it accounts for at least ``min_confidence`` of
    the address's records that have a postcode. ``support`` is the number of records with the suggested postcode.
    """
    addresses = materialise(
        read_table(spark, source, RAW_LOCATION)
        .filter(has_lineage())
        .select(
            *LINEAGE_KEY,
            remove_spaces(standardise_address(*ADDRESS_LINES)).alias("address_key"),
            is_usable_post_code("addr_locality_code").alias("is_usable"),
            clean_post_code("addr_locality_code").alias("spelling"),
        )
        .distinct()
    ).filter(is_present("address_key"))
    known_post_codes = (
        addresses.filter("spelling IS NOT NULL")
        .groupBy(
            *LINEAGE_KEY, "address_key", remove_spaces("spelling").alias("post_code")
        )
        .agg(F.min("spelling").alias("spelling"))
    )
    support, votes = col("support"), col("votes")
    suggestions = (
        count_by(known_post_codes, ["address_key", "post_code", "spelling"], "spellers")
        .groupBy("address_key", "post_code")
        .agg(
            max_by_weight("spelling", "spellers").alias("spelling"),
            F.sum("spellers").alias("records"),
        )
        .groupBy("address_key")
        .agg(
            max_by_weight("spelling", "records").alias("suggested_post_code"),
            F.max("records").alias("support"),
            F.sum("records").alias("votes"),
        )
        .filter(
            support * min_confidence.denominator >= votes * min_confidence.numerator
        )
    )
    return lookup_join(
        addresses.filter("NOT is_usable"), suggestions, ["address_key"], "inner"
    ).select(
        *LINEAGE_KEY,
        "address_key",
        "suggested_post_code",
        support,
        (support / votes).alias("confidence"),
    )
