"""Approximate distinct counts, frequent items, quantiles and membership tests using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
    when,
)

from selfsame.functions.emails import standard_email
from selfsame.functions.text import is_not_blank, is_present, lower_trim, upper_trim
from selfsame.functions.times import utc_date
from selfsame.operators.bloom import build_bloom_filter, probe_bloom_filter
from selfsame.operators.relational import count_by, union_all
from selfsame.plans.matching import groups
from selfsame.plans.matching.stages import email_match
from selfsame.sources.schemas import (
    PUBLISHED_CUSTOMERS,
    RAW_ACCOUNT,
    RAW_CONTACT,
    RAW_LOCATION,
)
from selfsame.sources.warehouse import open_warehouse, read_table

EMAIL_SKETCHES = "email_sketches"
KNOWN_EMAIL_FILTER = "known_email_filter"

# 2 ** 14 registers take at most 16 KB, and give a standard error of 0.8%.
SKETCH_BITS = 14

MATCH_KEYS = {
    "email": (RAW_CONTACT, "email_id", lower_trim),
    "post_code": (RAW_LOCATION, "addr_locality_code", upper_trim),
    "last_name": (RAW_ACCOUNT, "last_name", upper_trim),
}

GROUP_KINDS = {
    "address": groups.address_group_sizes,
    "name": groups.name_group_sizes,
    "phonetic": groups.phonetic_group_sizes,
    "email": groups.email_group_sizes,
}
PERMILLES = (500, 900, 990, 999)
QUANTILE_ACCURACY = 10_000


def approx_distinct_emails(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct usable emails by source and month, with totals, using HyperLogLog sketches.

    The sketches are written to ``email_sketches``, the only input that ``merge_email_sketches`` needs.
    """
    sketches = (
        email_match(spark, source)
        .dropna(subset=["dl_file_prefix", "dl_file_timestamp"])
        .groupBy(
            "dl_file_prefix",
            trunc(utc_date("dl_file_timestamp"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(standard_email(), SKETCH_BITS).alias("sketch"),
        )
    )
    return merge_email_sketches(
        open_warehouse(spark, target).overwrite(EMAIL_SKETCHES, sketches)
    )


def merge_email_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into distinct count estimates by source and month, by source, by month and overall."""
    scopes = lit(["source_month", "source", "month", "all"])
    return (
        sketches.cube("dl_file_prefix", "month_start")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_emails"),
        )
        .select(
            "scope", "dl_file_prefix", "month_start", "row_count", "distinct_emails"
        )
    )


def approx_hot_match_keys(
    spark: SparkSession, source: str, one_in: int = 200
) -> DataFrame:
    """Find emails, postcodes and surnames in at least ``1 / one_in`` of rows, to detect placeholders and skew.

    The first pass finds candidates with a fixed number of counters and has no false negatives. The second pass
    counts those candidates exactly. Neither shuffles the long tail of rare values.
    """
    key_counts = []
    for kind, (table, column, normalise) in MATCH_KEYS.items():
        values = (
            read_table(spark, source, table)
            .filter(is_not_blank(column))
            .select(normalise(column).alias("value"))
        )
        (candidates,) = values.freqItems(["value"], support=0.8 / one_in).first()
        counts = count_by(
            values,
            [when(col("value").isin(candidates), col("value")).alias("key_value")],
        )
        counts_array = collect_list(
            struct("key_value", col("row_count").alias("estimated_rows"))
        )
        summary = counts.agg(
            counts_array.alias("tally"), F.sum("row_count").alias("total_rows")
        )
        key_counts.append(
            summary.select(lit(kind).alias("key_kind"), inline("tally"), "total_rows")
        )
    is_hot = col("estimated_rows") * one_in >= col("total_rows")
    return union_all(key_counts).filter(isnotnull("key_value") & is_hot)


def approx_group_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate size quantiles for each kind of match group, to help decide when a value is too common to match on."""
    sizes = union_all(
        job(spark, source).select(lit(kind).alias("group_kind"), "row_count")
        for kind, job in GROUP_KINDS.items()
    )
    quantiles = percentile_approx(
        "row_count", [permille / 1000 for permille in PERMILLES], QUANTILE_ACCURACY
    )
    by_permille = map_from_arrays(lit(list(PERMILLES)), "quantiles")
    return (
        sizes.groupBy("group_kind")
        .agg(
            quantiles.alias("quantiles"),
            count("*").alias("group_count"),
            F.max("row_count").alias("largest_size"),
        )
        .select(
            "group_kind",
            explode(by_permille).alias("permille", "group_size"),
            "group_count",
            "largest_size",
        )
    )


def approx_known_email_screen(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flag each incoming email as definitely new or possibly already published, using a Bloom filter.

    The filter covers all published emails, at about two bytes each, and is written to ``known_email_filter``.
    """
    known_emails = read_table(spark, source, PUBLISHED_CUSTOMERS).filter(
        is_present("std_email_id")
    )
    bloom_filter = open_warehouse(spark, target).overwrite(
        KNOWN_EMAIL_FILTER, build_bloom_filter(known_emails, "std_email_id")
    )
    incoming_emails = count_by(
        email_match(spark, source), [standard_email().alias("std_email_id")]
    )
    return probe_bloom_filter(
        incoming_emails, "std_email_id", bloom_filter, "maybe_known"
    )
