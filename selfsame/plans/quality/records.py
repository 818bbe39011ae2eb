"""Rejected rows, coverage and join fan-out of source records in the daily run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from selfsame.functions.addresses import is_usable_post_code
from selfsame.functions.emails import has_at_sign
from selfsame.functions.logic import has_lineage, is_true
from selfsame.functions.text import is_not_blank, is_placeholder
from selfsame.model import (
    CLEAN_NAMES,
    LINEAGE_KEY,
    SOURCE_FILE_KEY,
    STD_ADDRESS,
    STD_EMAIL,
)
from selfsame.operators.lines import count_lines, line_bit, line_word_index
from selfsame.operators.relational import lookup_join, union_all
from selfsame.operators.standardise import (
    flag_excluded_emails,
    has_full_name,
    is_usable_account,
)
from selfsame.plans.matching.stages import email_match, name_exact_match
from selfsame.sources.feeds import Feeds, read_feeds
from selfsame.sources.schemas import RAW_ACCOUNT, RAW_CONTACT, RAW_LOCATION
from selfsame.sources.scratch import as_table, scratch_scope
from selfsame.sources.warehouse import open_warehouse

BITMAP_WORD_KEY = [*SOURCE_FILE_KEY, "word_no"]


@scratch_scope()
def quarantine_rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine each raw row the daily run drops, with its first rejection reason, so it can be fixed upstream.

    Full rows are written to ``quarantine_<table>``; the result lists their table, lineage and reason.
    """
    warehouse = open_warehouse(spark, target)
    return union_all(
        warehouse.overwrite(f"quarantine_{name}", rejected_df).select(
            lit(name).alias("table_name"), *LINEAGE_KEY, "dl_filename", "reason"
        )
        for name, rejected_df in find_rejected_rows(read_feeds(spark, source)).items()
    )


def find_rejected_rows(feeds: Feeds) -> dict[str, DataFrame]:
    """Return the rows of each raw table that contribute to no customer, with a rejection ``reason``."""
    locations = _with_partner_flag(
        feeds.locations, feeds.accounts.filter(is_usable_account())
    ).withColumn(
        "reason",
        when(~is_not_blank("addr_locality_code"), "blank_post_code")
        .when(is_placeholder("addr_locality_code"), "junk_post_code")
        .when(~has_lineage(), "no_lineage")
        .when(~col("has_partner"), "no_name"),
    )
    addresses = feeds.locations.filter(is_usable_post_code("addr_locality_code"))
    accounts = _with_partner_flag(feeds.accounts, addresses).withColumn(
        "reason",
        when(~has_full_name(), "blank_name")
        .when(isnull("middle_names"), "null_middle_name")
        .when(~has_lineage(), "no_lineage")
        .when(~col("has_partner"), "no_address"),
    )
    contacts = flag_excluded_emails(feeds.contacts, feeds.exclusions).withColumn(
        "reason",
        when(isnull("email"), "null_email")
        .when(col("is_listed"), "excluded_email")
        .when(~has_at_sign("email"), "no_domain"),
    )
    flagged_tables = {
        RAW_LOCATION: locations,
        RAW_ACCOUNT: accounts,
        RAW_CONTACT: contacts,
    }
    return {
        name: flagged_tables[name]
        .filter(isnotnull("reason"))
        .select(*raw_df.columns, "reason")
        for name, raw_df in feeds.raw_tables().items()
    }


def _with_partner_flag(df: DataFrame, partner_df: DataFrame) -> DataFrame:
    """Add ``has_partner``, which is true if ``partner_df`` has a row with the same lineage key."""
    bitmaps = as_table(
        partner_df.groupBy(*SOURCE_FILE_KEY, line_word_index()).agg(
            bit_or(line_bit()).alias("partner_lines")
        )
    )
    has_partner = is_true(line_bit().bitwiseAND(col("partner_lines")) != 0)
    return lookup_join(
        df.select("*", line_word_index()), bitmaps, BITMAP_WORD_KEY
    ).withColumn("has_partner", has_partner)


def record_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count named, email-only and dropped records by source and by the combination of feeds they appear in."""
    feed_names = ("location", "account", "contact")
    bitmaps = _build_line_bitmaps(read_feeds(spark, source))
    # Explode each bitmap word into one row per feed combination, then mask it to the lines in exactly those feeds.
    for feed in feed_names:
        bitmaps = bitmaps.selectExpr("*", f"explode(array(true, false)) AS has_{feed}")
    record_mask = expr(
        " & ".join(f"if(has_{feed}, {feed}, ~{feed})" for feed in feed_names)
    )
    return (
        bitmaps.withColumns(
            {"records": record_mask, "named": expr("usable_location & usable_account")}
        )
        .filter("records != 0 AND (has_location OR has_account OR has_contact)")
        .groupBy("dl_file_prefix", *(f"has_{feed}" for feed in feed_names))
        .agg(
            count_lines("records").alias("record_count"),
            count_lines(expr("records & named")).alias("named_count"),
            count_lines(expr("records & ~named & usable_contact")).alias(
                "email_only_count"
            ),
            count_lines(expr("records & ~named & ~usable_contact")).alias("lost_count"),
        )
    )


def _build_line_bitmaps(feeds: Feeds) -> DataFrame:
    """Build bitmaps of the lines present (``<feed>``) and usable (``usable_<feed>``), one row per bitmap word."""
    feed_specs = {
        "location": (feeds.locations, is_usable_post_code("addr_locality_code")),
        "account": (feeds.accounts, is_usable_account()),
        "contact": (
            flag_excluded_emails(feeds.contacts, feeds.exclusions),
            has_at_sign("email") & ~col("is_listed"),
        ),
    }
    line_bits = union_all(
        df.filter(has_lineage()).select(
            *SOURCE_FILE_KEY,
            line_word_index(),
            line_bit().alias(feed),
            line_bit(is_usable).alias(f"usable_{feed}"),
        )
        for feed, (df, is_usable) in feed_specs.items()
    )
    return line_bits.groupBy(*BITMAP_WORD_KEY).agg(
        *(
            zeroifnull(bit_or(column)).alias(column)
            for column in line_bits.columns
            if column not in BITMAP_WORD_KEY
        )
    )


def record_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Find records whose names, addresses or emails fan out into multiple detail rows or customers."""
    name_counts = (
        name_exact_match(spark, source)
        .groupBy(*LINEAGE_KEY)
        .agg(
            count("*").alias("name_rows"),
            count_distinct(*CLEAN_NAMES, *STD_ADDRESS).alias("names"),
        )
    )
    email_counts = (
        email_match(spark, source)
        .filter(has_lineage())
        .groupBy(*LINEAGE_KEY)
        .agg(count("*").alias("email_rows"), count_distinct(*STD_EMAIL).alias("emails"))
    )
    return (
        name_counts.join(email_counts, LINEAGE_KEY, "full_outer")
        .fillna({"name_rows": 0, "email_rows": 0})
        .select(
            *LINEAGE_KEY,
            "name_rows",
            "email_rows",
            _count_combinations("name_rows", "email_rows").alias("output_rows"),
            _count_combinations("names", "emails").alias("customer_count"),
        )
        .filter(col("output_rows") > 1)
    )


def _count_combinations(name_count_col: str, email_count_col: str) -> Column:
    """Multiply the name and email counts, treating a zero or null count as one."""
    return greatest(name_count_col, lit(1)) * greatest(email_count_col, lit(1))
