"""The stages of the daily run, exposed as standalone jobs and as SQL views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit

from selfsame.functions.logic import has_lineage
from selfsame.model import IDENTITY_COLUMNS, LINEAGE_KEY, SOURCE_FILE_KEY
from selfsame.operators.lines import count_lines, line_bit, line_word_index
from selfsame.operators.reconcile import (
    reconcile,
    reconcile_feeds,
    with_identity_key,
    with_sentinels,
)
from selfsame.operators.relational import union_all
from selfsame.operators.standardise import (
    match_emails,
    match_locations,
    match_names,
    match_names_by_sound,
)
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import (
    EMAIL_EXCLUSIONS,
    RAW_ACCOUNT,
    RAW_CONTACT,
    RAW_LOCATION,
)
from selfsame.sources.warehouse import read_table


def location_match(spark: SparkSession, source: str) -> DataFrame:
    """Return standardised addresses with a usable postcode, deduplicated within each record."""
    return match_locations(read_table(spark, source, RAW_LOCATION))


def name_exact_match(spark: SparkSession, source: str) -> DataFrame:
    """Return standardised names joined to every usable address of the same record."""
    return match_names(
        read_table(spark, source, RAW_ACCOUNT), location_match(spark, source)
    )


def name_phonetic_match(spark: SparkSession, source: str) -> DataFrame:
    """Return names with their address and match rating code, a phonetic key shared by names that sound alike.

    Also registers the result as the temporary view ``name_phonetic_match``.
    """
    names = match_names_by_sound(
        read_table(spark, source, RAW_ACCOUNT), location_match(spark, source)
    )
    names.createOrReplaceTempView("name_phonetic_match")
    return names


def email_match(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated emails that are not on the exclusion list, split into a cleaned local part and domain."""
    return match_emails(
        read_table(spark, source, RAW_CONTACT),
        read_table(spark, source, EMAIL_EXCLUSIONS),
    )


def reconciled_records(spark: SparkSession, source: str) -> DataFrame:
    """Join each record's name, address and email, and return them with the resulting identity.

    Records with only a name and address, or only an email, are kept. Missing names are filled with sentinel values.
    """
    return _to_records(reconcile_feeds(read_feeds(spark, source)))


def _to_records(reconciled: DataFrame) -> DataFrame:
    return with_identity_key(with_sentinels(reconciled)).selectExpr(
        "dl_file_timestamp",
        "dl_file_prefix AS data_source",
        "dl_line_no",
        "dl_filename",
        "title",
        "first_name",
        "last_name",
        "middle_names",
        "orig_addr_lines",
        "orig_post_code",
        "email_id",
        *IDENTITY_COLUMNS,
        "uniq_string_key",
    )


def register_stage_views(spark: SparkSession, source: str) -> list[str]:
    """Register the raw tables and the stages as temporary views, and return the view names."""
    feeds = read_feeds(spark, source)
    addresses = match_locations(feeds.locations)
    names = match_names(feeds.accounts, addresses)
    emails = match_emails(feeds.contacts, feeds.exclusions)
    stages = {
        **feeds.raw_tables(),
        "location_match": addresses,
        "name_exact_match": names,
        "email_match": emails,
        "reconciled_records": _to_records(reconcile(names, emails)),
    }
    for view_name, df in stages.items():
        df.createOrReplaceTempView(view_name)
    return list(stages)


def stage_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and records per source and stage, to show where each source's data is dropped."""
    lineage = union_all(
        spark.table(view_name)
        .withColumnRenamed("data_source", "dl_file_prefix")
        .select(lit(view_name).alias("stage"), *LINEAGE_KEY)
        for view_name in register_stage_views(spark, source)
    )
    line_bitmaps = lineage.groupBy("stage", *SOURCE_FILE_KEY, line_word_index()).agg(
        count("*").alias("rows"), bit_or(line_bit(has_lineage())).alias("records")
    )
    return line_bitmaps.groupBy(
        "stage", col("dl_file_prefix").alias("data_source")
    ).agg(
        F.sum("rows").alias("row_count"), count_lines("records").alias("record_count")
    )
