"""Streaming matching jobs. Each job resumes from its checkpoint when restarted with the same ``target``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from selfsame.functions.logic import has_lineage
from selfsame.model import CLEAN_NAMES, LINEAGE_KEY
from selfsame.operators.relational import max_by_weight, deduplicate_by_key
from selfsame.operators.standardise import (
    ADDRESS_DEDUP_KEY,
    NAME_DEDUP_KEY,
    is_usable_account,
    match_emails,
    join_names_to_addresses,
    filter_usable_locations,
    with_standard_address,
)
from selfsame.plans.history.logins import get_login_address_events
from selfsame.plans.publishing.incremental import CustomerStore, union_feeds
from selfsame.sources.feeds import Feeds
from selfsame.sources.schemas import (
    EMAIL_EXCLUSIONS,
    RAW_ACCOUNT,
    RAW_CONTACT,
    RAW_LOCATION,
    RAW_TABLES,
)
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import open_folder, read_table
from selfsame.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    append_to_table,
    for_each_batch,
    read_stream,
    upsert_into_table,
)

ADDRESSES_SCHEMA = """
    user_id bigint, std_post_code string, std_addr_lines string, first_seen timestamp, last_seen timestamp"""


def stream_email_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Clean, filter and append incoming emails to ``matched_emails``, dropping duplicates however late they arrive."""
    contacts = read_stream(spark, source, RAW_CONTACT, pace)
    emails = match_emails(contacts, read_table(spark, source, EMAIL_EXCLUSIONS))
    return append_to_table(emails, open_folder(spark, target), "matched_emails", pace)


def stream_name_address_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Join each record's names to its addresses, regardless of arrival order, and append to ``matched_names``."""
    locations = filter_usable_locations(
        read_stream(spark, source, RAW_LOCATION, pace).filter(has_lineage())
    )
    accounts = read_stream(spark, source, RAW_ACCOUNT, pace).filter(
        has_lineage() & is_usable_account()
    )
    addresses = with_standard_address(
        deduplicate_by_key(locations.select(*ADDRESS_DEDUP_KEY), ADDRESS_DEDUP_KEY)
    )
    names = join_names_to_addresses(
        deduplicate_by_key(accounts.select(*NAME_DEDUP_KEY), NAME_DEDUP_KEY), addresses
    ).select(
        *LINEAGE_KEY,
        "title",
        "first_name",
        "last_name",
        "middle_names",
        *CLEAN_NAMES,
        "std_addr_lines",
        "std_post_code"
    )
    return append_to_table(names, open_folder(spark, target), "matched_names", pace)


def stream_customer_register(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update a customer store from all three feeds, and return its customers.

    A late-arriving feed row reassigns its record's details to another customer, and a customer left without details
    is deleted. IDs are stable and never reused. A replayed batch writes nothing.
    """
    folder = open_folder(spark, target)
    store = CustomerStore(folder)
    exclusions = read_table(spark, source, EMAIL_EXCLUSIONS)
    feeds = Feeds(
        *(read_stream(spark, source, table, pace) for table in RAW_TABLES), exclusions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add_pieces(batch_df, exclusions, batch_id)

    for_each_batch(union_feeds(feeds), process_batch, folder, "customers", pace)
    return store.customers()


def stream_current_address(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert each login's latest usable address into ``current_addresses``. Late data never overwrites newer data."""
    latest_addresses = (
        get_login_address_events(read_stream(spark, source, RAW_LOCATION, pace))
        .groupBy("user_id")
        .agg(
            max_by_weight("address", unix_micros("seen_at")).alias("address"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    folder = open_folder(spark, target)
    table = VersionedTable(
        folder, "current_addresses", ADDRESSES_SCHEMA, ["user_id"], keep_history=False
    )
    return upsert_into_table(
        latest_addresses.select("user_id", "address.*", "first_seen", "last_seen"),
        table,
        pace,
    )
