"""Backfill of point-in-time customer snapshots from the files that had landed by each date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    row_number,
    when,
)

from selfsame.functions.emails import standard_email
from selfsame.functions.logic import has_lineage
from selfsame.functions.times import utc_date
from selfsame.model import (
    CLEAN_NAMES,
    IDENTITY_COLUMNS,
    LINEAGE_KEY,
    STD_ADDRESS,
    STD_NAMES,
)
from selfsame.operators import standardise
from selfsame.operators.dates import distinct_dates
from selfsame.operators.ordering import number_rows
from selfsame.operators.relational import count_by, lookup_join, union_all
from selfsame.sources.feeds import Feeds, read_feeds
from selfsame.sources.schemas import LANDED_FILES, string_columns_ddl
from selfsame.sources.scratch import as_table, scratch_scope
from selfsame.sources.warehouse import open_warehouse, read_table

SNAPSHOTS = "customer_snapshots"
SNAPSHOT_COLUMNS = ["record_date", "customer_id", *IDENTITY_COLUMNS, "detail_rows"]
SNAPSHOTS_SCHEMA = f"record_date date, customer_id bigint, {string_columns_ddl(*IDENTITY_COLUMNS)}, detail_rows bigint"

MONTH_ENDS = (date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31))


def backfill_month_ends(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    dates: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Rebuild each date's customer snapshot partition from the files that had landed by that date.

    A row is effective from its file's first logged arrival, falling back to the file timestamp.
    The feeds are matched once for all dates. Other partitions of ``customer_snapshots`` are left unchanged.
    """
    warehouse = open_warehouse(spark, target)
    reconciled = _reconcile_with_arrival_dates(
        read_feeds(spark, source), read_table(spark, source, LANDED_FILES)
    )
    identities = count_by(
        _get_identities_as_of(reconciled, dates),
        ["record_date", *IDENTITY_COLUMNS],
        "detail_rows",
    )
    with scratch_scope():
        numbered = number_rows(
            identities, ["record_date", *IDENTITY_COLUMNS], "position"
        )
        date_offsets = as_table(
            numbered.groupBy("record_date").agg(
                F.min("position").alias("first_position")
            )
        )
        customer_id = col("position") - col("first_position") + 1
        snapshots = lookup_join(numbered, date_offsets, ["record_date"]).withColumn(
            "customer_id", customer_id
        )
        warehouse.replace_dates(SNAPSHOTS, snapshots.select(*SNAPSHOT_COLUMNS))
        for record_date in set(dates).difference(distinct_dates(date_offsets)):
            warehouse.clear_date(SNAPSHOTS, record_date)
    return warehouse.read(SNAPSHOTS, SNAPSHOTS_SCHEMA).select(*SNAPSHOT_COLUMNS)


def _reconcile_with_arrival_dates(feeds: Feeds, landed_files: DataFrame) -> DataFrame:
    """Reconcile the full feeds, adding the dates on which each row's name and email first arrived."""
    arrivals = (
        landed_files.groupBy("dl_filename")
        .agg(F.min("landed_at").alias("landed_at"))
        .dropna()
    )

    def get_first_arrivals(
        df: DataFrame, dedup_key: list[str], output_col: str
    ) -> DataFrame:
        arrival_date = F.min(utc_date(coalesce("landed_at", "dl_file_timestamp")))
        return (
            lookup_join(df, arrivals, ["dl_filename"])
            .groupBy(*dedup_key)
            .agg(arrival_date.alias(output_col))
        )

    addresses = get_first_arrivals(
        standardise.filter_usable_locations(feeds.locations),
        standardise.ADDRESS_DEDUP_KEY,
        "address_on",
    )
    accounts = get_first_arrivals(
        feeds.accounts.filter(standardise.is_usable_account()),
        standardise.NAME_DEDUP_KEY,
        "account_on",
    )
    names = standardise.join_names_to_addresses(
        accounts, standardise.with_standard_address(addresses)
    )
    names = names.withColumn("name_on", greatest("account_on", "address_on"))
    contacts = standardise.filter_usable_emails(feeds.contacts, feeds.exclusions)
    emails = standardise.with_email_parts(
        get_first_arrivals(contacts, standardise.EMAIL_DEDUP_KEY, "email_on")
    )

    joined = _flag_earliest_row(names, "name").join(
        _flag_earliest_row(emails.filter(has_lineage()), "email"),
        LINEAGE_KEY,
        "full_outer",
    )
    return union_all([joined, emails.filter(~has_lineage())]).withColumnsRenamed(
        dict(zip(CLEAN_NAMES, STD_NAMES))
    )


def _flag_earliest_row(df: DataFrame, side: str) -> DataFrame:
    """Flag each record's earliest row by arrival date, breaking ties arbitrarily."""
    arrival_window = Window.partitionBy(*LINEAGE_KEY).orderBy(f"{side}_on")
    return df.withColumn(f"is_first_{side}", row_number().over(arrival_window) == 1)


def _get_identities_as_of(reconciled: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the identity of each reconciled row as of each ``record_date``.

    Until a record's first email arrives, each of its names is a name-only identity, and vice versa. The row joined
    to that first email represents the name-only identity, and rows joined to later emails are filtered out.
    """
    has_name, has_email = (
        col(f"{side}_on") <= col("record_date") for side in ("name", "email")
    )

    def is_first_or_absent(side: str) -> Column:
        return coalesce(f"is_first_{side}", lit(True))

    return (
        reconciled.withColumn(
            "record_date", explode(lit(sorted(set(dates))).cast("array<date>"))
        )
        .filter(has_name | has_email)
        .filter(
            (has_name | is_first_or_absent("name"))
            & (has_email | is_first_or_absent("email"))
        )
        .withColumns(
            {
                column: when(has_name, col(column))
                for column in (*STD_NAMES, *STD_ADDRESS)
            }
        )
        .withColumn("std_email_id", when(has_email, standard_email()).otherwise(""))
    )
