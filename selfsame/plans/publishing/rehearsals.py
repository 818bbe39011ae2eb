"""Dry runs of the jobs that modify stored tables.

Each one runs the real job on the real input in a sandbox folder, using copies of any tables it modifies, and
returns the resulting data. Use them to preview a run, rerun, restart or purge before applying it to the
published tables.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from selfsame.functions.packing import pack_columns, unpack_columns
from selfsame.model import IDENTITY_COLUMNS, PUBLISHED_KEY, Run
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import count_by, join_on_dense_id
from selfsame.operators.screening import prefiltered_lookup_join
from selfsame.plans.matching.customers import match_details, unique_customers
from selfsame.plans.publishing.daily import DailyRun
from selfsame.plans.publishing.erasure import erase_customers
from selfsame.plans.publishing.incremental import CustomerStore
from selfsame.plans.publishing.purge import purge_listed_emails
from selfsame.plans.publishing.register import merge_into_register
from selfsame.plans.publishing.tables import write_customers, write_details
from selfsame.sources.feeds import Feeds, read_feeds
from selfsame.sources.schemas import (
    EMAIL_EXCLUSIONS,
    ERASURE_REQUESTS,
    LANDED_FILES,
    PUBLISHED_CUSTOMERS,
    PUBLISHED_DETAILS,
    RAW_TABLES,
)
from selfsame.sources.scratch import as_table
from selfsame.sources.warehouse import FolderWarehouse, open_folder, read_table

EXAMPLE_RUN = Run(
    job_id=41, run_id=9001, time=datetime(2024, 5, 15, 2, tzinfo=timezone.utc)
)
EXAMPLE_RERUN = Run(
    job_id=41, run_id=9002, time=datetime(2024, 5, 15, 6, tzinfo=timezone.utc)
)
EXAMPLE_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def daily_customer_run(
    spark: SparkSession, source: str, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Execute the full daily run, and return each published detail with its customer's identity."""
    sandbox = _create_sandbox(spark, source)
    DailyRun(read_feeds(spark, source), sandbox, sandbox, run).execute()
    customers = pack_columns(
        sandbox.read(PUBLISHED_CUSTOMERS).select(*PUBLISHED_KEY, *IDENTITY_COLUMNS),
        IDENTITY_COLUMNS,
    )
    return unpack_columns(
        join_on_dense_id(sandbox.read(PUBLISHED_DETAILS), customers, PUBLISHED_KEY),
        IDENTITY_COLUMNS,
    ).select(
        "customer_id",
        *IDENTITY_COLUMNS,
        "data_source",
        "dl_filename",
        "dl_line_no",
        "job_id",
        "job_run_id",
        "record_date"
    )


def resume_stopped_run(
    spark: SparkSession, source: str, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Stop the daily run between its two publish steps, resume it, and count each customer's details."""
    sandbox = _create_sandbox(spark, source)
    DailyRun(read_feeds(spark, source), sandbox, sandbox, run).execute(
        stop_after="publish_details"
    )
    DailyRun(read_feeds(spark, source), sandbox, sandbox, run).execute()
    detail_counts = count_by(
        sandbox.read(PUBLISHED_DETAILS), PUBLISHED_KEY, "detail_rows"
    )
    customers = pack_columns(sandbox.read(PUBLISHED_CUSTOMERS), IDENTITY_COLUMNS)
    return (
        unpack_columns(
            join_on_dense_id(customers, detail_counts, PUBLISHED_KEY, "left"),
            IDENTITY_COLUMNS,
        )
        .fillna({"detail_rows": 0})
        .select(
            "customer_id", *IDENTITY_COLUMNS, "detail_rows", "job_run_id", "record_date"
        )
    )


def publish_customers(
    spark: SparkSession,
    source: str,
    runs: tuple[Run, ...] = (EXAMPLE_RUN, EXAMPLE_RERUN),
) -> DataFrame:
    """Publish the day's customers alongside the existing partitions, once per run, and return the full table."""
    sandbox = _create_sandbox(spark, source, PUBLISHED_CUSTOMERS)
    customers = unique_customers(spark, source, sandbox.name)
    for run in runs:
        write_customers(sandbox, customers, run)
    return sandbox.read(PUBLISHED_CUSTOMERS)


def publish_match_details(
    spark: SparkSession,
    source: str,
    runs: tuple[Run, ...] = (EXAMPLE_RUN, EXAMPLE_RERUN),
) -> DataFrame:
    """Publish the day's details alongside the existing partitions, once per run, and return the full table."""
    sandbox = _create_sandbox(spark, source, PUBLISHED_DETAILS)
    details = match_details(spark, source, sandbox.name, keep_key=False)
    for run in runs:
        write_details(sandbox, details, run)
    return sandbox.read(PUBLISHED_DETAILS)


def stable_id_upsert(
    spark: SparkSession, source: str, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Seed a register from the latest published customers, upsert today's identities, and return it."""
    reconciled = reconcile_feeds(read_feeds(spark, source))
    published = read_table(spark, source, PUBLISHED_CUSTOMERS)
    return merge_into_register(
        _create_sandbox(spark, source), reconciled, published, run.time
    )


def incremental_file_update(
    spark: SparkSession, source: str, cutoff: datetime = EXAMPLE_CUTOFF
) -> DataFrame:
    """Load the files that landed before ``cutoff``, then ingest the rest incrementally.

    Returns the stored customers with their detail counts before and after the update.
    """
    feeds = read_feeds(spark, source)
    initial_files = (
        read_table(spark, source, LANDED_FILES)
        .filter(col("landed_at") < cutoff)
        .select("dl_filename")
    )
    sandbox = _create_sandbox(spark, source)
    store = CustomerStore(sandbox)

    def land_and_update(join_type: str) -> None:
        for table, df in feeds.raw_tables().items():
            sandbox.append(table, df.join(initial_files, "dl_filename", join_type))
        store.add_new_files(Feeds(*map(sandbox.read, RAW_TABLES), feeds.exclusions))

    land_and_update("left_semi")
    counts_before = store.customers().select(
        "customer_id", col("detail_rows").alias("rows_before")
    )
    land_and_update("left_anti")
    # Ids only increase and most counts are unchanged, so only existing customers whose count changed need joining.
    customers = store.customers()
    last_id = counts_before.agg(F.max("customer_id")).first()[0] or 0
    changed_counts = (
        counts_before.join(customers, "customer_id")
        .filter("rows_before != detail_rows")
        .select(*counts_before.columns)
    )
    unchanged_count = when(col("customer_id") <= last_id, col("detail_rows"))
    return prefiltered_lookup_join(
        customers, as_table(changed_counts), ["customer_id"]
    ).select(
        "customer_id",
        *IDENTITY_COLUMNS,
        coalesce("rows_before", unchanged_count, lit(0)).alias("rows_before"),
        "detail_rows"
    )


def purge_excluded_emails(spark: SparkSession, source: str) -> DataFrame:
    """Purge excluded emails from the published tables, and return the remaining customers with detail counts."""
    sandbox = _create_sandbox(spark, source, PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS)
    affected = purge_listed_emails(sandbox, read_table(spark, source, EMAIL_EXCLUSIONS))
    detail_counts = (
        sandbox.read(PUBLISHED_DETAILS)
        .groupBy(*PUBLISHED_KEY)
        .agg(
            count("*").alias("detail_rows"),
            count("orig_email_id").alias("detail_emails"),
        )
    )
    return (
        sandbox.read(PUBLISHED_CUSTOMERS)
        .join(affected, PUBLISHED_KEY, "left")
        .select(
            *PUBLISHED_KEY, "std_email_id", isnotnull("is_deleted").alias("was_hit")
        )
        .join(detail_counts, PUBLISHED_KEY, "left")
        .fillna({"detail_rows": 0, "detail_emails": 0})
    )


def erase_requested_customers(
    spark: SparkSession, source: str, run: Run = EXAMPLE_RUN
) -> DataFrame:
    """Process the erasure requests, execute the next daily run, and return the customers for all dates.

    ``known_id`` is the id of a customer that was published before that run.
    """
    sandbox = _create_sandbox(spark, source, PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS)
    feeds = read_feeds(spark, source)
    erase_customers(sandbox, feeds, read_table(spark, source, ERASURE_REQUESTS))
    DailyRun(feeds, sandbox, sandbox, run).execute()
    known_id = when(col("record_date") != run.record_date, col("customer_id")).alias(
        "known_id"
    )
    return (
        sandbox.read(PUBLISHED_CUSTOMERS)
        .join(
            count_by(sandbox.read(PUBLISHED_DETAILS), PUBLISHED_KEY, "detail_rows"),
            PUBLISHED_KEY,
            "left",
        )
        .fillna({"detail_rows": 0})
        .select(*PUBLISHED_KEY, known_id, *IDENTITY_COLUMNS, "detail_rows")
    )


def _create_sandbox(
    spark: SparkSession, source: str, *tables_to_copy: str
) -> FolderWarehouse:
    """Create a folder warehouse with date-partitioned copies of the given tables."""
    sandbox = open_folder(spark, None)
    for table in tables_to_copy:
        sandbox.replace_dates(table, read_table(spark, source, table))
    return sandbox
