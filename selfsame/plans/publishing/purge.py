"""Apply the current exclusion list to previously published data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from selfsame.functions.logic import is_true
from selfsame.functions.text import is_present
from selfsame.model import PUBLISHED_KEY
from selfsame.operators.dates import distinct_dates, is_in_dates
from selfsame.operators.relational import lookup_join
from selfsame.operators.standardise import normalise_exclusions
from selfsame.plans.publishing.tables import PUBLISHED_TABLES, overwrite_date_partitions
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.scratch import as_table
from selfsame.sources.warehouse import Warehouse


def purge_listed_emails(published: Warehouse, exclusions: DataFrame) -> DataFrame:
    """Remove excluded emails from both published tables, and return the affected customers.

    Email-only customers are deleted with their details; named customers only have the email cleared.
    Only affected date partitions are rewritten. Details are rewritten first, so that after an interruption
    the customers still identify the affected rows and rerunning completes the purge.
    """
    published.require_dated(*PUBLISHED_TABLES)
    affected = as_table(
        published.read(PUBLISHED_CUSTOMERS)
        .filter(is_present("std_email_id"))
        .join(
            normalise_exclusions(exclusions, "std_email_id"),
            "std_email_id",
            "left_semi",
        )
        .select(*PUBLISHED_KEY, isnull("std_lname").alias("is_deleted"))
    )
    if dates := distinct_dates(affected):
        _purge_table(
            published,
            PUBLISHED_DETAILS,
            affected,
            dates,
            email="orig_email_id",
            replacement=None,
        )
        _purge_table(
            published,
            PUBLISHED_CUSTOMERS,
            affected,
            dates,
            email="std_email_id",
            replacement="",
        )
    return affected


def _purge_table(
    published: Warehouse,
    table: str,
    affected: DataFrame,
    dates: Sequence[date],
    email: str,
    replacement: str | None,
) -> None:
    remaining = (
        lookup_join(
            published.read(table).filter(is_in_dates(dates)), affected, PUBLISHED_KEY
        )
        .filter(~is_true("is_deleted"))
        .withColumn(
            email, when(isnull("is_deleted"), col(email)).otherwise(lit(replacement))
        )
        .drop("is_deleted")
    )
    overwrite_date_partitions(published, table, dates, remaining)
