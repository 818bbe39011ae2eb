"""Write a run's results to the two published tables, which hold a full snapshot per date partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif

from selfsame.model import PHONES, SENTINELS, Run
from selfsame.operators.dates import distinct_dates
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.warehouse import Warehouse

PUBLISHED_TABLES = (PUBLISHED_DETAILS, PUBLISHED_CUSTOMERS)
MAX_DETAIL_FILES = 100


def write_customers(published: Warehouse, staged: DataFrame, run: Run) -> None:
    """Overwrite the run's date partition with the staged customers. Empty input leaves the table unchanged."""
    customers = staged.select(
        "customer_id",
        *_nullify_sentinels("std"),
        *_blank_columns(*PHONES),
        lit("Y").alias("active_ind"),
        *_audit_columns(run),
    )
    published.replace_dates(PUBLISHED_CUSTOMERS, customers)


def write_details(
    published: Warehouse, staged: DataFrame, run: Run, max_files: int = MAX_DETAIL_FILES
) -> None:
    """Overwrite the run's date partition with the staged details. Empty input leaves the table unchanged.

    ``max_files`` caps the partition's file count, and so the number of write tasks; raise it as data volume grows.
    Because the details are already staged, the coalesce does not reduce the parallelism of the upstream joins.
    """
    details = staged.select(
        "customer_id",
        *_nullify_sentinels("orig"),
        *_blank_columns(*PHONES),
        "data_source",
        *_blank_columns("name_str_mri"),
        "dl_filename",
        "dl_line_no",
        "match_rule_id",
        "match_rule_desc",
        *_audit_columns(run),
    )
    published.replace_dates(PUBLISHED_DETAILS, details.coalesce(max_files))


def overwrite_date_partitions(
    published: Warehouse, table: str, dates: Sequence[date], remaining: DataFrame
) -> None:
    """Overwrite the given date partitions with the ``remaining`` rows, clearing those with no rows left."""
    empty_dates = set(dates).difference(distinct_dates(remaining))
    published.replace_dates(table, remaining)
    for record_date in empty_dates:
        published.clear_date(table, record_date)


def _nullify_sentinels(prefix: str) -> list[Column]:
    sentinels = {f"{prefix}_{field}": sentinel for field, sentinel in SENTINELS.items()}
    return [
        nullif(column, lit(sentinel)).alias(column)
        for column, sentinel in sentinels.items()
    ]


def _blank_columns(*columns: str) -> list[Column]:
    return [lit("").alias(column) for column in columns]


def _audit_columns(run: Run) -> list[Column]:
    return [
        lit(run.time).alias("insert_dttm"),
        lit(run.time).alias("modified_dttm"),
        lit(run.job_id).cast("bigint").alias("job_id"),
        lit(run.run_id).cast("bigint").alias("job_run_id"),
        lit(run.record_date).alias("record_date"),
    ]
