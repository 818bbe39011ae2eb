"""Identity resolution: one customer per distinct identity, using exact or phonetic name matching."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    struct,
    when,
)

from selfsame.model import (
    ADDRESS_LINES,
    ALL_REPAIRS,
    IDENTITY_COLUMNS,
    RAW_NAMES,
    STD_NAMES,
    Repairs,
)
from selfsame.operators.ordering import number_rows
from selfsame.operators.reconcile import (
    reconcile,
    reconcile_feeds,
    with_identity_key,
    with_sentinels,
)
from selfsame.operators.relational import count_by, lookup_join, union_all
from selfsame.operators.resolve import (
    TRACING_COLUMNS,
    link_details,
    assign_customer_ids,
)
from selfsame.plans.matching.stages import email_match, name_phonetic_match
from selfsame.sources.feeds import read_feeds
from selfsame.sources.scratch import as_table, materialise, scratch_scope
from selfsame.sources.warehouse import Warehouse, open_warehouse

STAGED_CUSTOMERS = "staged_customers"
STAGED_DETAILS = "staged_details"

PHONETIC_IDENTITY = ["name_str_mri", "std_addr_lines", "std_post_code", "std_email_id"]


class ResolutionResult(NamedTuple):
    """Resolved customers, and the detail rows that link each source row to a customer."""

    customers: DataFrame
    details: DataFrame


@scratch_scope()
def stage_resolution(
    reconciled: DataFrame,
    staging: Warehouse,
    keep: Sequence[str] = (),
    screen: Callable[[DataFrame], DataFrame] = lambda details: details,
    unrepaired: bool = False,
) -> ResolutionResult:
    """Resolve reconciled rows into customers and details, then overwrite and return both staging tables.

    ``keep`` adds detail columns, ``screen`` filters detail rows, and ``unrepaired`` is passed to ``link_details``.
    """
    reconciled = as_table(
        reconciled.drop(*(column for column in TRACING_COLUMNS if column not in keep))
    )
    customers = staging.overwrite(STAGED_CUSTOMERS, assign_customer_ids(reconciled))
    details = staging.overwrite(
        STAGED_DETAILS, screen(link_details(reconciled, customers, keep, unrepaired))
    )
    return ResolutionResult(customers, details)


@scratch_scope()
def unique_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage one customer per distinct identity, with consecutive ids starting at 1.

    Identities are compared exactly, so a different email, address or spelling creates a separate customer.
    """
    customers = assign_customer_ids(_materialise_identities(spark, source))
    return open_warehouse(spark, target).overwrite(STAGED_CUSTOMERS, customers)


def match_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    keep_lineage: bool = False,
    keep_key: bool = True,
) -> DataFrame:
    """Stage the detail rows that link each reconciled row to its customer, including the raw input values.

    ``keep_lineage`` adds the file timestamp and login, so a detail row can be traced to its source record.
    ``keep_key`` adds ``uniq_string_key``, which shows how the row was linked but is not published.
    """
    extra_columns = [
        *(["uniq_string_key"] if keep_key else ()),
        *(TRACING_COLUMNS if keep_lineage else ()),
    ]
    reconciled = reconcile_feeds(read_feeds(spark, source))
    return stage_resolution(
        reconciled, open_warehouse(spark, target), extra_columns, unrepaired=True
    ).details


def ordered_customer_ids(
    spark: SparkSession, source: str, first_id: int = 1
) -> DataFrame:
    """Assign ids from ``first_id`` in identity sort order, deterministically across clusters and reruns."""
    return assign_customer_ids(_materialise_identities(spark, source), first_id).drop(
        "uniq_string_key"
    )


def _materialise_identities(spark: SparkSession, source: str) -> DataFrame:
    return as_table(
        reconcile_feeds(read_feeds(spark, source)).select(*IDENTITY_COLUMNS)
    )


def resolve_with_options(
    spark: SparkSession, source: str, repairs: Repairs = ALL_REPAIRS
) -> DataFrame:
    """Count rows per identity with ``repairs`` enabled, to evaluate their impact before adopting them."""
    return count_by(
        reconcile_feeds(read_feeds(spark, source), repairs), IDENTITY_COLUMNS
    )


def identity_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find distinct customers that share a ``uniq_string_key`` and would be mismatched by a join on that key."""
    # Keys can collide only if both identities have a name and contain the separator, so few records need matching.
    feeds = read_feeds(spark, source)
    raw_text = concat_ws(
        "", *RAW_NAMES, *ADDRESS_LINES, "addr_locality_code", "email_id"
    )
    candidates = reconcile_feeds(
        feeds.of_records(
            union_all(feeds.raw_tables().values()).filter(raw_text.contains(";"))
        )
    )
    identities = materialise(
        with_identity_key(
            with_sentinels(count_by(candidates, IDENTITY_COLUMNS, "own_rows"))
        )
    )
    colliding_keys = (
        identities.groupBy("uniq_string_key")
        .agg(count("*").alias("identity_count"), F.sum("own_rows").alias("key_rows"))
        .filter(col("identity_count") > 1)
    )
    return lookup_join(identities, colliding_keys, ["uniq_string_key"], "inner").select(
        "uniq_string_key",
        *IDENTITY_COLUMNS,
        "identity_count",
        "own_rows",
        (col("key_rows") - col("own_rows")).alias("foreign_rows"),
    )


def phonetic_customers(spark: SparkSession, source: str) -> DataFrame:
    """Resolve customers by phonetic name code, merging spelling variants that share an address and email."""
    spelling = when(isnotnull("name_str_mri"), struct(*STD_NAMES))
    customers = (
        reconcile(name_phonetic_match(spark, source), email_match(spark, source))
        .groupBy(*PHONETIC_IDENTITY)
        .agg(
            count("*").alias("row_count"), count_distinct(spelling).alias("name_count")
        )
    )
    return number_rows(customers, PHONETIC_IDENTITY, "customer_id")
