"""Assign customer ids to distinct identities and link each reconciled row to its customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from selfsame.functions.digests import identity_digest
from selfsame.functions.packing import pack_columns, unpack_columns
from selfsame.model import IDENTITY_COLUMNS
from selfsame.operators.ordering import number_distinct_texts
from selfsame.operators.reconcile import (
    ORIGINAL_COLUMNS,
    with_identity_key,
    rebuild_identity_columns,
    with_sentinels,
)
from selfsame.operators.relational import lookup_join

# Match rule for detail rows linked to a customer by exact identity.
EXACT_RULE_ID = 1
EXACT_RULE_DESCRIPTION = "STRING EXACT MATCH"

# Additional columns that trace a detail row back to its source record and login.
TRACING_COLUMNS = ("dl_file_timestamp", "user_id")


def assign_customer_ids(reconciled: DataFrame, first_id: int = 1) -> DataFrame:
    """Return one customer per distinct identity, numbered in identity order so that reruns give the same ids.

    The input is read twice, so it should be materialised.
    """
    identities = with_sentinels(reconciled.select(*IDENTITY_COLUMNS))
    return with_identity_key(number_distinct_texts(identities, "customer_id", first_id))


def link_details(
    reconciled: DataFrame,
    customers: DataFrame,
    extra_cols: Sequence[str] = (),
    unrepaired: bool = False,
) -> DataFrame:
    """Return each reconciled row with its original values and customer id.

    ``extra_cols`` may include ``uniq_string_key`` or the ``TRACING_COLUMNS``. Both inputs should be materialised so
    that the join reads directly from two shuffles, letting AQE split a skewed identity such as a placeholder email.
    The join key is the identity digest, so the identity columns are shuffled only if ``uniq_string_key`` is requested.
    If the rows are ``unrepaired`` (reconciled without repairs), those columns are recomputed after the shuffle instead.
    """
    customer_ids = customers.select("customer_id", identity_digest())
    packed_df = pack_columns(
        with_sentinels(reconciled).select("*", identity_digest()), ORIGINAL_COLUMNS
    )
    linked_df = unpack_columns(
        lookup_join(packed_df, customer_ids, ["identity_digest"], "inner"),
        ORIGINAL_COLUMNS,
    )
    if unrepaired:
        linked_df = with_sentinels(rebuild_identity_columns(linked_df))
    rule_cols = {
        "match_rule_id": lit(EXACT_RULE_ID),
        "match_rule_desc": lit(EXACT_RULE_DESCRIPTION),
    }
    return with_identity_key(linked_df.withColumns(rule_cols)).selectExpr(
        "customer_id",
        "title AS orig_title",
        "last_name AS orig_lname",
        "first_name AS orig_fname",
        "middle_names AS orig_mnames",
        "orig_addr_lines",
        "orig_post_code",
        "email_id AS orig_email_id",
        "dl_filename",
        "dl_line_no",
        *rule_cols,
        "dl_file_prefix AS data_source",
        *extra_cols,
    )
