"""Combine the name, address and email of each record into an identity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, upper

from selfsame.functions.addresses import standardise_post_code
from selfsame.functions.emails import standard_email
from selfsame.functions.logic import all_of, has_lineage
from selfsame.functions.text import clean_text, upper_trim
from selfsame.model import (
    CLEAN_NAMES,
    IDENTITY_COLUMNS,
    LINEAGE_KEY,
    NO_REPAIRS,
    RAW_NAMES,
    SENTINELS,
    STD_EMAIL,
    STD_NAMES,
    Repairs,
)
from selfsame.operators.standardise import (
    EMAIL_JOIN_KEY,
    repartition_by_lineage,
    match_emails,
    match_locations,
    match_names,
    with_email_parts,
    with_email_join_key,
)
from selfsame.sources.feeds import Feeds

# String columns of a reconciled row that come from its source records rather than its standardised identity.
ORIGINAL_COLUMNS = [
    *RAW_NAMES,
    "orig_addr_lines",
    "orig_post_code",
    "email_id",
    "dl_file_prefix",
    "dl_filename",
]

_EMAIL_LINEAGE_ALIASES = {
    column: f"email_{column}" for column in (*LINEAGE_KEY, "dl_filename")
}


def reconcile(names: DataFrame, emails: DataFrame) -> DataFrame:
    """Full outer join names and emails by source record.

    The result has the identity columns plus the other columns of both sides. If the name is missing, the first
    six identity columns are null; if the email is missing, ``std_email_id`` is empty.
    """
    join_condition = all_of(
        col(name_key) == col(email_key)
        for name_key, email_key in zip(LINEAGE_KEY, EMAIL_JOIN_KEY)
    )
    joined_df = names.join(
        with_email_join_key(emails).withColumnsRenamed(_EMAIL_LINEAGE_ALIASES),
        join_condition,
        "full_outer",
    )
    lineage_cols = {
        column: coalesce(column, fallback)
        for column, fallback in _EMAIL_LINEAGE_ALIASES.items()
    }
    return (
        joined_df.withColumns({**lineage_cols, "std_email_id": standard_email()})
        .withColumnsRenamed(dict(zip(CLEAN_NAMES, STD_NAMES)))
        .drop(*_EMAIL_LINEAGE_ALIASES.values(), *EMAIL_JOIN_KEY, *STD_EMAIL)
    )


def reconcile_feeds(feeds: Feeds, repairs: Repairs = NO_REPAIRS) -> DataFrame:
    """Standardise the three feeds and reconcile them.

    Each feed is shuffled once, by source record, and that partitioning is reused for deduplication and both joins.
    Names and addresses are shuffled in raw form and cleaned afterwards.
    """
    names = match_names(
        repartition_by_lineage(feeds.accounts),
        match_locations(feeds.locations, for_pairing=True),
        repairs,
    )
    return reconcile(
        names, match_emails(feeds.contacts, feeds.exclusions, repairs, for_pairing=True)
    )


def rebuild_identity_columns(df: DataFrame) -> DataFrame:
    """Recompute the identity columns of rows reconciled without repairs, to avoid shuffling those columns."""
    identity_cols = {
        **{
            std_col: clean_text(upper(raw_col))
            for raw_col, std_col in zip(RAW_NAMES, STD_NAMES)
        },
        "std_addr_lines": clean_text(upper_trim("orig_addr_lines")),
        "std_post_code": standardise_post_code("orig_post_code"),
        "std_email_id": standard_email(),
    }
    return with_email_parts(df).withColumns(identity_cols).drop(*STD_EMAIL)


def with_sentinels(df: DataFrame) -> DataFrame:
    """Fill null identity columns with their sentinel values."""
    return df.fillna(
        {f"std_{field}": sentinel for field, sentinel in SENTINELS.items()}
    )


def with_identity_key(df: DataFrame) -> DataFrame:
    """Add the identity as a single display string. It is not a join key, as values can contain semicolons."""
    return df.withColumn("uniq_string_key", concat_ws(";", *IDENTITY_COLUMNS))
