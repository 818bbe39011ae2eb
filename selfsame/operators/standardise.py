"""Standardise raw addresses, names and emails for matching.

Unusable rows are filtered at the scan and the rest are deduplicated, so that the join inputs have no duplicates.
The same functions support batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, upper, when, xxhash64

from selfsame.functions.addresses import (
    is_usable_post_code,
    concat_address_lines,
    standardise_post_code,
)
from selfsame.functions.emails import (
    clean_email_part,
    domain_part,
    has_at_sign,
    local_part,
    standard_email,
)
from selfsame.functions.logic import all_of, all_present, has_lineage, is_true
from selfsame.functions.phonetic import match_rating_code
from selfsame.functions.text import (
    clean_text,
    collapse_spaces,
    is_not_blank,
    is_present,
    lower_trim,
    upper_trim,
)
from selfsame.model import (
    ADDRESS_LINES,
    CLEAN_NAMES,
    LINEAGE_KEY,
    NO_REPAIRS,
    RAW_NAMES,
    Repairs,
)
from selfsame.operators.relational import lookup_join, deduplicate_by_key

# Deduplication is case-insensitive for addresses and emails, but case-sensitive for names.
# Punctuation is always significant.
ADDRESS_DEDUP_KEY = [*LINEAGE_KEY, "upper_lines", "std_post_code"]
NAME_DEDUP_KEY = [*LINEAGE_KEY, *RAW_NAMES]
EMAIL_DEDUP_KEY = [*LINEAGE_KEY, "email_id"]

# Used in place of the lineage key when joining emails to the names of the same record.
EMAIL_JOIN_KEY = ["pairing_timestamp", "pairing_prefix", "pairing_line_no"]

_ORIGINAL_ADDRESS = ["orig_addr_lines", "orig_post_code"]
_NAME_COLUMNS = [*CLEAN_NAMES, "std_addr_lines", "std_post_code", "user_id", *RAW_NAMES]
_NAME_SOURCE_COLUMNS = [*_ORIGINAL_ADDRESS, "dl_filename", *LINEAGE_KEY]


def repartition_by_lineage(df: DataFrame) -> DataFrame:
    """Keep the rows with a complete lineage key and repartition by that key."""
    return df.filter(has_lineage()).repartition(*LINEAGE_KEY)


def filter_usable_locations(
    locations: DataFrame, for_pairing: bool = False
) -> DataFrame:
    """Return the addresses with a usable postcode, both as entered and as ``upper_lines``. Duplicates are kept.

    ``for_pairing`` applies ``repartition_by_lineage`` while rows are smallest: after concatenation, before cleaning.
    """
    usable = locations.filter(is_usable_post_code("addr_locality_code")).select(
        *LINEAGE_KEY,
        "dl_filename",
        "user_id",
        concat_address_lines(*ADDRESS_LINES).alias("orig_addr_lines"),
        col("addr_locality_code").alias("orig_post_code"),
    )
    return (repartition_by_lineage(usable) if for_pairing else usable).withColumns(
        {
            "upper_lines": upper_trim("orig_addr_lines"),
            "std_post_code": standardise_post_code("orig_post_code"),
        }
    )


def with_standard_address(addresses: DataFrame) -> DataFrame:
    """Add ``std_addr_lines`` to rows from ``filter_usable_locations``."""
    return addresses.withColumn("std_addr_lines", clean_text("upper_lines"))


def match_locations(locations: DataFrame, for_pairing: bool = False) -> DataFrame:
    """Return the usable addresses, standardised and deduplicated within each record."""
    addresses = with_standard_address(
        deduplicate_by_key(
            filter_usable_locations(locations, for_pairing), ADDRESS_DEDUP_KEY
        )
    )
    return addresses.select(
        *LINEAGE_KEY,
        "dl_filename",
        "user_id",
        "std_addr_lines",
        *_ORIGINAL_ADDRESS,
        "std_post_code",
    )


def has_full_name() -> Column:
    """Check whether a raw account has a title, a first name and a last name."""
    return all_of(
        is_not_blank(column) for column in ("title", "first_name", "last_name")
    )


def is_usable_account() -> Column:
    """Check whether a raw account qualifies for exact matching. Middle names may be empty, but nulls never match."""
    return has_full_name() & isnotnull("middle_names")


def match_names(
    accounts: DataFrame, addresses: DataFrame, repairs: Repairs = NO_REPAIRS
) -> DataFrame:
    """Pair each cleaned name with each address of its record; ``addresses`` come from ``match_locations``."""
    is_usable = has_full_name() if repairs.keep_null_middle else is_usable_account()
    names = join_names_to_addresses(
        _distinct_names(accounts.filter(is_usable)), addresses
    )
    if repairs.keep_null_middle:
        names = names.fillna({"upr_mname": ""})
    if repairs.collapse_spaces:
        names = names.withColumns(
            {
                column: collapse_spaces(column)
                for column in (*CLEAN_NAMES, "std_addr_lines")
            }
        )
    if repairs.drop_empty_names:
        names = names.filter(all_present("upr_title", "upr_fname", "upr_lname"))
    return names.select(*_NAME_COLUMNS, *_NAME_SOURCE_COLUMNS)


def match_names_by_sound(accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Like ``match_names``, but add the match rating code of the full name and keep null middle names."""
    names = join_names_to_addresses(
        _distinct_names(accounts.filter(has_full_name())), addresses
    )
    phonetic_code = match_rating_code(
        concat_ws("", "upr_title", "upr_fname", "upr_lname", "upr_mname")
    )
    return names.select(
        *_NAME_COLUMNS, phonetic_code.alias("name_str_mri"), *_NAME_SOURCE_COLUMNS
    )


def _distinct_names(accounts: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        accounts.filter(has_lineage()).select(
            *NAME_DEDUP_KEY, "dl_filename", "user_id"
        ),
        NAME_DEDUP_KEY,
    )


def join_names_to_addresses(names: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join deduplicated names and addresses on the lineage key, and add the cleaned names.

    Both sides grow with the feeds, but compress so well that Spark may try to broadcast millions of addresses.
    The merge hint prevents that, and leaves the rows sorted by lineage key for the join with the emails.
    """
    joined = names.join(
        addresses.drop("dl_filename", "user_id").hint("merge"), LINEAGE_KEY
    )
    return joined.withColumns(
        {clean: clean_text(upper(raw)) for raw, clean in zip(RAW_NAMES, CLEAN_NAMES)}
    )


def normalise_exclusions(exclusions: DataFrame, output_col: str) -> DataFrame:
    """Return the exclusion list, trimmed and lower-cased, as ``output_col``. Duplicates are kept."""
    return exclusions.filter(isnotnull("email_address")).select(
        lower_trim("email_address").alias(output_col)
    )


def drop_excluded_emails(df: DataFrame, email: str, exclusions: DataFrame) -> DataFrame:
    """Drop the rows where the column named by ``email`` is on the exclusion list."""
    return lookup_join(
        df, normalise_exclusions(exclusions, email), [email], "left_anti"
    )


def flag_excluded_emails(contacts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add ``email``, the trimmed and lower-cased ``email_id``, and the exclusion flag ``is_listed``."""
    excluded_emails = (
        normalise_exclusions(exclusions, "email")
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    flagged = lookup_join(
        contacts.withColumn("email", lower_trim("email_id")), excluded_emails, ["email"]
    )
    return flagged.withColumn("is_listed", is_true("is_listed"))


def filter_usable_emails(contacts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the trimmed, lower-cased emails that contain an ``@`` and are not excluded. Duplicates are kept."""
    emails = contacts.filter(has_at_sign("email_id")).select(
        *LINEAGE_KEY, "dl_filename", lower_trim("email_id").alias("email_id")
    )
    return drop_excluded_emails(emails, "email_id", exclusions)


def with_email_parts(emails: DataFrame, email: str = "email_id") -> DataFrame:
    """Add the cleaned local part and domain of the trimmed, lower-cased column ``email``."""
    return emails.withColumns(
        {
            "std_email_str": clean_email_part(local_part(email)),
            "std_email_domain": clean_email_part(domain_part(email)),
        }
    )


def with_email_join_key(emails: DataFrame) -> DataFrame:
    """Add the ``EMAIL_JOIN_KEY`` columns if missing. They equal the lineage key when it has no nulls.

    Emails with a null in their key match nothing, but would skew the shuffle towards a few tasks, and Spark cannot
    split skewed partitions in a full outer join. They get a null timestamp and a salted line number instead.
    """
    if set(EMAIL_JOIN_KEY) <= set(emails.columns):
        return emails
    timestamp, prefix, line_no = (
        when(has_lineage(), col(column)) for column in LINEAGE_KEY
    )
    return emails.withColumns(
        dict(
            zip(
                EMAIL_JOIN_KEY,
                [timestamp, prefix, line_no.otherwise(xxhash64(*EMAIL_DEDUP_KEY))],
            )
        )
    )


def match_emails(
    contacts: DataFrame,
    exclusions: DataFrame,
    repairs: Repairs = NO_REPAIRS,
    for_pairing: bool = False,
) -> DataFrame:
    """Return the usable emails, deduplicated within each record, with their cleaned local part and domain.

    ``for_pairing`` adds ``EMAIL_JOIN_KEY`` and repartitions by it, avoiding a shuffle in the join with the names.
    """
    usable = filter_usable_emails(contacts, exclusions)
    dedup_key = EMAIL_DEDUP_KEY
    if for_pairing:
        usable = with_email_join_key(usable).repartition(*EMAIL_JOIN_KEY)
        dedup_key = [*EMAIL_JOIN_KEY, *EMAIL_DEDUP_KEY]
    emails = with_email_parts(deduplicate_by_key(usable, dedup_key))
    if repairs.require_domain:
        emails = emails.filter(is_present("std_email_domain"))
    if repairs.exclude_after_cleaning:
        emails = drop_excluded_emails(
            emails.withColumn("cleaned", standard_email()), "cleaned", exclusions
        ).drop("cleaned")
    return emails
