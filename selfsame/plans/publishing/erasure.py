"""Process erasure requests: delete customers from the published tables and suppress them in all later runs.

The erasure list is stored alongside the published tables as digests, so it contains no names or emails.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    instr,
    isnotnull,
    lit,
    sha2,
    to_json,
    when,
)

from selfsame.functions.emails import normalise_email, standard_email
from selfsame.functions.logic import any_of, has_lineage
from selfsame.functions.text import empty_to_null
from selfsame.model import IDENTITY_COLUMNS, LINEAGE_KEY, MAX_SURNAMES, PUBLISHED_KEY
from selfsame.operators.dates import distinct_dates, is_in_dates
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import lookup_join, union_all
from selfsame.operators.screening import (
    filter_candidates,
    flag_candidates,
    prefiltered_lookup_join,
)
from selfsame.operators.standardise import filter_usable_emails, with_email_parts
from selfsame.plans.publishing.tables import PUBLISHED_TABLES, overwrite_date_partitions
from selfsame.sources.feeds import Feeds
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.scratch import as_table, scratch_scope
from selfsame.sources.warehouse import Warehouse

ERASURE_LIST = "erasure_list"
IGNORED_REQUESTS = "ignored_erasure_requests"

# Kinds of erasure list entry. A shared email does not identify an individual. It is recorded because erasing some
# of its users could otherwise make it look like a personal email in the next run.
ERASED_EMAIL = "email"
ERASED_IDENTITY = "identity"
SHARED_EMAIL = "shared_email"


class ErasureList:
    """Suppression list with the ``kind`` and ``digest`` of everything erased from a pair of published tables."""

    def __init__(self, published: Warehouse):
        self._published = published

    def entries(self) -> DataFrame:
        schema = "kind string, digest string"
        if not self._published.exists(ERASURE_LIST):
            return self._published.spark.createDataFrame([], schema).limit(0)
        return self._published.read(ERASURE_LIST, schema)

    def size(self) -> int:
        """Return the number of entries, which never decreases."""
        return self.entries().count() if self._published.exists(ERASURE_LIST) else 0

    def add(self, entries: DataFrame) -> None:
        self._published.append(ERASURE_LIST, as_table(entries.subtract(self.entries())))

    def listed(self, kind: str) -> DataFrame:
        return self.entries().filter(col("kind") == kind).select("digest")

    def screen_identities(self, df: DataFrame) -> DataFrame:
        """Drop rows whose identity or standardised email has been erased."""
        return self._without(
            df,
            {
                ERASED_IDENTITY: _identity_digest(),
                ERASED_EMAIL: _email_digest("std_email_id"),
            },
        )

    def screen_emails(self, df: DataFrame, email: str) -> DataFrame:
        """Drop rows with an erased address in the column named by ``email``."""
        return self._without(df, {ERASED_EMAIL: _email_digest(email)})

    def apply(self) -> None:
        """Delete erased identities and emails from both published tables, rewriting only the affected partitions.

        Details are rewritten first, so that after an interruption the customers still identify the details to delete.
        """
        customers = self._published.read(PUBLISHED_CUSTOMERS)
        details = self._published.read(PUBLISHED_DETAILS)
        identity_matches = self._only(customers, ERASED_IDENTITY, _identity_digest())
        email_matches = self._only(
            customers, ERASED_EMAIL, _email_digest("std_email_id")
        )
        erased_keys = as_table(
            union_all([identity_matches, email_matches])
            .select(*PUBLISHED_KEY)
            .distinct()
        )
        detail_key_matches = prefiltered_lookup_join(
            details, erased_keys, PUBLISHED_KEY, "left_semi"
        )
        detail_email_matches = self._only(
            details, ERASED_EMAIL, _email_digest("orig_email_id")
        )

        if dates := distinct_dates(
            union_all([detail_key_matches, detail_email_matches])
        ):
            remaining = prefiltered_lookup_join(
                details.filter(is_in_dates(dates)),
                erased_keys,
                PUBLISHED_KEY,
                "left_anti",
            )
            overwrite_date_partitions(
                self._published,
                PUBLISHED_DETAILS,
                dates,
                self.screen_emails(remaining, "orig_email_id"),
            )
        if dates := distinct_dates(erased_keys):
            remaining = prefiltered_lookup_join(
                customers.filter(is_in_dates(dates)),
                erased_keys,
                PUBLISHED_KEY,
                "left_anti",
            )
            overwrite_date_partitions(
                self._published, PUBLISHED_CUSTOMERS, dates, remaining
            )

    def _only(self, df: DataFrame, kind: str, digest: Column) -> DataFrame:
        return prefiltered_lookup_join(
            df.withColumn("digest", digest), self.listed(kind), ["digest"], "left_semi"
        ).drop("digest")

    def _without(self, df: DataFrame, digests: dict[str, Column]) -> DataFrame:
        """Drop rows with any digest listed under its kind. Only candidate matches are shuffled."""
        if not self._published.exists(ERASURE_LIST):
            return df
        flagged = df
        for kind, digest in digests.items():
            flagged = flag_candidates(
                flagged.withColumn("digest", digest),
                self.listed(kind),
                ["digest"],
                f"_{kind}",
            )
        is_candidate = any_of(col(f"_{kind}") for kind in digests)
        candidates = flagged.filter(is_candidate)
        for kind, digest in digests.items():
            candidates = lookup_join(
                candidates.withColumn("digest", digest),
                self.listed(kind),
                ["digest"],
                "left_anti",
            )
        return union_all([flagged.filter(~is_candidate), candidates]).select(
            *df.columns
        )


@scratch_scope()
def erase_customers(
    published: Warehouse, feeds: Feeds, requests: DataFrame
) -> DataFrame:
    """Erase the customers matching the requested emails and logins, and return the ignored request fields.

    An email request erases every identity with that email. A login request erases the named identities in its
    records, and their emails. Malformed and excluded emails are ignored, as are emails and logins with more than
    ``MAX_SURNAMES`` surnames, which would erase unrelated people. These are reported in ``ignored_erasure_requests``.
    The erasure list is written before any deletion, so rerunning completes an interrupted erasure.
    """
    published.require_dated(*PUBLISHED_TABLES)
    erasure_list = ErasureList(published)
    accounts = feeds.accounts.filter(has_lineage()).select(*LINEAGE_KEY, "user_id")
    records = as_table(
        prefiltered_lookup_join(
            accounts, requests.select("user_id").dropna(), ["user_id"], "left_semi"
        ).distinct()
    )
    login_identities = as_table(
        _get_record_identities(records, feeds)
        .join(records, LINEAGE_KEY)
        .drop(*LINEAGE_KEY)
    )
    shared_logins = as_table(_find_hub_keys(login_identities, "user_id"))
    requested_identities = lookup_join(
        login_identities, shared_logins, ["user_id"], "left_anti"
    )

    requested_emails = union_all(
        [
            requests.selectExpr("email_address AS email"),
            requested_identities.selectExpr("std_email_id AS email"),
        ]
    )
    emails = as_table(
        _validate_email_requests(
            requested_emails,
            feeds,
            published.read(PUBLISHED_CUSTOMERS),
            erasure_list.listed(SHARED_EMAIL),
        )
    )
    entries = {
        ERASED_IDENTITY: requested_identities.filter(isnotnull("std_lname")).select(
            _identity_digest()
        ),
        ERASED_EMAIL: emails.filter("reason IS NULL"),
        SHARED_EMAIL: emails.filter("reason = 'shared'"),
    }
    erasure_list.add(
        union_all(
            df.select(lit(kind).alias("kind"), "digest") for kind, df in entries.items()
        )
    )
    erasure_list.apply()

    email_requests = lookup_join(
        requests.select("request_id", _email_digest("email_address")),
        emails,
        ["digest"],
        "inner",
    )
    shared_login_requests = lookup_join(
        requests, shared_logins, ["user_id"], "left_semi"
    )
    ignored = [
        email_requests.filter("reason IS NOT NULL").selectExpr(
            "request_id", "'email_address' AS field", "reason"
        ),
        shared_login_requests.selectExpr(
            "request_id", "'user_id' AS field", "'shared' AS reason"
        ),
    ]
    return published.overwrite(IGNORED_REQUESTS, union_all(ignored))


def _get_record_identities(records: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the lineage key and identity of each reconciled row of ``records``, plus a few false positives."""
    return reconcile_feeds(
        feeds.map_raw(lambda df: filter_candidates(df, records, LINEAGE_KEY))
    ).select(*LINEAGE_KEY, *IDENTITY_COLUMNS)


def _validate_email_requests(
    requested_emails: DataFrame,
    feeds: Feeds,
    customers: DataFrame,
    known_shared: DataFrame,
) -> DataFrame:
    """Return the ``digest`` of each distinct ``email`` and the ``reason`` to ignore it, or null if it is valid."""
    emails = as_table(
        requested_emails.dropna()
        .select(normalise_email("email").alias("bare"), _email_digest("email"))
        .distinct()
    )
    contacts = with_email_parts(
        filter_usable_emails(feeds.contacts, feeds.exclusions)
    ).withColumn("email", standard_email())
    records = as_table(
        filter_candidates(
            contacts.select(*LINEAGE_KEY, _email_digest("email")), emails, ["digest"]
        ).drop("digest")
    )
    identities = union_all(
        [_get_record_identities(records, feeds), customers.select(*IDENTITY_COLUMNS)]
    )
    email_users = prefiltered_lookup_join(
        identities.select("std_lname", _email_digest("std_email_id")),
        emails,
        ["digest"],
        "left_semi",
    )
    digests_by_flag = {
        "is_shared": union_all([_find_hub_keys(email_users, "digest"), known_shared]),
        "is_listed": feeds.exclusions.select(_email_digest("email_address")),
    }
    for flag, digests in digests_by_flag.items():
        emails = emails.join(
            digests.distinct().withColumn(flag, lit(True)), "digest", "left"
        )
    malformed_reason = when(instr("bare", "@") <= 1, "malformed")
    reason = malformed_reason.when(col("is_listed"), "excluded").when(
        col("is_shared"), "shared"
    )
    return emails.select("digest", reason.alias("reason"))


def _find_hub_keys(identities: DataFrame, key: str) -> DataFrame:
    surname_counts = identities.groupBy(key).agg(
        count_distinct(empty_to_null("std_lname")).alias("surnames")
    )
    return surname_counts.filter(col("surnames") > MAX_SURNAMES).select(key)


def _email_digest(email: str) -> Column:
    return sha2(normalise_email(email), 256).alias("digest")


def _identity_digest() -> Column:
    return sha2(to_json(array(*IDENTITY_COLUMNS)), 256).alias("digest")
