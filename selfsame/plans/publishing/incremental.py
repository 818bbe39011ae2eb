"""Incrementally update customers and details from new rows, with the same result as a full rebuild."""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sequence,
    split,
    unix_micros,
    when,
    zeroifnull,
)

from selfsame.functions.digests import identity_digest
from selfsame.functions.logic import has_lineage
from selfsame.functions.packing import pack_columns, unpack_columns
from selfsame.functions.text import lower_trim
from selfsame.functions.times import utc_date
from selfsame.model import (
    ADDRESS_LINES,
    REVERSED_IDENTITY_COLUMNS,
    IDENTITY_COLUMNS,
    LINEAGE_KEY,
    RAW_NAMES,
)
from selfsame.operators.dates import distinct_dates, is_in_dates
from selfsame.operators.layout import hash_bucket, in_buckets_of
from selfsame.operators.ordering import number_rows_in_partition_order
from selfsame.operators.reconcile import (
    ORIGINAL_COLUMNS,
    reconcile_feeds,
    rebuild_identity_columns,
)
from selfsame.operators.relational import lookup_join, union_all
from selfsame.operators.screening import (
    filter_candidates,
    flag_candidates,
    prefiltered_lookup_join,
)
from selfsame.sources.feeds import Feeds
from selfsame.sources.schemas import ORIGIN_SCHEMA, RAW_TABLES, string_columns_ddl
from selfsame.sources.scratch import as_table, materialise, scratch_scope
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import FolderWarehouse

# Identifies the unit that is rematched when a feed row arrives. An email without lineage forms its own match unit.
MATCH_UNIT_KEY = [*LINEAGE_KEY, "loose_email", "file_date"]
CUSTOMER_KEY = [*REVERSED_IDENTITY_COLUMNS, "bucket"]

# Identifies a delivered file and the raw table data file its rows were read from.
FILE_KEY = ["feed", "dl_filename", "data_file", "data_file_time"]
_DATA_FILE_SCHEMA = "data_file string, data_file_time timestamp"

# Customers with more details than this are salted across this many join keys. Their rows compress too well for
# Spark's size-based skew handling to split them.
_NUM_SALTS = 1024

# Spark formats the URI scheme of a path inconsistently.
_URI_SCHEME_PATTERN = r"^\w+:/+"

FEED_ROWS_SCHEMA = f"""
    feed string, {_DATA_FILE_SCHEMA}, file_date date, {ORIGIN_SCHEMA}, user_id bigint,
    {string_columns_ddl(*ADDRESS_LINES, "addr_locality_code", *RAW_NAMES, "email_id")}"""
CUSTOMERS_SCHEMA = f"customer_id bigint, {string_columns_ddl(*IDENTITY_COLUMNS)}, detail_rows bigint, bucket int"
DETAILS_SCHEMA = f"""
    customer_id bigint, file_date date, {ORIGIN_SCHEMA}, user_id bigint,
    {string_columns_ddl("loose_email", *RAW_NAMES, "orig_addr_lines", "orig_post_code", "email_id", *IDENTITY_COLUMNS)}"""
LEDGER_SCHEMA = f"feed string, dl_filename string, {_DATA_FILE_SCHEMA}, batch_id bigint, last_customer_id bigint"


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union the three raw tables, tagging each row with its ``feed`` and source data file."""
    file_path = regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "/").alias(
        "data_file"
    )
    modified_time = col("_metadata.file_modification_time").alias("data_file_time")
    tables = feeds.raw_tables().items()
    feed_rows = union_all(
        df.select("*", lit(table).alias("feed"), file_path, modified_time)
        for table, df in tables
    )
    return feed_rows.withColumn("file_date", utc_date("dl_file_timestamp"))


class CustomerStore:
    """A store of customers with stable ids, their details, the source feed rows and a ledger of processed files.

    An update rematches only the records with new feed rows. It reads only those records' dates and their identities'
    hash buckets from the store, and a small update shuffles only the rows it changes. It writes one version of each
    table, the ledger last. The ledger write commits the update, so an interrupted update has no effect. Concurrent
    updates to a store are not supported, and changes to the exclusion list apply only to records matched
    afterwards.
    """

    def __init__(self, warehouse: FolderWarehouse):
        open_table = partial(VersionedTable, warehouse, keep_history=False)
        self._pieces = open_table("pieces", FEED_ROWS_SCHEMA, cluster="file_date")
        self._customers = open_table(
            "customers", CUSTOMERS_SCHEMA, CUSTOMER_KEY, cluster="bucket"
        )
        self._details = open_table(
            "details", DETAILS_SCHEMA, MATCH_UNIT_KEY, cluster="file_date"
        )
        self._ledger = open_table("ledger", LEDGER_SCHEMA)

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 for a new store."""
        return self._ledger.latest_version()

    def customers(self) -> DataFrame:
        return self._customers.read(self.version()).drop("bucket")

    def details(self) -> DataFrame:
        return self._details.read(self.version())

    def processed_files(self) -> DataFrame:
        return self._ledger.read().select(*FILE_KEY)

    def add_new_files(self, feeds: Feeds) -> None:
        """Ingest data files that are not in the ledger or have since been rewritten. No other file is opened.

        Delivery filenames are not used, as late rows can arrive under a known name. The paths compared here come
        from the file listing that Spark already holds for any scan of the table.
        """
        feed_rows = union_feeds(feeds)
        ledger = self._ledger.read()
        unprocessed = []
        for feed, raw_df in feeds.raw_tables().items():
            is_this_feed = col("feed") == feed
            file_times = (
                ledger.filter(is_this_feed)
                .groupBy("data_file")
                .agg(unix_micros(F.max("data_file_time")))
            )
            feed_df = feed_rows.filter(is_this_feed)
            if processed_mtimes := dict(file_times.collect()):
                new_paths = {
                    re.sub(_URI_SCHEME_PATTERN, "/", path)
                    for path in raw_df.inputFiles()
                } - processed_mtimes.keys()
                is_new_file = array_contains(
                    split(lit("\n".join(new_paths)), "\n"), col("data_file")
                )
                feed_df = feed_df.filter(
                    is_new_file
                    | (unix_micros("data_file_time") > max(processed_mtimes.values()))
                )
            unprocessed.append(feed_df)
        self.add_pieces(union_all(unprocessed), feeds.exclusions)

    def add_pieces(
        self, feed_rows: DataFrame, exclusions: DataFrame, batch_id: int | None = None
    ) -> None:
        """Ingest rows from ``union_feeds``, skipping a streaming micro-batch that has already been processed.

        Duplicates of stored rows do not change any customer or detail.
        """
        base_version = self.version()
        last_id, last_batch_id = (
            self._ledger.read()
            .agg(F.max("last_customer_id"), F.max("batch_id"))
            .first()
        )
        if batch_id is not None and batch_id == last_batch_id:
            return
        new_rows = self._pieces.write(base_version + 1, feed_rows)
        if new_rows.isEmpty():
            return
        with scratch_scope():
            changes = (
                _build_new_details(new_rows, exclusions)
                if base_version < 0
                else self._rematch(base_version, new_rows, exclusions)
            )
            last_id = self._apply(base_version, as_table(changes), last_id or 0)
        high_water_marks = {
            "last_customer_id": lit(last_id).cast("bigint"),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        self._ledger.write(
            base_version + 1,
            new_rows.select(*FILE_KEY).distinct().withColumns(high_water_marks),
        )

    def _rematch(
        self, base_version: int, new_rows: DataFrame, exclusions: DataFrame
    ) -> DataFrame:
        """Return the details to insert (``change`` 1) and retract (-1) for the match units in ``new_rows``."""
        affected_units = as_table(
            _with_match_unit_key(new_rows).select(*MATCH_UNIT_KEY).distinct()
        )
        date_filter = isnull("file_date") | is_in_dates(
            distinct_dates(affected_units, "file_date"), "file_date"
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return prefiltered_lookup_join(
                df.filter(date_filter), affected_units, MATCH_UNIT_KEY, "left_semi"
            )

        stored_rows = materialise(
            filter_affected(_with_match_unit_key(self._pieces.read(base_version)))
        )
        retractions = self._details.read(base_version, filter_affected).select(
            *MATCH_UNIT_KEY, *IDENTITY_COLUMNS, lit(-1).alias("change")
        )
        return union_all(
            [
                _build_new_details(union_all([new_rows, stored_rows]), exclusions),
                retractions,
            ]
        )

    def _apply(self, base_version: int, changes: DataFrame, last_id: int) -> int:
        """Write the next version of customers and details, and return the highest id assigned so far."""
        affected = self._affected_customers(base_version, changes)
        new_identities = affected.filter("customer_id IS NULL").drop("customer_id")
        new_customers = number_rows_in_partition_order(
            new_identities, "customer_id", last_id + 1, as_table
        )
        customers = union_all(
            [affected.filter("customer_id IS NOT NULL"), new_customers]
        )

        to_delete = affected.filter("detail_rows = 0")
        upserted = self._customers.write(
            base_version + 1, customers.filter("detail_rows > 0"), removed=to_delete
        )
        new_details = _with_customer_id(changes.filter("change > 0"), upserted)
        self._details.write(
            base_version + 1, new_details, removed=changes.filter("change < 0")
        )
        return last_id + new_customers.count()

    def _affected_customers(self, base_version: int, changes: DataFrame) -> DataFrame:
        """Return each identity in ``changes`` with its updated ``detail_rows`` and its existing id, if any."""
        deltas = changes.groupBy(*IDENTITY_COLUMNS, hash_bucket(*IDENTITY_COLUMNS)).agg(
            F.sum("change").alias("change")
        )
        if base_version < 0:
            return deltas.selectExpr(
                *CUSTOMER_KEY, "change AS detail_rows", "bigint(NULL) AS customer_id"
            )
        deltas = as_table(deltas)
        bucket_filter = in_buckets_of(deltas)
        existing = as_table(
            self._customers.read(
                base_version,
                lambda df: filter_candidates(
                    df.filter(bucket_filter), deltas, CUSTOMER_KEY
                ),
            )
        )
        new_count = zeroifnull("detail_rows") + col("change")
        return as_table(
            prefiltered_lookup_join(deltas, existing, CUSTOMER_KEY)
            .withColumn("detail_rows", new_count)
            .drop("change")
        )


def _with_customer_id(details: DataFrame, customers: DataFrame) -> DataFrame:
    """Join ids on the identity digest, salting skewed keys, and rebuild the identity columns after the shuffle."""
    ids = customers.select(
        "customer_id",
        identity_digest(),
        (col("detail_rows") > _NUM_SALTS).alias("is_large"),
    )
    skewed_ids = ids.filter("is_large")
    join_key = ["identity_digest"]
    all_salts = explode(
        sequence(lit(0), when(col("salted"), _NUM_SALTS - 1).otherwise(0))
    )
    row_salt = when(
        col("salted"), pmod(F.hash(*MATCH_UNIT_KEY), lit(_NUM_SALTS))
    ).otherwise(0)
    salted_ids = flag_candidates(ids, skewed_ids, join_key, "salted").select(
        "customer_id", *join_key, all_salts.alias("salt")
    )
    salted_details = flag_candidates(
        details.select("*", identity_digest()), skewed_ids, join_key, "salted"
    ).withColumn("salt", row_salt)
    joined = unpack_columns(
        lookup_join(
            pack_columns(salted_details, ORIGINAL_COLUMNS),
            salted_ids,
            [*join_key, "salt"],
            "inner",
        ),
        ORIGINAL_COLUMNS,
    )
    return rebuild_identity_columns(joined).withColumn(
        "file_date", utc_date("dl_file_timestamp")
    )


def _build_new_details(feed_rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    feeds = Feeds(
        *(feed_rows.filter(col("feed") == table) for table in RAW_TABLES), exclusions
    )
    details = _with_match_unit_key(reconcile_feeds(feeds))
    return details.withColumns(
        {"file_date": utc_date("dl_file_timestamp"), "change": lit(1)}
    )


def _with_match_unit_key(df: DataFrame) -> DataFrame:
    return df.withColumn("loose_email", when(~has_lineage(), lower_trim("email_id")))
