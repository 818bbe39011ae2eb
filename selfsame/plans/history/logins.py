"""Address history and customer crosswalk for source system logins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from selfsame.functions.logic import has_lineage, is_true
from selfsame.functions.times import period_start
from selfsame.model import (
    REVERSED_IDENTITY_COLUMNS,
    IDENTITY_COLUMNS,
    LINEAGE_KEY,
    STD_ADDRESS,
)
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import count_by, lookup_join
from selfsame.operators.standardise import (
    filter_usable_locations,
    with_standard_address,
)
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import RAW_LOCATION
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table


def get_login_address_events(locations: DataFrame) -> DataFrame:
    """Return each usable ``address`` recorded for a login, with its ``seen_at`` timestamp. Duplicates are kept."""
    return (
        with_standard_address(filter_usable_locations(locations))
        .filter(isnotnull("user_id") & isnotnull("dl_file_timestamp"))
        .select(
            "user_id",
            col("dl_file_timestamp").alias("seen_at"),
            struct(*STD_ADDRESS).alias("address"),
        )
    )


def user_address_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each login's address validity periods, distinguishing address changes from repeat orders.

    Timestamp ties resolve to the minimum address. Periods are merged within each hour first. Only the first and
    last period of an hour can extend into another, so a login's window partition has at most two rows per hour,
    even for the guest login.
    """
    events = (
        get_login_address_events(read_table(spark, source, RAW_LOCATION))
        .groupBy("user_id", col("seen_at").alias("valid_from"))
        .agg(F.min("address").alias("address"), lit(1).alias("sighting_count"))
        .withColumns(
            {
                "hour": period_start("valid_from", hours=1),
                "valid_to": lit(None).cast("timestamp"),
            }
        )
    )
    is_interior_period = (col("period_no") > 1) & isnotnull("valid_to")
    hourly_periods = _merge_periods(events).withColumn(
        "hour", when(is_interior_period, col("hour"))
    )
    return _merge_periods(hourly_periods).select(
        "user_id", "valid_from", "valid_to", "address.*", "sighting_count"
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Per login and ``hour``, close each open period when the next starts, or merge them if the address is the same."""
    window = Window.partitionBy("user_id", "hour").orderBy("valid_from")
    is_continuation = lag("valid_to").over(window).isNull() & (
        lag("address").over(window) == col("address")
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(window))
    return (
        periods.withColumns(
            {"is_start": ~is_true(is_continuation), "valid_to": valid_to}
        )
        .withColumn(
            "period_no",
            count_if("is_start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("user_id", "hour", "period_no", "address")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("sighting_count").alias("sighting_count"),
        )
    )


def user_customer_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Map each login to the customers its records resolve to. The published details do not retain this mapping."""
    feeds = read_feeds(spark, source)
    logins = (
        feeds.accounts.filter(has_lineage() & isnotnull("user_id"))
        .select(*LINEAGE_KEY, "user_id")
        .distinct()
    )
    identities = (
        reconcile_feeds(feeds)
        .filter(has_lineage())
        .select(*LINEAGE_KEY, *IDENTITY_COLUMNS)
    )
    links = materialise(
        identities.join(logins.hint("merge"), LINEAGE_KEY)
        .distinct()
        .groupBy("user_id", *IDENTITY_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            F.min("dl_file_timestamp").alias("first_seen"),
            F.max("dl_file_timestamp").alias("last_seen"),
        )
    )
    with_customer_counts = lookup_join(
        links, count_by(links, ["user_id"], "customers_of_user"), ["user_id"]
    )
    return lookup_join(
        with_customer_counts,
        count_by(links, IDENTITY_COLUMNS, "users_of_customer"),
        REVERSED_IDENTITY_COLUMNS,
    )
