"""Contact feed monitoring. Each job resumes from its checkpoint when restarted with the same ``target``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, when

from selfsame.functions.emails import has_at_sign, is_missing_email
from selfsame.functions.logic import has_lineage
from selfsame.functions.times import gap_exceeds_hours, period_start
from selfsame.operators.layout import hash_bucket, in_buckets_of
from selfsame.operators.relational import deduplicate_by_key
from selfsame.operators.standardise import (
    EMAIL_DEDUP_KEY,
    flag_excluded_emails,
    filter_usable_emails,
)
from selfsame.sources.schemas import EMAIL_EXCLUSIONS, RAW_CONTACT
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import open_folder, read_table
from selfsame.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    for_each_batch,
    read_stream,
    upsert_into_table,
)

QUALITY_SCHEMA = """
    dl_file_prefix string, hour_start timestamp, row_count bigint, missing_count bigint, excluded_count bigint,
    no_domain_count bigint, usable_count bigint"""
SLOTS_SCHEMA = "bucket int, email string, slot timestamp, first_event timestamp, last_event timestamp, events bigint"
BURSTS_SCHEMA = (
    "email string, burst_start timestamp, burst_end timestamp, record_count bigint"
)


def stream_feed_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``feed_quality``: counts of missing, excluded, malformed and usable emails by source and hour."""
    contacts = read_stream(spark, source, RAW_CONTACT, pace).filter(
        isnotnull("dl_file_timestamp")
    )
    email_status = (
        when(is_missing_email("email"), "missing")
        .when(col("is_listed"), "excluded")
        .when(~has_at_sign("email"), "no_domain")
        .otherwise("usable")
    )
    statuses = ("missing", "excluded", "no_domain", "usable")
    counts = (
        flag_excluded_emails(contacts, read_table(spark, source, EMAIL_EXCLUSIONS))
        .withColumn("verdict", email_status)
        .groupBy(
            "dl_file_prefix",
            period_start("dl_file_timestamp", hours=1).alias("hour_start"),
        )
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("verdict") == status).alias(f"{status}_count")
                for status in statuses
            ),
        )
    )
    key = ["dl_file_prefix", "hour_start"]
    table = VersionedTable(
        open_folder(spark, target),
        "feed_quality",
        QUALITY_SCHEMA,
        key,
        keep_history=False,
    )
    return upsert_into_table(counts, table, pace)


def stream_shared_email_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    gap_hours: int = 6,
    min_records: int = 3,
) -> DataFrame:
    """Maintain ``email_bursts``: sessions of records that share a non-excluded email, at most ``gap_hours`` apart.

    Events are pre-aggregated into slots (tumbling windows of ``gap_hours``), within which they always belong to
    the same burst. Each email's slots are then sessionised into bursts, and even a hot key has only a few slots per
    day. Unlike a session window, this never drops late events or shuffles all of an email's events into one task.
    Each micro-batch reads only the hash buckets of the emails it changed.
    """
    folder = open_folder(spark, target)
    key = ["bucket", "email", "slot"]
    slots_table = VersionedTable(
        folder, "email_slots", SLOTS_SCHEMA, key, cluster="bucket", keep_history=False
    )
    bursts_table = VersionedTable(
        folder, "email_bursts", BURSTS_SCHEMA, ["email"], keep_history=False
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_slots = slots_table.write(
            batch_id, batch_df.select("*", hash_bucket("email"))
        )
        bucket_filter = in_buckets_of(changed_slots)
        affected_slots = slots_table.read(
            batch_id,
            lambda df: df.filter(bucket_filter).join(
                changed_slots, "email", "left_semi"
            ),
        )
        # Bursts only grow or merge, so an email with a stored burst always has replacement rows and needs no delete.
        bursts_table.write(
            batch_id,
            _sessionise_slots(affected_slots, gap_hours).filter(
                col("record_count") >= min_records
            ),
        )

    contacts = read_stream(spark, source, RAW_CONTACT, pace).filter(has_lineage())
    events = filter_usable_emails(
        contacts, read_table(spark, source, EMAIL_EXCLUSIONS)
    ).select(*EMAIL_DEDUP_KEY)
    slot_aggregates = (
        deduplicate_by_key(events, EMAIL_DEDUP_KEY)
        .groupBy(
            col("email_id").alias("email"),
            period_start("dl_file_timestamp", gap_hours).alias("slot"),
        )
        .agg(
            F.min("dl_file_timestamp").alias("first_event"),
            F.max("dl_file_timestamp").alias("last_event"),
            count("*").alias("events"),
        )
    )
    for_each_batch(slot_aggregates, process_batch, folder, bursts_table.name, pace)
    return bursts_table.read()


def _sessionise_slots(slots: DataFrame, gap_hours: int) -> DataFrame:
    email_window = Window.partitionBy("email").orderBy("slot")
    follows_gap = gap_exceeds_hours(
        lag("last_event").over(email_window), "first_event", gap_hours
    )
    return (
        slots.withColumn("follows_gap", follows_gap)
        .withColumn("burst", count_if("follows_gap").over(email_window))
        .groupBy("email", "burst")
        .agg(
            F.min("first_event").alias("burst_start"),
            F.max("last_event").alias("burst_end"),
            F.sum("events").alias("record_count"),
        )
        .drop("burst")
    )
