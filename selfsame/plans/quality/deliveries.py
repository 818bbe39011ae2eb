"""Delivery checks for missing, incomplete and resent source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from selfsame.functions.logic import has_lineage
from selfsame.functions.times import gap_exceeds_hours
from selfsame.model import LINEAGE_KEY, SOURCE_FILE_KEY
from selfsame.operators.lines import (
    count_lines,
    line_bit,
    bitmap_to_line_ranges,
    line_word_index,
)
from selfsame.operators.ordering import sorted_neighbour_pairs
from selfsame.operators.relational import union_all
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import LANDED_FILES
from selfsame.sources.scratch import as_table
from selfsame.sources.warehouse import read_table


def file_load_reconciliation(
    spark: SparkSession, source: str, late_after_hours: int = 24
) -> DataFrame:
    """Reconcile each file's loaded line count with its earliest entry in the delivery log.

    The status is one of ``unlogged``, ``not_loaded``, ``undeclared``, ``short``, ``over`` or ``complete``.
    """
    loaded_counts = (
        _read_all_feed_rows(spark, source)
        .filter(isnotnull("dl_filename"))
        .groupBy("dl_filename", line_word_index())
        .agg(bit_or(line_bit()).alias("lines"))
        .groupBy("dl_filename")
        .agg(count_lines("lines").alias("loaded_lines"))
    )
    negated_landed_at = -unix_micros("landed_at")
    first_entry = F.max(
        struct(negated_landed_at, "declared_lines", "dl_file_timestamp", "landed_at")
    ).alias("entry")
    log_entries = (
        read_table(spark, source, LANDED_FILES).groupBy("dl_filename").agg(first_entry)
    )
    status = (
        when(isnull("landed_at"), "unlogged")
        .when(isnull("loaded_lines"), "not_loaded")
        .when(isnull("declared_lines"), "undeclared")
        .when(col("loaded_lines") < col("declared_lines"), "short")
        .when(col("loaded_lines") > col("declared_lines"), "over")
        .otherwise("complete")
    )
    return loaded_counts.join(
        log_entries.select("dl_filename", "entry.*"), "dl_filename", "full_outer"
    ).select(
        "dl_filename",
        "landed_at",
        "declared_lines",
        zeroifnull("loaded_lines").alias("loaded_lines"),
        gap_exceeds_hours("dl_file_timestamp", "landed_at", late_after_hours).alias(
            "is_late"
        ),
        status.alias("status"),
    )


def missing_line_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Find the line ranges of each source file that are missing from all raw tables and need to be resent."""
    # Add a sentinel line 0 to every file so that missing leading lines also show up as a gap.
    bitmaps = (
        _read_all_feed_rows(spark, source)
        .filter(has_lineage() & (col("dl_line_no") >= 1))
        .withColumn("dl_line_no", explode(array("dl_line_no", lit(0))))
        .groupBy(*SOURCE_FILE_KEY, line_word_index())
        .agg(bit_or(line_bit()).alias("lines"))
    )
    line_ranges = bitmap_to_line_ranges(bitmaps, "lines")
    # Every file's first range starts at 0, so no gap is reported across a file boundary.
    return (
        sorted_neighbour_pairs(
            line_ranges, [*SOURCE_FILE_KEY, "first_line"], line_ranges.columns, reach=1
        )
        .filter("a.last_line < b.first_line - 1")
        .selectExpr(
            "a.dl_file_prefix",
            "a.dl_file_timestamp",
            "a.last_line + 1 AS first_missing",
            "b.first_line - 1 AS last_missing",
            "b.first_line - 1 - a.last_line AS missing_lines",
        )
    )


def resent_record_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find records whose content differs between deliveries of a file. The daily run ingests all versions."""
    resent_files = as_table(
        _read_all_feed_rows(spark, source)
        .groupBy(*SOURCE_FILE_KEY)
        .agg(count_distinct("dl_filename").alias("deliveries"))
        .filter("deliveries > 1")
    )
    row_hashes = union_all(
        _hash_row_contents(
            df.join(resent_files, SOURCE_FILE_KEY, "left_semi")
        ).withColumn("table_name", lit(name))
        for name, df in read_feeds(spark, source).raw_tables().items()
    )
    record_key = ["table_name", *LINEAGE_KEY]
    # A version is a record's set of rows in one delivery. XOR the row hashes to compare sets without collecting them.
    versions = (
        row_hashes.distinct()
        .groupBy(*record_key, "dl_filename")
        .agg(
            bit_xor("hash_high").alias("hash_high"),
            bit_xor("hash_low").alias("hash_low"),
        )
    )
    return (
        versions.groupBy(*record_key)
        .agg(
            count("*").alias("file_count"),
            count_distinct("hash_high", "hash_low").alias("version_count"),
        )
        .filter(col("version_count") > 1)
    )


def _hash_row_contents(raw_df: DataFrame) -> DataFrame:
    """Compute a 128-bit content hash for each row that has a lineage key and a filename."""
    metadata_cols = [*LINEAGE_KEY, "dl_filename"]
    content = to_json(
        struct(*(column for column in raw_df.columns if column not in metadata_cols))
    )
    return (
        raw_df.filter(has_lineage() & isnotnull("dl_filename"))
        .withColumn("content", content)
        .select(*metadata_cols, _salted_hash("hash_high"), _salted_hash("hash_low"))
    )


def _salted_hash(name: str) -> Column:
    return xxhash64(lit(name), "content").alias(name)


def _read_all_feed_rows(spark: SparkSession, source: str) -> DataFrame:
    tables = read_feeds(spark, source).raw_tables()
    return union_all(df.select(*LINEAGE_KEY, "dl_filename") for df in tables.values())
