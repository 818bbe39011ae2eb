"""Column profiling and data quality metrics for the source feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    trim,
    unix_date,
    when,
)

from selfsame.functions.addresses import is_usable_post_code
from selfsame.functions.emails import email_class
from selfsame.functions.logic import exact_product, is_true
from selfsame.functions.text import is_placeholder, lower_trim
from selfsame.functions.times import utc_date
from selfsame.model import ADDRESS_LINES, RAW_NAMES
from selfsame.operators.relational import count_by, union_all
from selfsame.sources.schemas import RAW_ACCOUNT, RAW_CONTACT, RAW_LOCATION
from selfsame.sources.warehouse import read_table

MATCHING_FIELDS = {
    RAW_LOCATION: [*ADDRESS_LINES, "addr_locality_code"],
    RAW_ACCOUNT: RAW_NAMES,
    RAW_CONTACT: ["email_id"],
}


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each matching field by source: nulls, blanks, placeholders, distinct values and maximum length."""
    group_cols = ["table_name", "column_name", "dl_file_prefix"]
    unpivoted = union_all(
        read_table(spark, source, table)
        .unpivot("dl_file_prefix", fields, "column_name", "value")
        .withColumn("table_name", lit(table))
        for table, fields in MATCHING_FIELDS.items()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    # Pre-aggregating by value gives the distinct count and evaluates each check once per value instead of per row.
    return (
        count_by(unpivoted, [*group_cols, "value"], "rows")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(isnull("value")).alias("null_count"),
            count_rows_where(trim("value") == "").alias("blank_count"),
            count_rows_where(is_placeholder("value")).alias("placeholder_count"),
            count_rows_where(octet_length("value") > length("value")).alias(
                "non_ascii_count"
            ),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def email_quality_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of missing, numeric, malformed and valid emails for each source."""
    contacts = read_table(spark, source, RAW_CONTACT).withColumn(
        "email", lower_trim("email_id")
    )
    class_counts = count_by(
        contacts, ["dl_file_prefix", email_class("email").alias("email_class")]
    )
    source_total = F.sum("row_count").over(Window.partitionBy("dl_file_prefix"))
    return class_counts.withColumn("share", col("row_count") / source_total)


def feed_quality_drift(
    spark: SparkSession,
    source: str,
    baseline_days: int = 14,
    factor: int = 3,
    min_rows: int = 20,
) -> DataFrame:
    """Compute each source's daily rate of unusable postcodes and flag spikes.

    A day triggers an alert if it has at least ``min_rows`` rows and its rate exceeds ``factor`` times the rate
    over the preceding ``baseline_days`` days.
    """
    daily_counts = (
        read_table(spark, source, RAW_LOCATION)
        .filter(isnotnull("dl_file_timestamp"))
        .groupBy("dl_file_prefix", utc_date("dl_file_timestamp").alias("file_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(~is_usable_post_code("addr_locality_code")).alias("bad_count"),
        )
    )
    window = (
        Window.partitionBy("dl_file_prefix")
        .orderBy(unix_date("file_date"))
        .rangeBetween(-baseline_days, -1)
    )
    row_count = col("row_count")
    bad_count = col("bad_count")
    baseline_row_count = F.sum(row_count).over(window)
    baseline_bad_count = F.sum(bad_count).over(window)
    is_spike = exact_product(bad_count, baseline_row_count) > exact_product(
        baseline_bad_count * factor, row_count
    )
    return daily_counts.withColumns(
        {
            "bad_rate": bad_count / row_count,
            "baseline_rate": baseline_bad_count / baseline_row_count,
            "alert": is_true((row_count >= min_rows) & is_spike),
        }
    )
