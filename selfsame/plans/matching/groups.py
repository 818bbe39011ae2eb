"""Match groups: rows that share an address, a name, a phonetic name code or an email.

Counts are partially aggregated before the shuffle, and distinct counts also shuffle on the counted value, so a
skewed key such as a collection point address is never processed by a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, struct

from selfsame.model import CLEAN_NAMES, LINEAGE_KEY, STD_ADDRESS, STD_EMAIL
from selfsame.operators.relational import with_group_size
from selfsame.plans.matching.stages import (
    email_match,
    location_match,
    name_exact_match,
    name_phonetic_match,
)
from selfsame.sources.scratch import materialise


def address_group_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and records per standardised address."""
    return (
        location_match(spark, source)
        .groupBy(*STD_ADDRESS)
        .agg(_row_count(), _record_count())
    )


def name_group_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and distinct addresses per exact standardised name."""
    address_count = count_distinct(*STD_ADDRESS).alias("address_count")
    return (
        name_exact_match(spark, source)
        .groupBy(*CLEAN_NAMES)
        .agg(_row_count(), address_count)
    )


def phonetic_group_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, distinct names and distinct postcodes per match rating code."""
    name_count = count_distinct(struct(*CLEAN_NAMES)).alias("name_count")
    post_code_count = count_distinct("std_post_code").alias("post_code_count")
    return (
        name_phonetic_match(spark, source)
        .groupBy("name_str_mri")
        .agg(_row_count(), name_count, post_code_count)
    )


def email_group_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, records and distinct raw spellings per cleaned email."""
    spelling_count = count_distinct("email_id").alias("spelling_count")
    return (
        email_match(spark, source)
        .groupBy(*STD_EMAIL)
        .agg(_row_count(), _record_count(), spelling_count)
    )


def location_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return standardised address rows with their ``group_size``, to find the records at a high-volume address."""
    return _get_group_members(location_match(spark, source), STD_ADDRESS)


def name_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return name and address rows with the ``group_size`` of their exact name, to tell rare names from common ones."""
    return _get_group_members(
        name_exact_match(spark, source),
        ["upr_lname", "upr_fname", "upr_mname", "upr_title"],
    )


def phonetic_name_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return name and address rows with the ``group_size`` of their match rating code."""
    return _get_group_members(name_phonetic_match(spark, source), ["name_str_mri"])


def email_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned email rows with their ``group_size``, to find the records that share an email."""
    return _get_group_members(email_match(spark, source), STD_EMAIL)


def _get_group_members(df: DataFrame, keys: list[str]) -> DataFrame:
    return with_group_size(materialise(df), keys, "group_size")


def _row_count() -> Column:
    return count("*").alias("row_count")


def _record_count() -> Column:
    return count_distinct(*LINEAGE_KEY).alias("record_count")
