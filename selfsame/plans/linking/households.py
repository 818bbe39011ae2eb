"""Household grouping by surname and address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit

from selfsame.functions.logic import all_present
from selfsame.functions.text import remove_spaces
from selfsame.model import LINEAGE_KEY
from selfsame.operators.relational import max_by_weight, with_group_size
from selfsame.plans.matching.stages import name_exact_match
from selfsame.sources.scratch import materialise

ADDRESS_KEY = ["post_code_key", "address_key"]
HOUSEHOLD_KEY = [*ADDRESS_KEY, "upr_lname"]


def households(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per surname and address (ignoring spaces), with the most frequent first name as addressee.

    ``surnames_at_address`` helps identify collection points, whose "households" should be excluded from mailings.
    """
    people = (
        name_exact_match(spark, source)
        .withColumns(
            {
                "post_code_key": remove_spaces("std_post_code"),
                "address_key": remove_spaces("std_addr_lines"),
            }
        )
        .filter(all_present("address_key", "upr_lname", "upr_fname"))
    )
    # Count each record once per member it names, and once under a null member for the household total.
    member_or_null = explode(array("upr_fname", lit(None))).alias("member")
    record_counts = (
        people.select(*LINEAGE_KEY, *HOUSEHOLD_KEY, member_or_null)
        .distinct()
        .groupBy(*HOUSEHOLD_KEY, "member")
        .agg(count("*").alias("records"))
    )
    household_stats = record_counts.groupBy(*HOUSEHOLD_KEY).agg(
        count("member").alias("member_count"),
        F.max("records").alias("record_count"),
        max_by_weight("member", "records").alias("addressee"),
    )
    return with_group_size(
        materialise(household_stats), ADDRESS_KEY, "surnames_at_address"
    )
