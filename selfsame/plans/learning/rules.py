"""Evaluate match rules of one or two profile fields by cost and by agreement with the data stewards' reviews."""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from selfsame.functions.logic import all_of, is_true
from selfsame.functions.packing import pack_strings, get_packed_field
from selfsame.model import LINEAGE_KEY
from selfsame.operators.layout import repartition_by_keys
from selfsame.operators.profiles import PROFILE_FIELDS, profile_records
from selfsame.operators.relational import count_by, union_all
from selfsame.operators.reviews import with_reviewed_records
from selfsame.operators.screening import flag_candidates
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import REVIEWED_PAIRS
from selfsame.sources.scratch import as_table, scratch_scope
from selfsame.sources.warehouse import read_table

BLOCKING_RULES = {
    "+".join(fields): fields
    for size in (1, 2)
    for fields in combinations(sorted(PROFILE_FIELDS), size)
}

# A rule's blocks are counted by partitioning on its leading field: whichever of its fields comes first here. Each
# field is shuffled along with every earlier one, so the long fields come first to reduce the shuffle size.
_LEADING_FIELDS = ["address", "email", "mobile", "post_code", "last_name", "first_name"]

# Minimum count and approximate sample size for detecting hot keys. These affect only the shuffle strategy.
_FREQUENT, _SAMPLE_RECORDS = 20, 100_000

SELECTED_RULES_SCHEMA = """
    pick_no int, rule_name string, candidate_pairs bigint, new_matches bigint, training_recall double,
    held_out_recall double"""


def record_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return one profile per source record for comparison: its name, address, postcode, email and mobile."""
    return profile_records(read_feeds(spark, source)).select(
        *LINEAGE_KEY, *PROFILE_FIELDS
    )


def match_rule_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each rule's candidate pair count, and its precision and recall on the reviewed pairs."""
    profiles = as_table(record_profiles(spark, source))
    count_cols = [
        "candidate_pairs",
        "largest_block",
        "true_joins",
        "false_joins",
        "missed",
    ]
    is_predicted_match = array_contains("rules", col("rule_name"))
    is_match = col("is_match")
    outcomes = (
        _count_reviews_by_rules(read_table(spark, source, REVIEWED_PAIRS), profiles)
        .select("*", _explode_rule_names())
        .select(
            "rule_name",
            when(is_predicted_match & is_match, col("reviews")).alias("true_joins"),
            when(is_predicted_match & ~is_match, col("reviews")).alias("false_joins"),
            when(~is_predicted_match & is_match, col("reviews")).alias("missed"),
        )
    )
    true_positives = col("true_joins")
    return (
        union_all(
            [
                spark.range(1).select(_explode_rule_names()),
                _compute_rule_costs(profiles),
                outcomes,
            ]
        )
        .groupBy("rule_name")
        .agg(
            *(
                zeroifnull(F.sum(column)).try_cast("bigint").alias(column)
                for column in count_cols
            )
        )
        .withColumn(
            "pair_precision",
            try_divide(true_positives, true_positives + col("false_joins")),
        )
        .withColumn(
            "pair_recall", try_divide(true_positives, true_positives + col("missed"))
        )
    )


@scratch_scope()
def learned_blocking_rules(
    spark: SparkSession, source: str, pairs_per_record: int = 20
) -> DataFrame:
    """Greedily select blocking rules to cover the confirmed matches, in order of marginal gain.

    A rule is eligible if it generates at most ``pairs_per_record`` candidate pairs per record. Spark aggregates the
    records to one cost per rule and the matches to at most 128 groups, and the selection runs on the driver.
    """
    profiles = as_table(record_profiles(spark, source))
    eligible_rules = _compute_rule_costs(profiles).filter(
        col("candidate_pairs") <= pairs_per_record * profiles.count()
    )
    costs = {
        rule.rule_name: int(rule.candidate_pairs) for rule in eligible_rules.collect()
    }
    match_counts = _count_reviews_by_rules(
        read_table(spark, source, REVIEWED_PAIRS).filter("is_match"), profiles
    ).collect()
    return spark.createDataFrame(
        list(_select_rules_greedily(costs, match_counts)), SELECTED_RULES_SCHEMA
    )


def _select_rules_greedily(
    costs: dict[str, int], match_counts: list[Row]
) -> Iterator[tuple]:
    def count_covered(rules: set[str], held_out: bool = False) -> int:
        return sum(
            row.reviews
            for row in match_counts
            if row.held_out == held_out and rules.intersection(row.rules)
        )

    def compute_recall(rules: set[str], held_out: bool) -> float | None:
        total = sum(row.reviews for row in match_counts if row.held_out == held_out)
        return count_covered(rules, held_out) / total if total else None

    selected = set()
    while gains := {
        rule: gain
        for rule in costs
        if (gain := count_covered(selected | {rule}) - count_covered(selected))
    }:
        best = min(gains, key=lambda rule: (-gains[rule], costs[rule], rule))
        selected.add(best)
        yield len(selected), best, costs[best], gains[best], compute_recall(
            selected, False
        ), compute_recall(selected, True)


def _explode_rule_names() -> Column:
    return explode(lit(list(BLOCKING_RULES))).alias("rule_name")


def _compute_rule_costs(profiles: DataFrame) -> DataFrame:
    """Compute each rule's ``candidate_pairs`` and ``largest_block`` from block sizes, without generating pairs.

    A record is shuffled once per field rather than once per rule. Hot keys would skew that shuffle, so their
    rows are pre-aggregated and shuffled by block instead.
    """
    sample = profiles.sample(
        min(1.0, _SAMPLE_RECORDS / max(profiles.count(), 1)), seed=0
    )
    hot_keys = as_table(
        count_by(_explode_leading_fields(sample), ["lead", "value"]).filter(
            col("row_count") >= _FREQUENT
        )
    )
    leads = flag_candidates(
        _explode_leading_fields(profiles), hot_keys, ["lead", "value"], "is_frequent"
    )
    branches = [
        leads.filter("is_frequent"),
        repartition_by_keys(leads.filter("NOT is_frequent"), ["lead", "value"]),
    ]
    fields = array(
        *(
            get(lit(_LEADING_FIELDS), expr(index_expr))
            for index_expr in ("lead", "lead + step")
        )
    )
    block_size = col("records").cast("decimal(14,0)")
    return (
        union_all(map(_compute_block_sizes, branches))
        .groupBy("lead", "step")
        .agg(
            (F.sum(block_size * (block_size - 1)) / 2).alias("candidate_pairs"),
            F.max("records").alias("largest_block"),
        )
        .withColumn("rule_name", array_join(sort_array(array_distinct(fields)), "+"))
        .select("rule_name", "candidate_pairs", "largest_block")
    )


def _explode_leading_fields(profiles: DataFrame) -> DataFrame:
    """Emit a row per non-null ``value``, packing the later fields after an empty string for the single-field rule."""
    lead_structs = (
        struct(
            lit(index).alias("lead"),
            col(field).alias("value"),
            pack_strings("''", *_LEADING_FIELDS[index + 1 :]),
        )
        for index, field in enumerate(_LEADING_FIELDS)
    )
    return profiles.select(inline(array(*lead_structs))).filter("value IS NOT NULL")


def _compute_block_sizes(leads: DataFrame) -> DataFrame:
    """Count the ``records`` per block for each rule, defined by the fields at indexes ``lead`` and ``lead + step``."""
    exploded = leads.selectExpr(
        "*", f"explode(sequence(0, {len(_LEADING_FIELDS) - 1} - lead)) AS step"
    )
    block_keys = exploded.select(
        "lead", "value", "step", get_packed_field("step").alias("other_value")
    ).dropna()
    return count_by(block_keys, block_keys.columns, "records")


def _count_reviews_by_rules(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count decided ``reviews`` by decision, hold-out flag and the list of ``rules`` that match their records."""
    pairs = with_reviewed_records(
        reviews.filter(isnotnull("is_match")), profiles, PROFILE_FIELDS
    )
    agreements = [
        is_true(col("a")[field] == col("b")[field]).alias(field)
        for field in PROFILE_FIELDS
    ]
    matching_rules = (
        when(all_of(map(col, fields)), name) for name, fields in BLOCKING_RULES.items()
    )
    return count_by(pairs, ["is_match", "held_out", *agreements], "reviews").select(
        "is_match",
        "held_out",
        "reviews",
        array_compact(array(*matching_rules)).alias("rules"),
    )
