"""Cluster source records subject to the data stewards' review decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
)

from selfsame.model import LINEAGE_KEY
from selfsame.operators.graph.components import with_component
from selfsame.operators.graph.constrained import split_components
from selfsame.operators.graph.passes import MAX_TASK_ROWS
from selfsame.operators.graph.search import both_ways
from selfsame.operators.ordering import with_unique_id
from selfsame.operators.profiles import profile_records
from selfsame.operators.relational import count_by, lookup_join, union_all
from selfsame.operators.reviews import with_reviewed_records
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import REVIEWED_PAIRS
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table

LINKING_FIELDS = (["mobile"], ["first_name", "last_name", "post_code"])

# Each kind of link has its own id range. Confirmed matches are kind 0, so they take precedence.
_LINK_ID_RANGE = 1 << 60


def review_constrained_clusters(
    spark: SparkSession, source: str, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Cluster records by mobile, name with postcode, and confirmed matches, keeping reviewed non-matches apart.

    Confirmed matches take precedence when not all links can be applied. ``component_size`` is the cluster size
    without the cannot-link constraints. ``task_rows`` bounds a task's memory and does not affect the result.
    """
    fields = [field for match_key in LINKING_FIELDS for field in match_key]
    records = with_unique_id(
        profile_records(read_feeds(spark, source)).select(*LINEAGE_KEY, *fields), "node"
    )
    latest_reviews = with_unique_id(
        _get_latest_reviews(read_table(spark, source, REVIEWED_PAIRS), records), "link"
    )
    confirmed_edges = both_ways(
        latest_reviews.filter("is_match").drop("is_match")
    ).withColumn("kind", lit(0))
    shared_value_edges = (
        _build_shared_value_edges(records, match_key, kind)
        for kind, match_key in enumerate(LINKING_FIELDS, start=1)
    )
    edges = materialise(union_all([confirmed_edges, *shared_value_edges]))
    record_components = with_component(
        records.select(*LINEAGE_KEY, "node"), edges, task_rows=task_rows
    )

    # Only components that contain a reviewed non-match need to be split.
    components = record_components.select(col("node").alias("src"), "component")
    non_matches = lookup_join(
        latest_reviews.filter("NOT is_match").select("src", "dst"), components, ["src"]
    )
    conflicts = materialise(
        lookup_join(
            non_matches,
            components.toDF("dst", "component"),
            ["dst", "component"],
            "left_semi",
        )
    )
    affected_nodes = lookup_join(
        components, conflicts.select("component").distinct(), ["component"], "left_semi"
    )
    members = edges.join(affected_nodes, "src").select(
        "component", col("src").alias("node"), "link", "kind"
    )
    clusters = split_components(members, conflicts, task_rows)

    labelled = record_components.join(clusters, "node", "left")
    return lookup_join(
        labelled,
        count_by(record_components, ["component"], "component_size"),
        ["component"],
    ).select(
        *LINEAGE_KEY,
        coalesce("label", "component").alias("cluster_id"),
        "component_size"
    )


def _get_latest_reviews(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest review decision for each unordered pair of distinct known records."""
    return (
        with_reviewed_records(reviews.filter(isnotnull("is_match")), records, ["node"])
        .filter("a.node != b.node")
        .groupBy(
            least("a.node", "b.node").alias("src"),
            greatest("a.node", "b.node").alias("dst"),
        )
        .agg(max_by("is_match", struct("reviewed_at", "review_id")).alias("is_match"))
    )


def _build_shared_value_edges(
    records: DataFrame, fields: list[str], kind: int
) -> DataFrame:
    """Connect each record ``src`` in a group sharing ``fields`` to its minimum node ``dst``, with a ``link`` id."""
    complete_records = records.dropna(subset=fields)
    groups = complete_records.groupBy(*fields).agg(
        F.min("node").alias("dst"), count("*").alias("sharers")
    )
    return lookup_join(
        complete_records, groups.filter("sharers > 1"), fields, "inner"
    ).select(
        col("node").alias("src"),
        "dst",
        (col("dst") + kind * _LINK_ID_RANGE).alias("link"),
        lit(kind).alias("kind"),
    )
