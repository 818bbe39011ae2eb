"""Cluster published customers that share an email, or a name and postcode, within a date.

Customer pairs are never generated. Each customer has at most two *links*, its email and name match keys. Links are
the graph's nodes and a customer with both is an edge, so the graph stays small however many customers share a value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from selfsame.functions.logic import all_present
from selfsame.functions.text import empty_to_null, is_present
from selfsame.model import IDENTITY_COLUMNS, MAX_SURNAMES, PUBLISHED_KEY, STD_ADDRESS
from selfsame.operators.graph.components import with_component
from selfsame.operators.graph.cuts import component_weights_after_removal
from selfsame.operators.graph.search import both_ways, breadth_first
from selfsame.operators.ordering import with_unique_id
from selfsame.operators.relational import (
    count_by,
    max_by_weight,
    lookup_join,
    lookup_join_where,
)
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.scratch import materialise, scratch_scope
from selfsame.sources.warehouse import open_warehouse, read_table

EMAIL_MATCH_KEY = ["record_date", "std_email_id"]
NAME = ["record_date", "std_lname", "std_fname", "std_post_code"]
CLUSTER_COLUMNS = ["record_date", "cluster_id", "cluster_size"]

GOLDEN_RECORDS = "golden_records"
CUSTOMER_CLUSTERS = "customer_clusters"


def cluster_customers(published: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each customer with its links, its ``component``, and its cluster's minimum customer id and size.

    An email used with more than ``MAX_SURNAMES`` surnames is a hub and creates no link. A link is null if it is not
    shared. ``keep`` lists the identity columns to include in the output.
    """
    columns = dict.fromkeys([*PUBLISHED_KEY, *EMAIL_MATCH_KEY, *NAME, *keep])
    customers = with_unique_id(published.select(*columns), "node")
    customer_count = count("*").alias("sharers")
    is_hub = count_distinct(empty_to_null("std_lname")) > MAX_SURNAMES
    # A link id is derived from the minimum node id of its customers; email links use the negative range.
    emails = customers.filter(is_present("std_email_id")).groupBy(*EMAIL_MATCH_KEY)
    emails = emails.agg(
        customer_count,
        is_hub.alias("is_hub"),
        when(~is_hub, -1 - F.min("node")).alias("email_link"),
    )
    names = (
        customers.filter(all_present(*NAME[1:]))
        .groupBy(*NAME)
        .agg(customer_count, F.min("node").alias("name_link"))
    )
    for links, key in ((emails, EMAIL_MATCH_KEY), (names, NAME)):
        customers = lookup_join_where(
            customers,
            all_present(*key[1:]),
            links.filter("sharers > 1").drop("sharers"),
            key,
        )

    anchor = coalesce("name_link", "email_link", "node").alias("anchor")
    linked = materialise(
        customers.select(
            *PUBLISHED_KEY, *keep, "is_hub", "email_link", "name_link", anchor
        )
    )
    members = with_component(
        linked, _to_edges(linked).select("src", "dst").distinct(), "anchor"
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"])


def _to_edges(customers: DataFrame) -> DataFrame:
    return customers.withColumnsRenamed(
        {"email_link": "src", "name_link": "dst"}
    ).dropna(subset=["src", "dst"])


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign every published customer to a cluster, following links transitively."""
    members = cluster_customers(read_table(spark, source, PUBLISHED_CUSTOMERS))
    return members.select(*PUBLISHED_KEY, "cluster_id", "cluster_size")


@scratch_scope()
def golden_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build each cluster's golden record from the name, address and email with the most source rows.

    Writes ``golden_records`` and ``customer_clusters``, the mapping from customer to cluster.
    """
    warehouse = open_warehouse(spark, target)
    weights = count_by(
        read_table(spark, source, PUBLISHED_DETAILS), PUBLISHED_KEY, "weight"
    )
    members = materialise(
        cluster_customers(
            read_table(spark, source, PUBLISHED_CUSTOMERS), keep=IDENTITY_COLUMNS
        )
    )
    warehouse.overwrite(CUSTOMER_CLUSTERS, members.select(*PUBLISHED_KEY, "cluster_id"))

    candidates = {
        "name": when(
            is_present("std_lname"),
            struct("std_lname", "std_fname", "std_mnames", "std_title"),
        ),
        "address": when(is_present("std_addr_lines"), struct(*STD_ADDRESS)),
        "std_email_id": when(col("is_hub"), None).otherwise(
            empty_to_null("std_email_id")
        ),
    }
    # Every member is in exactly one group of each grouping set, so any one set sums to the cluster's weight.
    candidate_weights = (
        members.join(weights, PUBLISHED_KEY, "left")
        .withColumns({**candidates, "weight": zeroifnull("weight")})
        .groupingSets(
            [[*CLUSTER_COLUMNS, field] for field in candidates],
            *CLUSTER_COLUMNS,
            *candidates,
        )
        .agg(F.sum("weight").alias("weight"), (grouping("name") == 0).alias("is_name"))
    )
    best_values = candidate_weights.groupBy(*CLUSTER_COLUMNS).agg(
        F.sum(when(col("is_name"), col("weight"))).alias("detail_rows"),
        *(max_by_weight(field, "weight").alias(field) for field in candidates),
    )
    golden = best_values.select("*", "name.*", "address.*").select(
        *CLUSTER_COLUMNS, "detail_rows", *IDENTITY_COLUMNS
    )
    return warehouse.overwrite(GOLDEN_RECORDS, golden)


def cluster_link_paths(spark: SparkSession, source: str) -> DataFrame:
    """Explain cluster membership with each customer's next hop on a shortest path to the root (minimum id) customer."""
    members = materialise(
        cluster_customers(read_table(spark, source, PUBLISHED_CUSTOMERS))
    )
    is_root = col("customer_id") == col("cluster_id")
    edges = (
        _to_edges(members)
        .groupBy("component", "src", "dst")
        .agg(F.min("customer_id").alias("via"))
    )
    link_node = explode(array_compact(array("email_link", "name_link"))).alias("node")
    start_nodes = members.filter(is_root).select(
        "component", link_node, col("customer_id").alias("via")
    )
    # For each link, find the hop count of its customers nearest the root, and the minimum id among them.
    shortest_paths = materialise(breadth_first(both_ways(edges), start_nodes))

    for link, rule in (("email_link", "email"), ("name_link", "name_post_code")):
        hops = (col("depth") + 1).cast("int").alias("hops")
        step = struct(hops, col("via").alias("via_id"), lit(rule).alias("via_rule"))
        members = lookup_join(
            members,
            shortest_paths.select(col("node").alias(link), step.alias(f"by_{link}")),
            [link],
        )
    return (
        members.withColumn(
            "step", when(~is_root, least("by_email_link", "by_name_link"))
        )
        .select(*PUBLISHED_KEY, "cluster_id", "step.*")
        .fillna({"hops": 0})
    )


def cluster_weak_links(spark: SparkSession, source: str) -> DataFrame:
    """Find emails that are articulation points between groups of customers, the usual cause of false merges."""
    clustered = cluster_customers(
        read_table(spark, source, PUBLISHED_CUSTOMERS), keep=["std_email_id"]
    )
    members = materialise(clustered.filter("cluster_size >= 4"))
    # Removing an email leaves its customers attached to their name links. Every remaining component therefore has
    # a shared name and at least two customers, while customers linked only by that email become singletons.
    weights = count_by(members, ["component", col("anchor").alias("node")], "weight")
    articulation_points = (
        component_weights_after_removal(
            _to_edges(members).select("component", "src", "dst").distinct(), weights
        )
        .groupBy(col("node").alias("email_link"))
        .agg(count("*").alias("groups"), F.max("piece_weight").alias("largest_piece"))
        .filter("groups > 1")
    )
    emails = (
        members.filter(isnotnull("email_link"))
        .groupBy("email_link", "std_email_id", *CLUSTER_COLUMNS)
        .agg(count_if(isnull("name_link")).alias("singles"))
    )
    component_count = (col("groups") + col("singles")).alias("piece_count")
    return emails.join(articulation_points, "email_link").select(
        *EMAIL_MATCH_KEY, "cluster_id", "cluster_size", component_count, "largest_piece"
    )
