"""Persistent customer ids across all published runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from selfsame.model import IDENTITY_COLUMNS, PUBLISHED_KEY, SOURCE_LINE_KEY
from selfsame.operators.graph.components import star_edges, with_component
from selfsame.operators.ordering import with_unique_id
from selfsame.operators.relational import lookup_join
from selfsame.sources.schemas import PUBLISHED_CUSTOMERS, PUBLISHED_DETAILS
from selfsame.sources.scratch import materialise
from selfsame.sources.warehouse import read_table


def persistent_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign each published customer a persistent id: the first date and id in its connected component.

    Customers of any date are connected if they have equal identities or share a source line.
    """
    published = read_table(spark, source, PUBLISHED_CUSTOMERS)
    identities = with_unique_id(published.select(*IDENTITY_COLUMNS).distinct(), "node")
    customers = materialise(
        lookup_join(published, identities, IDENTITY_COLUMNS).select(
            *PUBLISHED_KEY, "node"
        )
    )
    details = read_table(spark, source, PUBLISHED_DETAILS).dropna(
        subset=SOURCE_LINE_KEY
    )
    source_lines = materialise(
        details.join(customers, PUBLISHED_KEY).select(*SOURCE_LINE_KEY, "node")
    )

    members = with_component(customers, star_edges(source_lines, SOURCE_LINE_KEY))
    customer_key = struct(
        col("record_date").alias("first_date"), col("customer_id").alias("first_id")
    )
    component_stats = members.groupBy("component").agg(
        F.min(customer_key).alias("debut"),
        count_distinct("record_date").alias("date_count"),
    )
    return lookup_join(members, component_stats, ["component"]).select(
        *PUBLISHED_KEY, "debut.*", "date_count"
    )
