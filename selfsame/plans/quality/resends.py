"""Deduplication of resent files, so that resent records replace their earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, nullif, struct

from selfsame.functions.logic import has_lineage
from selfsame.model import LINEAGE_KEY
from selfsame.operators.relational import (
    count_by,
    lookup_join,
    lookup_join_where,
    union_all,
)
from selfsame.sources.schemas import EMAIL_EXCLUSIONS, LANDED_FILES, RAW_TABLES
from selfsame.sources.scratch import as_table, materialise, scratch_scope
from selfsame.sources.warehouse import open_warehouse

DELIVERY_KEY = [*LINEAGE_KEY, "dl_filename"]
RECORD_DELIVERIES = "record_deliveries"


@scratch_scope()
def supersede_resent_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep only the latest delivery of each record in each feed, breaking ties by greatest filename.

    A file's arrival time is its earliest ``landed_at``, or its file timestamp if it was never logged. Records missing
    from the later file are retained, as are rows without a lineage key or filename. Current rows are written under the
    original table names, along with the exclusion list, so ``target`` can be the source of the daily run. Superseded
    rows go to ``superseded_<table>``. The result maps each delivery of each record to the file that superseded it, if
    any, and is written to ``record_deliveries``.
    """
    inputs = open_warehouse(spark, source)
    outputs = open_warehouse(spark, target)
    for table in RAW_TABLES:
        if outputs.exists(table) and set(outputs.read(table).inputFiles()) & set(
            inputs.read(table).inputFiles()
        ):
            raise ValueError(f"the target would overwrite the input table {table}")

    arrivals = as_table(
        inputs.read(LANDED_FILES)
        .groupBy("dl_filename")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    reports = []
    for table in RAW_TABLES:
        df = inputs.read(table)
        deliveries = materialise(_flag_superseded_deliveries(df, arrivals))
        superseded = as_table(
            deliveries.filter("superseded_by IS NOT NULL").select(
                *DELIVERY_KEY, "superseded_by"
            )
        )
        outputs.overwrite(table, lookup_join(df, superseded, DELIVERY_KEY, "left_anti"))
        outputs.overwrite(
            f"superseded_{table}", lookup_join(df, superseded, DELIVERY_KEY, "inner")
        )
        reports.append(deliveries.select(lit(table).alias("table_name"), "*"))
    if inputs.exists(EMAIL_EXCLUSIONS):
        outputs.overwrite(EMAIL_EXCLUSIONS, inputs.read(EMAIL_EXCLUSIONS))
    return outputs.overwrite(RECORD_DELIVERIES, union_all(reports))


def _flag_superseded_deliveries(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    arrived_at = coalesce("landed_at", "dl_file_timestamp").alias("arrived_at")
    timestamped = lookup_join(
        count_by(df, DELIVERY_KEY), arrivals, ["dl_filename"]
    ).select(*DELIVERY_KEY, arrived_at, "row_count")
    deliveries = materialise(timestamped)
    has_delivery_key = has_lineage() & isnotnull("dl_filename")
    resent = (
        deliveries.filter(has_delivery_key)
        .groupBy(*LINEAGE_KEY)
        .agg(
            F.max(struct("arrived_at", "dl_filename"))["dl_filename"].alias("current"),
            count("*").alias("files"),
        )
        .filter("files > 1")
    )
    superseded_by = nullif("current", "dl_filename").alias("superseded_by")
    return lookup_join_where(deliveries, has_delivery_key, resent, LINEAGE_KEY).select(
        *deliveries.columns, superseded_by
    )
