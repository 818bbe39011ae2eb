"""Tests for query plan properties that determine whether the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import isnotnull, lit, spark_partition_id

from selfsame.jobs import JOBS
from selfsame.model import LINEAGE_KEY
from selfsame.operators.reconcile import reconcile_feeds
from selfsame.operators.relational import (
    top_n_per_group,
    lookup_join_where,
    deduplicate_by_key,
    with_group_size,
)
from selfsame.operators.resolve import link_details, assign_customer_ids
from selfsame.plans.matching.groups import name_group_sizes
from selfsame.plans.matching.stages import reconciled_records
from selfsame.plans.publishing.incremental import CustomerStore
from selfsame.session import temporary_settings
from selfsame.sources.feeds import read_feeds
from selfsame.sources.schemas import RAW_CONTACT
from selfsame.sources.scratch import materialise
from selfsame.sources.versioned import VersionedTable
from selfsame.streaming.runner import DEFAULT_TRIGGER, read_stream
from tests.support import assert_scalable, get_physical_plan
from tests.tables import make_contact, make_people

# Jobs that report on a fixed list of rules or fields, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"match_rule_evaluation": 21, "unsupervised_match_weights": 6}

# These settings make Spark plan for a few thousand rows as it would for billions.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in materialise(df).groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by all tasks in the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_and_has_scalable_plan(
    spark, landing, scalable_plans, name
):
    result_df = JOBS[name](spark, landing.path)
    assert_scalable(result_df)
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_matching_broadcasts_only_the_exclusion_list(spark, source):
    plan = get_physical_plan(reconciled_records(spark, source))
    assert re.findall(r"BroadcastHashJoin .*, (\w+), Build", plan) == ["LeftAnti"]
    assert plan.count("Exchange hashpartitioning") == 3


def test_large_exclusion_list_is_not_broadcast(spark, source, as_if_large):
    assert "Broadcast" not in get_physical_plan(reconciled_records(spark, source))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, source):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(name_group_sizes(spark, source))
    (scan,) = (line for line in plan.splitlines() if "raw_account" in line)
    assert "IsNotNull(middle_names)" in scan
    assert "user_id" not in scan and "dl_filename" not in scan


def test_duplicate_records_do_not_cause_join_fanout(spark, landing, as_if_large):
    landing.land(**{table: rows * 20_000 for table, rows in make_people("ann").items()})
    assert reconciled_records(spark, landing.path).count() == 1


def test_stream_deduplicates_before_shuffle(spark, landing, target):
    source = landing.land(raw_contact=[make_contact(1)] * 30_000)
    deduplicated_df = deduplicate_by_key(
        read_stream(spark, source, RAW_CONTACT, DEFAULT_TRIGGER), LINEAGE_KEY
    )
    query = (
        deduplicated_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=target.name)
    )
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert state.numRowsUpdated == 1
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_emails_with_null_join_key_do_not_cause_skew(spark, landing, as_if_large):
    landing.land(**make_people("ann"))
    landing.land(
        raw_contact=[make_contact(None, f"{i}@mail.example") for i in range(2000)]
    )
    assert largest_task_share(reconcile_feeds(read_feeds(spark, landing.path))) < 0.25


def test_link_details_spreads_hot_key_across_partitions(spark, landing, as_if_large):
    landing.land(
        raw_contact=[make_contact(line, "nobody@till.example") for line in range(5000)]
    )
    reconciled_df = materialise(reconcile_feeds(read_feeds(spark, landing.path)))
    assert (
        largest_task_share(
            link_details(reconciled_df, assign_customer_ids(reconciled_df))
        )
        < 0.3
    )


def test_with_group_size_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    assert largest_task_share(with_group_size(df, ["key"], "size")) < 0.25


@pytest.mark.parametrize("count, windows", [(3, 1), (1_001, 2)])
def test_top_n_per_group_limits_hot_key_rows_before_shuffle(spark, count, windows):
    top_n_df = top_n_per_group(
        spark.range(20_000).selectExpr("id", "id > 1 AS hot"), ["hot"], ["id"], count
    )
    assert get_physical_plan(top_n_df).count("Window [") == windows
    assert sorted(top_n_df.collect()) == [
        (0, False, 1),
        (1, False, 2),
        *((n + 2, True, n + 1) for n in range(count)),
    ]


def test_lookup_join_does_not_shuffle_rows_that_cannot_match(spark, as_if_large):
    df = spark.range(100_000).selectExpr(
        "xxhash64(id) AS noise", "if(id < 3, id, NULL) AS id"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    joined_df = materialise(
        lookup_join_where(
            df, isnotnull("id"), spark.range(2).withColumn("found", lit(1)), ["id"]
        )
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 10_000
    assert joined_df.selectExpr("count(*)", "count(found)").first() == (100_000, 2)


def test_customer_store_handles_skew_and_limits_shuffle_for_small_updates(
    spark, landing, target, monkeypatch
):
    def measure_skew_and_write(
        table, version, df, original_write=VersionedTable.write, **kwargs
    ):
        if table.name == "details":
            task_shares.append(largest_task_share(df))
        return original_write(table, version, df, **kwargs)

    emails = [
        f"{line}@mail.example" if line % 3 else "nobody@till.example"
        for line in range(30_000)
    ]
    source = landing.land(
        raw_contact=[make_contact(line, email) for line, email in enumerate(emails)]
    )
    store, task_shares = CustomerStore(target), []
    skew_settings = {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with monkeypatch.context() as patch, temporary_settings(spark, skew_settings):
        patch.setattr(VersionedTable, "write", measure_skew_and_write)
        store.add_new_files(read_feeds(spark, source))
    assert task_shares[0] < 0.25

    bytes_before = get_shuffle_write_bytes(spark)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        store.add_new_files(read_feeds(spark, landing.land(**make_people("ann"))))
    assert get_shuffle_write_bytes(spark) - bytes_before < 20_000
    assert store.customers().filter("std_fname = 'ANN'").count() == 2
