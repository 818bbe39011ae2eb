from random import Random

import pytest
from pyspark.sql.functions import bit_or, count_if

from selfsame.operators.bloom import build_bloom_filter, probe_bloom_filter
from selfsame.operators.lines import (
    count_lines,
    line_bit,
    bitmap_to_line_ranges,
    line_word_index,
)
from selfsame.operators.ordering import (
    sorted_neighbour_pairs,
    number_rows,
    number_rows_in_partition_order,
)
from selfsame.operators.relational import max_by_weight, lookup_join, deduplicate_by_key
from selfsame.session import temporary_settings
from tests.support import make_df, listed, collect_as_dict, get_physical_plan


@pytest.fixture
def many_ranges(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_lookup_join_distinguishes_null_from_empty_string(spark):
    df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("", 2)], "key string, value int")
    assert collect_as_dict(lookup_join(df, lookup_df, ["key"]), "key", "value") == {
        None: 1,
        "": 2,
        "a": None,
    }


def test_deduplicate_by_key_keeps_one_intact_row_per_key(spark):
    df = make_df(
        spark,
        [(None, "a", 2), (None, "b", 1), (1, None, 9), (1, "a", None)],
        "key int, text string, n int",
    )
    assert listed(deduplicate_by_key(df, ["key"])) == [(None, "b", 1), (1, "a", None)]


def test_max_by_weight_ignores_nulls_and_breaks_ties_by_value(spark):
    df = make_df(
        spark, [(None, 9), ("c", 2), ("b", 2), ("a", 1)], "value string, weight bigint"
    )
    assert listed(df.agg(max_by_weight("value", "weight"))) == [("b",)]


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_row_numbers_follow_sort_order_for_any_partition_count(
    spark, many_ranges, partitions
):
    values = Random(0).sample(range(10_000), 500)
    df = make_df(spark, [("same", value) for value in values], "lead string, value int")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        numbered_df = number_rows(df, ["lead", "value"], "number", start=100)
    assert listed(numbered_df, "number", "value") == list(
        enumerate(sorted(values), 100)
    )


def test_row_numbers_are_materialised_to_stay_stable_after_executor_loss(spark):
    numbered_df = number_rows(
        spark.range(100).selectExpr("reflect('java.lang.Math', 'random') AS draw"),
        ["draw"],
        "n",
    )
    assert "Exchange" not in get_physical_plan(numbered_df)
    assert listed(numbered_df.select("n", "draw")) == listed(
        numbered_df.filter("n > 0")
    )


def test_row_numbers_are_consecutive_across_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id BETWEEN 25 AND 34 OR id = 71")
    assert listed(number_rows_in_partition_order(df, "number")) == list(
        enumerate([*range(25, 35), 71], 1)
    )


@pytest.mark.parametrize("block_rows", [3, 10, 1000])
def test_sorted_neighbour_pairs_span_block_boundaries(spark, many_ranges, block_rows):
    pairs_df = sorted_neighbour_pairs(
        spark.range(50), ["id"], ["id"], reach=3, block_rows=block_rows
    )
    expected = [
        (row_id, row_id + gap, gap)
        for row_id in range(50)
        for gap in (1, 2, 3)
        if row_id + gap < 50
    ]
    assert listed(pairs_df.selectExpr("a.id AS a", "b.id AS b", "gap")) == expected


def test_line_numbers_round_trip_through_bitmaps(spark):
    lines = {
        -(2**63),
        -1,
        0,
        *range(60, 200),
        2**63 - 1,
        *Random(0).sample(range(300, 900), 300),
    }
    df = make_df(
        spark, [(line,) for line in (*lines, *lines, None)], "dl_line_no bigint"
    )
    bitmap_df = df.groupBy(line_word_index()).agg(bit_or(line_bit()).alias("lines"))
    assert listed(bitmap_df.agg(count_lines("lines"))) == [(len(lines),)]
    line_ranges = listed(bitmap_to_line_ranges(bitmap_df, "lines"))
    assert [
        line for first, last in line_ranges for line in range(first, last + 1)
    ] == sorted(lines)


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    known_count = 30_000
    emails_df = spark.range(2 * known_count).selectExpr(
        f"id < {known_count} AS is_known", "id || '@mail.example' AS email"
    )
    filter_df = build_bloom_filter(emails_df.filter("is_known"), "email")
    hits_df = (
        probe_bloom_filter(emails_df, "email", filter_df, "maybe")
        .groupBy("is_known")
        .agg(count_if("maybe").alias("hits"))
    )
    hit_counts = collect_as_dict(hits_df, "is_known", "hits")
    assert hit_counts[True] == known_count
    assert hit_counts[False] < known_count / 200
    assert filter_df.toArrow().nbytes < 3 * known_count
