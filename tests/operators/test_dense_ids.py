import pytest

from selfsame.operators.ordering import number_distinct_texts
from selfsame.operators.relational import join_on_dense_id
from selfsame.session import temporary_settings
from tests.support import to_multiset, make_df, listed
from tests.test_scale import LARGE_SCALE_SETTINGS, get_shuffle_write_bytes


def test_numbers_distinct_texts_in_order_without_shuffling_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 300, string(id % 30), '') AS a", "string(id % 4) AS b"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        numbered_df = number_distinct_texts(df, "number", start=5)
    assert get_shuffle_write_bytes(spark) - bytes_before < 10_000
    assert listed(numbered_df) == [
        (number, *row) for number, row in enumerate(listed(df.distinct()), 5)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_on_dense_id_matches_standard_join(spark, how):
    join_keys = [
        (day, dense_id)
        for day in (1, 2, None)
        for dense_id in (None, -1, 0, 1, 1, 2, 63, 64, 65, 1 << 40)
    ]
    left_df = make_df(spark, join_keys, "day int, id bigint")
    right_df = make_df(
        spark,
        [(*key, n) for n, key in enumerate(join_keys) if n % 5],
        "day int, id bigint, n int",
    )
    assert to_multiset(
        join_on_dense_id(left_df, right_df, ["day", "id"], how)
    ) == to_multiset(left_df.join(right_df, ["day", "id"], how))
