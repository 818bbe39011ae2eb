import pytest

from selfsame.operators import screening
from selfsame.operators.relational import lookup_join
from selfsame.operators.screening import filter_candidates, prefiltered_lookup_join
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_is_exact_with_saturated_filter(spark, monkeypatch, how):
    monkeypatch.setattr(screening, "_FILTER_WORDS", 1)
    df = make_df(
        spark, [(key, "row") for key in [None, *range(100)] * 2], "key int, own string"
    )
    lookup_df = make_df(
        spark,
        [(key, "found") for key in [None, 2**40, *range(0, 100, 4)]],
        "key bigint, other string",
    )
    assert to_multiset(
        prefiltered_lookup_join(df, lookup_df, ["key"], how)
    ) == to_multiset(lookup_join(df, lookup_df, ["key"], how))


def test_filter_candidates_has_few_false_positives(spark):
    assert (
        100
        <= filter_candidates(spark.range(100_000), spark.range(100), ["id"]).count()
        < 110
    )
