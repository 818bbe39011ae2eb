from selfsame.model import IDENTITY_COLUMNS
from selfsame.operators.reconcile import reconcile_feeds, rebuild_identity_columns
from selfsame.sources.feeds import read_feeds
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, to_multiset


def test_identity_columns_can_be_rebuilt_from_original_values(spark, landing):
    reconciled_df = reconcile_feeds(
        read_feeds(spark, landing.land(**generate_edge_case_tables(seed=1)))
    )
    rebuilt_df = rebuild_identity_columns(reconciled_df.drop(*IDENTITY_COLUMNS))
    assert_same_rows(
        to_multiset(rebuilt_df, *reconciled_df.columns), to_multiset(reconciled_df)
    )
