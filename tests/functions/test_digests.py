from itertools import product

from selfsame.functions.digests import identity_digest
from selfsame.model import IDENTITY_COLUMNS
from selfsame.sources.schemas import string_columns_ddl
from tests.support import to_multiset, make_df


def test_digests_distinguish_identities_that_differ_only_in_nulls_or_separators(spark):
    identities = [
        (*values, "A", "B", "C", "")
        for values in product([None, "", ":", "1", "1:", "-1"], repeat=3)
    ]
    digest_counts = to_multiset(
        make_df(spark, identities * 2, string_columns_ddl(*IDENTITY_COLUMNS)).select(
            identity_digest()
        )
    )
    assert list(digest_counts.values()) == [2] * len(identities)
