from itertools import product

from selfsame.functions.packing import PACKED_COLUMN, pack_columns, unpack_columns
from tests.support import to_multiset, make_df

# Synthetic strings containing the separator, the escape character and their escape sequences.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "a\0",
    "a\0b",
    "a b",
    "\0",
    "\1",
    "\2",
    "\1\2",
    "\1\3",
    "\1\0",
    "é\n",
    "😀",
]
COLUMNS = ["x", "y", "z"]
SCHEMA = "x string, y string, z string"


def test_pack_unpack_round_trip(spark):
    df = make_df(spark, product(TEXTS, repeat=3), SCHEMA)
    assert to_multiset(
        unpack_columns(pack_columns(df, COLUMNS).distinct(), COLUMNS)
    ) == to_multiset(df)


def test_packing_preserves_sort_order(spark):
    triples = list(product(TEXTS[1:], repeat=3))
    assert unpack_columns(
        pack_columns(make_df(spark, triples, SCHEMA), COLUMNS).orderBy(PACKED_COLUMN),
        COLUMNS,
    ).collect() == sorted(triples)
