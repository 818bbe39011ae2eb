"""Helpers for building test documents. All texts are synthetic, and some are deliberately corrupted."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from selfsame.sql import build_statement
from tests.support import make_df

SYLLABLES = "ka lo mi ne su ta ri vo pé ün dor eth ing ash ble".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate a single line of random words, with ten words per sentence."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        f"{word}." if i % 10 == 0 else word for i, word in enumerate(words, 1)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"edit{positions}".replace(" ", "") if i in positions else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "One two three",
    "ONE TWO THREE",
    "École",
    "école",
    "a" * 199,
    "b" * 200,
    "c" * 201,
    "ab" * 40_000,
    "the same five words here " * 60,
    " " * 3_000 + "end" + "\n" * 2_000,
    "no\xa0break and　wide \x85 spaces \x1c   \0 nul " * 40,
    "<|endoftext|> it's <|startoftext|>DON'T<|endoftext|>.\nİstanbul ΟΔΟΣ ǅ é ß ﬁ 12345 ٣½"
    * 30,
    "漢字かな交じり文。😀👩‍👩‍👧 Привет, мир!" * 90,
    "line\r\nline\r\n\r\n \n \nline\nline\n#*$%&|<> <b>&amp;</b>",
    generate_prose(1, 30_000),
    generate_prose(1, 400) + "\n" + generate_prose(2, 100),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in sorted(rows, key=lambda row: row[key])}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by document ID."""
    return [row[column] for row in collect_by_id(df).values()]


def run_sql_on_documents(folder: str, name: str) -> pa.Table:
    """Run one of the library's reference SQL statements against the documents in a folder."""
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    return connection.sql(build_statement(name)).to_arrow_table()
